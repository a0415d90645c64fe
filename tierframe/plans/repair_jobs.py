"""Repair of overlapping recognised utterances: echoes and unknown words.

Each job takes ``(spark, data_dir)``.  The reference SQL states the same
set-based rule with window functions over each recording.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.operators import repair as rp
from tierframe.operators.canonical import asr_utterances
from tierframe.functions.time import seconds_to_us
from tierframe.session import cut_lineage, new_state_dir
from tierframe.sinks.files import save_report
from tierframe.tables import read_table

_SQL_TOKEN = r"[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_SQL_PUNCT = r"[!-/:-@\[-`{-~¿¡]"


def _norm_sql(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '{_SQL_PUNCT}', '', 'g')"


def _first_sql(expr: str) -> str:
    return f"nullif(regexp_extract({expr}, '{_SQL_TOKEN}'), '')"


def repair_sql(rules: Sequence[str]) -> str:
    """DuckDB statement for the surviving rows under ``rules``."""
    tests = []
    if "oov" in rules:
        tests.append(
            f"WHEN pend > start_us AND plast = '<unk>' AND len(regexp_extract_all(text, '{_SQL_TOKEN}')) = 1 "
            "THEN 'oov'"
        )
    if "echo" in rules:
        tests.append(
            f"WHEN pend > start_us AND {_norm_sql('plast')} = {_first_sql(_norm_sql('text'))} THEN 'echo'"
        )
    return f"""
WITH u AS (SELECT recording_id, seq, text, CAST(round(start_s * 1000000) AS BIGINT) AS start_us,
                  CAST(round(end_s * 1000000) AS BIGINT) AS end_us,
                  CASE WHEN len(words) > 0 THEN words[len(words)].word END AS last_word
           FROM asr_segments),
p AS (SELECT *, lag(seq) OVER w AS pseq, lag(end_us) OVER w AS pend, lag(last_word) OVER w AS plast,
             row_number() OVER w AS rk
      FROM u WINDOW w AS (PARTITION BY recording_id ORDER BY seq)),
c AS (SELECT *, CASE {' '.join(tests)} END AS rule FROM p),
a AS (SELECT *, rk - coalesce(max(CASE WHEN rule IS NULL THEN rk END) OVER (PARTITION BY recording_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS pos FROM c),
gone AS (SELECT * FROM a WHERE rule IS NOT NULL AND pos % 2 = 1)
SELECT s.recording_id, s.seq, s.start_us, coalesce(g.end_us, s.end_us) AS end_us, s.text,
       coalesce({_norm_sql(_first_sql('g.text'))}, s.last_word) AS last_word,
       CASE WHEN g.seq IS NOT NULL THEN 'oov_patched' ELSE 'kept' END AS action
FROM a s LEFT JOIN gone g ON g.rule = 'oov' AND g.recording_id = s.recording_id AND g.pseq = s.seq
WHERE NOT (s.rule IS NOT NULL AND s.pos % 2 = 1)"""


REPAIRED_UTTERANCES_SQL = repair_sql(("oov", "echo"))

ECHO_SURVIVORS_SQL = f"""
SELECT recording_id, seq, start_us, end_us, text FROM ({repair_sql(("echo",))})"""

OOV_MERGED_SQL = f"""
SELECT recording_id, seq, start_us, end_us, text, last_word, action = 'oov_patched' AS patched
FROM ({repair_sql(("oov",))})"""


def recognised_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recogniser utterances with the text of their last word."""
    utterances = asr_utterances(read_table(spark, data_dir, "asr_segments"))
    return utterances.select(
        "recording_id", "seq", "start_us", "end_us", "text",
        F.try_element_at("words", F.lit(-1)).getField("word").alias("last_word"),
    )


def repaired(spark: SparkSession, data_dir: str, rules: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Surviving utterances and removed rows (with their rule)."""
    return rp.repair_overlaps(recognised_utterances(spark, data_dir), rules)


def repair_overlaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survivors of one set-based pass of both rules.

    Removed rows are reported with their rule.  The recognised words are written
    as they stand after the repair: those of removed utterances stay, without an
    utterance.
    """
    survivors, removed = (cut_lineage(rows) for rows in repaired(spark, data_dir, rp.RULES))
    out_dir = out_dir or new_state_dir(spark, "repair_overlaps")
    save_report(removed, out_dir, "removed")
    said = read_table(spark, data_dir, "asr_segments").select(
        "recording_id", F.col("seq").alias("utt_seq"), F.size("words").alias("_n"), F.posexplode("words").alias("_i", "w")
    )
    words = said.select(
        "recording_id", "utt_seq", F.col("_i").alias("position"), F.col("w.word").alias("text"),
        seconds_to_us(F.col("w.start")).alias("start_us"), seconds_to_us(F.col("w.end")).alias("end_us"),
        (F.col("_i") == F.col("_n") - 1).alias("is_last"),
    )
    rp.patch_words(words, survivors, removed).write.mode("overwrite").parquet(f"{out_dir}/words")
    return survivors


def removed_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the repair, with the rule that removed them."""
    return repaired(spark, data_dir, ("oov", "echo"))[1].select("recording_id", "seq", "start_us", "end_us",
                                                                  "text", "rule")


def drop_echo_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utterances left after dropping overlapping echoes of the previous word."""
    return repaired(spark, data_dir, ("echo",))[0].select("recording_id", "seq", "start_us", "end_us", "text")


def merge_oov_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utterances left after folding one-word rows into an unknown last word."""
    survivors = repaired(spark, data_dir, ("oov",))[0]
    return survivors.select(
        "recording_id", "seq", "start_us", "end_us", "text", "last_word",
        (F.col("action") == "oov_patched").alias("patched"),
    )
