"""Language jobs: tag utterances, train and check the n-gram model, and split
utterances into one tier per language.

Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.functions.text import has_spanish_marker
from tierframe.operators import language as lg
from tierframe.operators import tiers as tr
from tierframe.operators.canonical import asr_utterances, tier_rows
from tierframe.session import cut_lineage, new_state_dir
from tierframe.sinks.textgrid import write_textgrids
from tierframe.tables import read_table

# Training split: recordings whose participant number ends in an even digit.
TRAIN_PATTERN = r"[02468]_[A-Za-z]+_s[0-9]+$"


def labelled_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-0 texts paired by ``(recording_id, seq)`` with their tier-1 label."""
    rows = tier_rows(read_table(spark, data_dir, "tier_intervals"))
    text = rows.where(F.col("tier_idx") == 0).select("recording_id", "seq", "text")
    label = rows.where(F.col("tier_idx") == 1).select("recording_id", "seq", F.col("text").alias("label"))
    return text.join(label, ["recording_id", "seq"])


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on recordings of even participants, score the rest: one row per
    scored English or Spanish pair with the prediction."""
    pairs = labelled_utterances(spark, data_dir).where(F.col("label").isin(list(lg.LANGUAGES)))
    train = pairs.where(F.col("recording_id").rlike(TRAIN_PATTERN))
    held_out = pairs.where(~F.col("recording_id").rlike(TRAIN_PATTERN))
    model = lg.fit(train)
    scored = lg.predict(held_out, model, ["recording_id", "seq"])
    return scored.select(
        "recording_id", "seq", "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct")
    )


def tag_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language label of every hand-corrected utterance."""
    utterances = tier_rows(read_table(spark, data_dir, "tier_intervals"), 0).select("recording_id", "seq", "text")
    model = lg.fit(labelled_utterances(spark, data_dir))
    return lg.tag_language(utterances, model, ["recording_id", "seq"]).select(
        "recording_id", "seq", "label", "by_marker"
    )


def _trimmed(col):
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


TAG_AND_SPLIT_SQL = r"""
WITH u AS (SELECT recording_id, seq, text, language, CAST(round(start_s * 1000000) AS BIGINT) AS start_us,
                  CAST(round(end_s * 1000000) AS BIGINT) AS end_us FROM asr_segments),
l AS (SELECT *, CASE WHEN trim(text) = '' THEN ''
                     WHEN regexp_matches(lower(text), '[¡¿áéíóúñü]') THEN 'Spanish'
                     WHEN language = 'en' THEN 'English' WHEN language = 'es' THEN 'Spanish'
                     ELSE 'Unknown' END AS label FROM u),
k AS (SELECT recording_id, label, CAST(dense_rank() OVER (PARTITION BY recording_id ORDER BY label) - 1 AS INTEGER) AS k
      FROM (SELECT DISTINCT recording_id, label FROM l WHERE label <> ''))
SELECT recording_id, 0 AS tier_idx, 'Utterances' AS tier, seq, start_us, end_us, text FROM l
UNION ALL SELECT recording_id, 1, 'Language', seq, start_us, end_us, label FROM l
UNION ALL SELECT l.recording_id, CAST(2 + k.k AS INTEGER), l.label || ' Utterances', l.seq, l.start_us, l.end_us, l.text
FROM l JOIN k USING (recording_id, label) WHERE trim(l.text) <> ''"""


def language_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Recognised utterances as tier 0, their language as tier 1 and one tier
    per language from 2 on: ``(tiers, intervals)``."""
    u = asr_utterances(read_table(spark, data_dir, "asr_segments"))
    empty = _trimmed(F.col("text")) == ""
    label = (
        F.when(empty, F.lit(""))
        .when(has_spanish_marker(F.col("text")), F.lit("Spanish"))
        .when(F.col("language") == "en", F.lit("English"))
        .when(F.col("language") == "es", F.lit("Spanish"))
        .otherwise(F.lit(lg.UNKNOWN))
    )
    base = u.select("recording_id", "seq", "start_us", "end_us", "text", label.alias("label"))
    text_tier = base.select("recording_id", F.lit(0).alias("tier_idx"), F.lit("Utterances").alias("tier"), "seq",
                            "start_us", "end_us", "text")
    label_tier = base.select("recording_id", F.lit(1).alias("tier_idx"), F.lit("Language").alias("tier"), "seq",
                             "start_us", "end_us", F.col("label").alias("text"))
    first = base.select("recording_id").distinct().withColumn("first_idx", F.lit(2))
    split_tiers, split_rows = tr.split_by_label(
        text_tier.where(~(_trimmed(F.col("text")) == "")), label_tier, first
    )
    intervals = text_tier.unionByName(label_tier).unionByName(split_rows.select(*tr.INTERVAL_COLS))
    fixed = first.select("recording_id", F.lit(0).alias("tier_idx"), F.lit("Utterances").alias("tier")).unionByName(
        first.select("recording_id", F.lit(1).alias("tier_idx"), F.lit("Language").alias("tier"))
    )
    return fixed.unionByName(split_tiers.select("recording_id", "tier_idx", "tier")), intervals


def tag_and_split_languages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: tag, add the Language tier and split by language, with
    one TextGrid per recording."""
    tiers, intervals = language_grid(spark, data_dir)
    intervals = cut_lineage(intervals)
    write_textgrids(tiers, intervals, out_dir or new_state_dir(spark, "tag_and_split_languages"))
    return intervals.select(*tr.INTERVAL_COLS)
