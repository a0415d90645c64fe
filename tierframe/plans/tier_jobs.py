"""Jobs on hand-corrected tiers and recogniser utterances presented as tiers.

Each job takes ``(spark, data_dir)``; the SQL constants state the same result
for DuckDB over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.functions.text import first_token, normalize, token_count
from tierframe.operators import overlaps as ov
from tierframe.operators import tiers as tr
from tierframe.operators.canonical import aligner_words, asr_utterances, tier_rows
from tierframe.session import new_state_dir
from tierframe.tables import read_table


def _intervals(spark: SparkSession, data_dir: str, tier_idx: int | None = None) -> DataFrame:
    return tier_rows(read_table(spark, data_dir, "tier_intervals"), tier_idx)


SELECTED_TIER_SQL = """
SELECT recording_id, tier_idx, tier, seq, start_us, end_us, text
FROM (SELECT DISTINCT * FROM tier_intervals) WHERE tier_idx = 0"""


def select_tier(spark: SparkSession, data_dir: str, index: int = 0) -> DataFrame:
    """One tier of every recording by index (negative counts from the end)."""
    return tr.select_tier(_intervals(spark, data_dir), index).select(*tr.INTERVAL_COLS)


TO_TIER_SQL = """
SELECT recording_id, 'Utterances' AS tier, seq,
       CAST(round(start_s * 1000000) AS BIGINT) AS start_us, CAST(round(end_s * 1000000) AS BIGINT) AS end_us,
       text, CAST(0 AS BIGINT) AS min_us,
       max(CAST(round(end_s * 1000000) AS BIGINT)) OVER (PARTITION BY recording_id) AS max_us
FROM asr_segments"""


def to_tier(spark: SparkSession, data_dir: str, name: str = "Utterances") -> DataFrame:
    """Recognised utterances as a named tier with its extent."""
    return tr.to_tier(asr_utterances(read_table(spark, data_dir, "asr_segments")), name)


TO_UTTERANCES_SQL = """
SELECT recording_id, 'manual' AS source, seq, start_us, end_us, text,
       CAST(NULL AS VARCHAR) AS language, CAST(NULL AS VARCHAR) AS speaker
FROM (SELECT DISTINCT * FROM tier_intervals WHERE tier_idx = 0)"""


def to_utterances(spark: SparkSession, data_dir: str, source: str = "manual") -> DataFrame:
    """The hand-corrected utterance tier as utterances."""
    return tr.to_utterances(_intervals(spark, data_dir, 0), source)


VALIDITY_SQL = """
SELECT recording_id, tier_idx, seq, reason IS NULL AS kept, reason FROM (
  SELECT *, CASE WHEN start_us IS NULL OR end_us IS NULL THEN 'missing_time'
                 WHEN text IS NULL THEN 'missing_text'
                 WHEN start_us >= end_us THEN 'non_positive' END AS reason
  FROM (SELECT DISTINCT * FROM tier_intervals))"""


def filter_valid_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interval with whether it is kept and why not."""
    return tr.filter_valid_intervals(_intervals(spark, data_dir)).select(
        "recording_id", "tier_idx", "seq", "kept", "reason"
    )


TIER_EXTENT_SQL = """
SELECT recording_id, tier_idx, min(tier) AS tier, CAST(0 AS BIGINT) AS min_us, max(end_us) AS max_us,
       count(*) AS n_intervals
FROM (SELECT DISTINCT * FROM tier_intervals) GROUP BY recording_id, tier_idx"""


def tier_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent and size of every tier."""
    return tr.tier_extent(_intervals(spark, data_dir))


DISTINCT_LABELS_SQL = """
SELECT recording_id, text AS label, count(*) AS n
FROM (SELECT DISTINCT * FROM tier_intervals WHERE tier_idx = 1 AND text IS NOT NULL AND text <> '')
GROUP BY recording_id, text"""


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language labels used in each recording's Language tier."""
    return tr.distinct_labels(_intervals(spark, data_dir, 1))


APPENDED_TIER_SQL = """
WITH t AS (SELECT DISTINCT * FROM tier_intervals),
a AS (SELECT recording_id, seq, CAST(round(start_s * 1000000) AS BIGINT) AS start_us,
             CAST(round(end_s * 1000000) AS BIGINT) AS end_us, text FROM asr_segments),
l AS (SELECT recording_id, max(tier_idx) AS last FROM t GROUP BY recording_id),
g AS (SELECT recording_id, tier_idx, tier, seq, start_us, end_us, text FROM t
      UNION ALL
      SELECT a.recording_id, CAST(coalesce(l.last + 1, 0) AS INTEGER), 'asr', a.seq, a.start_us, a.end_us, a.text
      FROM a LEFT JOIN l ON l.recording_id = a.recording_id)
SELECT *, max(end_us) OVER (PARTITION BY recording_id) AS grid_max_us FROM g"""


def append_tier(spark: SparkSession, data_dir: str, name: str = "asr") -> DataFrame:
    """Recognised utterances added as the last tier of each grid."""
    utterances = asr_utterances(read_table(spark, data_dir, "asr_segments"))
    return tr.append_tier(
        _intervals(spark, data_dir), utterances.select("recording_id", "seq", "start_us", "end_us", "text"), name
    )


SPLIT_BY_LABEL_SQL = """
WITH t AS (SELECT DISTINCT * FROM tier_intervals),
last AS (SELECT recording_id, max(tier_idx) AS last FROM t GROUP BY recording_id),
labels AS (SELECT recording_id, label,
                  CAST(dense_rank() OVER (PARTITION BY recording_id ORDER BY label) - 1 AS INTEGER) AS k
           FROM (SELECT DISTINCT recording_id, text AS label FROM t
                 WHERE tier_idx = 1 AND text IS NOT NULL AND text <> ''))
SELECT x.recording_id, CAST(last.last + 1 + labels.k AS INTEGER) AS tier_idx, labels.label || ' Utterances' AS tier,
       x.seq, x.start_us, x.end_us, x.text
FROM t x JOIN t y ON x.recording_id = y.recording_id AND x.seq = y.seq AND x.tier_idx = 0 AND y.tier_idx = 1
JOIN labels ON labels.recording_id = x.recording_id AND labels.label = y.text
JOIN last ON last.recording_id = x.recording_id
WHERE x.text IS NOT NULL AND x.text <> ''"""


def split_by_label_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The new label tiers (every label, even when empty) and their intervals."""
    rows = _intervals(spark, data_dir)
    first_idx = rows.groupBy("recording_id").agg((F.max("tier_idx") + 1).alias("first_idx"))
    return tr.split_by_label(
        rows.where(F.col("tier_idx") == 0), rows.where(F.col("tier_idx") == 1), first_idx
    )


def split_by_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One utterance tier per language label, paired by position; all tiers,
    empty ones included, are written as a table."""
    tiers, intervals = split_by_label_grid(spark, data_dir)
    tiers.write.mode("overwrite").parquet(f"{out_dir or new_state_dir(spark, 'split_by_label')}/tiers")
    return intervals


CONCAT_TRANSCRIPT_SQL = """
SELECT recording_id,
       coalesce(string_agg(CASE WHEN text <> 'sil' THEN text END, ' ' ORDER BY seq), '') AS transcript,
       count(CASE WHEN text <> 'sil' THEN 1 END) AS n_parts
FROM (SELECT DISTINCT * FROM tier_intervals WHERE tier_idx = 0 AND text IS NOT NULL)
GROUP BY recording_id"""


def concat_transcript(spark: SparkSession, data_dir: str, skip: str = "sil") -> DataFrame:
    """Each recording's utterance texts joined by single spaces."""
    return tr.concat_transcript(_intervals(spark, data_dir, 0), skip)


DROPPED_MARKS_SQL = """
SELECT DISTINCT word_id, recording_id, source, seq, text FROM aligned_words
WHERE text IS NOT NULL AND text NOT IN ('', 'sil')"""


def drop_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligner words without silence and gap marks."""
    words = aligner_words(read_table(spark, data_dir, "aligned_words"))
    return tr.drop_marks(words).select("word_id", "recording_id", "source", "seq", "text")


OVERLAPS_SQL = """
WITH p AS (SELECT recording_id, tier_idx, seq, start_us, end_us,
                  lag(seq) OVER w AS prev_seq, lag(end_us) OVER w AS prev_end_us
           FROM (SELECT DISTINCT * FROM tier_intervals)
           WINDOW w AS (PARTITION BY recording_id, tier_idx ORDER BY seq, interval_id))
SELECT *, prev_end_us - start_us AS overlap_us FROM p WHERE prev_end_us > start_us"""


def find_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals starting before their predecessor in the tier ends."""
    return ov.find_overlaps(_intervals(spark, data_dir), order=("seq", "interval_id")).select(
        "recording_id", "tier_idx", "seq", "start_us", "end_us", "prev_seq", "prev_end_us", "overlap_us"
    )


NUDGED_INTERVALS_SQL = """
WITH p AS (SELECT *, lag(end_us) OVER (PARTITION BY recording_id, tier_idx ORDER BY seq, interval_id) AS pe
           FROM (SELECT DISTINCT * FROM tier_intervals)),
n AS (SELECT *, coalesce(pe > start_us, false) AS nudged FROM p)
SELECT recording_id, tier_idx, seq, s AS start_us, end_us, text, nudged,
       coalesce(s < pe, false) OR coalesce(s >= end_us, false) AS unresolved
FROM (SELECT *, CASE WHEN nudged THEN start_us + 1000 ELSE start_us END AS s FROM n)"""


def nudge_overlapping(spark: SparkSession, data_dir: str, by_us: int = 1_000) -> DataFrame:
    """Intervals whose tier would refuse them start 1 ms later."""
    nudged = ov.nudge_starts(
        _intervals(spark, data_dir), by_us, touching=False, keys=("recording_id", "tier_idx"),
        order=("seq", "interval_id"),
    )
    return nudged.select("recording_id", "tier_idx", "seq", "start_us", "end_us", "text", "nudged", "unresolved")


NUDGED_WORDS_SQL = """
WITH w AS (SELECT DISTINCT word_id, recording_id, seq, text,
                  CAST(round(start_s * 1000000) AS BIGINT) AS start_us,
                  CAST(round(start_s * 1000000) AS BIGINT) + CAST(round(duration_s * 1000000) AS BIGINT) AS end_us
           FROM aligned_words WHERE source = 'nfa'),
p AS (SELECT *, lag(end_us) OVER (PARTITION BY recording_id ORDER BY seq, word_id) AS pe FROM w),
n AS (SELECT *, coalesce(pe >= start_us, false) AS nudged FROM p)
SELECT recording_id, seq, s AS start_us, end_us, text, nudged,
       coalesce(s < pe, false) OR coalesce(s >= end_us, false) AS unresolved
FROM (SELECT *, CASE WHEN nudged THEN start_us + 10000 ELSE start_us END AS s FROM n)"""


def nudge_touching(spark: SparkSession, data_dir: str, by_us: int = 10_000) -> DataFrame:
    """Neural-aligner words touching their predecessor start 10 ms later."""
    words = aligner_words(read_table(spark, data_dir, "aligned_words"), ["nfa"])
    nudged = ov.nudge_starts(words, by_us, touching=True, keys=("recording_id",), order=("seq", "word_id"))
    return nudged.select("recording_id", "seq", "start_us", "end_us", "text", "nudged", "unresolved")


# Non-whitespace in the Unicode sense (RE2's \S is ASCII only).
_SQL_TOKEN = r"[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

NORMALIZED_TOKENS_SQL = rf"""
SELECT recording_id, seq, norm,
       CASE WHEN regexp_extract(norm, '{_SQL_TOKEN}') <> '' THEN regexp_extract(norm, '{_SQL_TOKEN}') END
         AS first_token,
       CAST(len(regexp_extract_all(text, '{_SQL_TOKEN}')) AS INTEGER) AS n_tokens
FROM (SELECT recording_id, seq, text,
             regexp_replace(lower(text), '[!-/:-@\[-`{{-~¿¡]', '', 'g') AS norm FROM asr_segments)"""


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised utterance text, its first token and the token count."""
    segs = read_table(spark, data_dir, "asr_segments")
    return segs.select(
        "recording_id",
        "seq",
        normalize(F.col("text")).alias("norm"),
        first_token(normalize(F.col("text"))).alias("first_token"),
        token_count(F.col("text")).alias("n_tokens"),
    )


LANGUAGE_MIX_SQL = """
WITH t AS (SELECT DISTINCT * FROM tier_intervals
           WHERE tier_idx = 1 AND text IS NOT NULL AND text <> '' AND start_us < end_us),
g AS (SELECT recording_id, text AS label, count(*) AS n_intervals, sum(end_us - start_us) AS speech_us
      FROM t GROUP BY recording_id, text)
SELECT recording_id, label, n_intervals, CAST(speech_us AS BIGINT) AS speech_us,
       speech_us / sum(speech_us) OVER (PARTITION BY recording_id) AS share FROM g"""


def language_mix_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of speech time per language label in each recording."""
    rows = _intervals(spark, data_dir, 1).where(
        F.col("text").isNotNull() & (F.col("text") != "") & (F.col("start_us") < F.col("end_us"))
    )
    per_label = rows.groupBy("recording_id", F.col("text").alias("label")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(F.col("end_us") - F.col("start_us")).alias("speech_us"),
    )
    totals = per_label.groupBy("recording_id").agg(F.sum("speech_us").alias("_total"))
    return per_label.join(totals, "recording_id").select(
        "recording_id", "label", "n_intervals", "speech_us",
        (F.col("speech_us") / F.col("_total")).alias("share"),
    )
