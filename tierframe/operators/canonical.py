"""Canonical row sets derived from the stored corpus tables.

Stored tables keep seconds as doubles and may deliver a row twice.  These views
convert times to integer microseconds and drop exact repeats once, early, so
every operator works on the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierframe.functions.time import seconds_to_us

DICTIONARY_SOURCES = ("mfa_en", "mfa_es")


def asr_utterances(segments: DataFrame) -> DataFrame:
    """Recogniser segments as utterances: ``recording_id, seq, start_us, end_us,
    text, language, speaker, words``."""
    return segments.select(
        "recording_id",
        "seq",
        seconds_to_us(F.col("start_s")).alias("start_us"),
        seconds_to_us(F.col("end_s")).alias("end_us"),
        "text",
        "language",
        "speaker",
        "words",
    )


def aligner_words(
    aligned: DataFrame, sources: Iterable[str] | None = None, distinct: bool = True
) -> DataFrame:
    """Distinct aligner words with microsecond times: ``word_id, recording_id,
    source, seq, start_us, end_us, text, conf, loaded_at``.

    Rows equal in ``word_id`` are copies of one delivery, so one is kept.  With
    ``distinct=False`` the copies stay, for a caller that drops them later
    inside partitioning it needs anyway (see ``attach_words``).
    """
    rows = aligned
    if sources is not None:
        rows = rows.where(F.col("source").isin(list(sources)))
    if distinct:
        rows = rows.dropDuplicates(["word_id"])
    start = seconds_to_us(F.col("start_s"))
    return rows.select(
        "word_id",
        "recording_id",
        "source",
        "seq",
        start.alias("start_us"),
        (start + seconds_to_us(F.col("duration_s"))).alias("end_us"),
        "text",
        "conf",
        "loaded_at",
    )


def dictionary_words(aligned: DataFrame) -> DataFrame:
    """Distinct words of the per-language dictionary aligners."""
    return aligner_words(aligned, DICTIONARY_SOURCES)


def tier_rows(intervals: DataFrame, tier_idx: int | None = None) -> DataFrame:
    """Distinct hand-corrected intervals, optionally of one tier."""
    rows = intervals
    if tier_idx is not None:
        rows = rows.where(F.col("tier_idx") == tier_idx)
    return rows.dropDuplicates(["interval_id"]).select(
        "interval_id", "recording_id", "tier_idx", "tier", "seq", "start_us", "end_us", "text"
    )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The text that the last check of each segment found: ``recording_id, seq,
    corrected_at, true_text``; of checks at one instant the larger id counts."""
    latest = F.max(F.struct("corrected_at", "correction_id", "text")).alias("_last")
    return corrections.groupBy("recording_id", "seq").agg(latest).select(
        "recording_id", "seq", "_last.corrected_at", F.col("_last.text").alias("true_text")
    )
