"""Operators on grids of tiers: choose, present, validate and extend tiers.

A grid is the pair (tiers, intervals); interval rows carry ``recording_id,
tier_idx, tier, seq, start_us, end_us, text``.  Per-recording figures (largest
tier index, extent) are computed by aggregation and joined back on the
recording key; adaptive execution broadcasts that side when it turns out small
and otherwise keeps a sort-merge join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INTERVAL_COLS = ("recording_id", "tier_idx", "tier", "seq", "start_us", "end_us", "text")


def select_tier(intervals: DataFrame, index: int = 0) -> DataFrame:
    """Rows of one tier per recording, by 0-based index; negative indexes count
    from the end of each recording's tiers.  Blank and NULL texts are kept."""
    if index >= 0:
        return intervals.where(F.col("tier_idx") == index)
    last = intervals.groupBy("recording_id").agg(F.max("tier_idx").alias("_last"))
    return (
        intervals.join(last, "recording_id")
        .where(F.col("tier_idx") == F.col("_last") + 1 + F.lit(index))
        .drop("_last")
    )


def tier_extent(intervals: DataFrame) -> DataFrame:
    """One row per tier: name, ``min_us`` 0, ``max_us`` the largest end and the
    number of intervals."""
    return intervals.groupBy("recording_id", "tier_idx").agg(
        F.min("tier").alias("tier"),
        F.lit(0).cast("long").alias("min_us"),
        F.max("end_us").alias("max_us"),
        F.count(F.lit(1)).alias("n_intervals"),
    )


def to_tier(rows: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """Present utterances, words or a label column as tier ``name``, with the
    tier extent (``min_us`` 0, ``max_us`` the recording's largest end)."""
    tier = rows.select(
        "recording_id",
        F.lit(name).alias("tier"),
        "seq",
        "start_us",
        "end_us",
        F.col(text_col).alias("text"),
    )
    extent = tier.groupBy("recording_id").agg(F.max("end_us").alias("max_us"))
    return tier.join(extent, "recording_id").select(
        "recording_id", "tier", "seq", "start_us", "end_us", "text",
        F.lit(0).cast("long").alias("min_us"), "max_us",
    )


def to_utterances(intervals: DataFrame, source: str = "manual") -> DataFrame:
    """A tier presented as utterances without words, language or speaker."""
    return intervals.select(
        "recording_id",
        F.lit(source).alias("source"),
        "seq",
        "start_us",
        "end_us",
        "text",
        F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("string").alias("speaker"),
    )


def rejection_reason(drop_zero_start: bool = False):
    """Why an interval is invalid, tested in order; NULL when it is valid."""
    reason = (
        F.when(F.col("start_us").isNull() | F.col("end_us").isNull(), F.lit("missing_time"))
        .when(F.col("text").isNull(), F.lit("missing_text"))
        .when(F.col("start_us") >= F.col("end_us"), F.lit("non_positive"))
    )
    if drop_zero_start:
        reason = reason.when(F.col("start_us") == 0, F.lit("zero_start"))
    return reason


def filter_valid_intervals(rows: DataFrame, drop_zero_start: bool = False) -> DataFrame:
    """Every row with ``reason`` (NULL when kept) and ``kept``.  Split with
    ``where('kept')`` and ``where('not kept')``; together they are the input."""
    return rows.withColumn("reason", rejection_reason(drop_zero_start)).withColumn(
        "kept", F.col("reason").isNull()
    )


def distinct_labels(label_rows: DataFrame) -> DataFrame:
    """Labels used in each recording's label tier, except '' and NULL, with the
    number of intervals carrying each."""
    return (
        label_rows.where(F.col("text").isNotNull() & (F.col("text") != ""))
        .groupBy("recording_id", F.col("text").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def append_tier(intervals: DataFrame, new_rows: DataFrame, name: str) -> DataFrame:
    """Add ``new_rows`` (``recording_id, seq, start_us, end_us, text``) as the last
    tier of each recording's grid, named ``name``; recordings without a grid get
    it at index 0.  Adds ``grid_max_us``, the grid's extent after the append."""
    last = intervals.groupBy("recording_id").agg(F.max("tier_idx").alias("_last"))
    added = (
        new_rows.join(last, "recording_id", "left")
        .select(
            "recording_id",
            F.coalesce(F.col("_last") + 1, F.lit(0)).cast("int").alias("tier_idx"),
            F.lit(name).alias("tier"),
            "seq",
            "start_us",
            "end_us",
            "text",
        )
    )
    grid = intervals.select(*INTERVAL_COLS).unionByName(added)
    extent = grid.groupBy("recording_id").agg(F.max("end_us").alias("grid_max_us"))
    return grid.join(extent, "recording_id")


def split_by_label(
    text_rows: DataFrame,
    label_rows: DataFrame,
    first_idx: DataFrame,
    name_format: str = "{} Utterances",
) -> tuple[DataFrame, DataFrame]:
    """Add one tier per label, pairing text and label tiers by ``seq``.

    ``first_idx`` gives per recording the index of the first new tier
    (``recording_id, first_idx``).  Returns ``(tiers, intervals)``: every label
    gets a tier row even when no text is left for it.
    """
    prefix, _, suffix = name_format.partition("{}")
    labels = (
        label_rows.where(F.col("text").isNotNull() & (F.col("text") != ""))
        .select("recording_id", F.col("text").alias("label"))
        .distinct()
    )
    # One row per (recording, label): a small table, so this window is cheap.
    k = F.dense_rank().over(Window.partitionBy("recording_id").orderBy("label")) - 1
    tiers = labels.withColumn("_k", k).join(first_idx, "recording_id").select(
        "recording_id",
        (F.col("first_idx") + F.col("_k")).cast("int").alias("tier_idx"),
        F.concat(F.lit(prefix), F.col("label"), F.lit(suffix)).alias("tier"),
        "label",
    )
    pairs = text_rows.alias("t").join(
        label_rows.alias("l"),
        (F.col("t.recording_id") == F.col("l.recording_id")) & (F.col("t.seq") == F.col("l.seq")),
    ).where(F.col("t.text").isNotNull() & (F.col("t.text") != ""))
    intervals = pairs.join(
        tiers.alias("n"),
        (F.col("n.recording_id") == F.col("t.recording_id")) & (F.col("n.label") == F.col("l.text")),
    ).select(
        F.col("t.recording_id").alias("recording_id"),
        F.col("n.tier_idx").alias("tier_idx"),
        F.col("n.tier").alias("tier"),
        F.col("t.seq").alias("seq"),
        F.col("t.start_us").alias("start_us"),
        F.col("t.end_us").alias("end_us"),
        F.col("t.text").alias("text"),
    )
    return tiers.drop("label"), intervals


def concat_transcript(rows: DataFrame, skip: str | None = "sil") -> DataFrame:
    """One space-joined transcript per recording in ``seq`` order, leaving out
    texts equal to ``skip``; '' when every text is skipped.  ``n_parts`` counts
    the joined texts."""
    kept = F.col("text") if skip is None else F.when(F.col("text") != F.lit(skip), F.col("text"))
    return (
        rows.where(F.col("text").isNotNull())
        .withColumn("_part", kept)
        .groupBy("recording_id")
        .agg(
            F.coalesce(
                F.expr("listagg(_part, ' ') WITHIN GROUP (ORDER BY seq)"), F.lit("")
            ).alias("transcript"),
            F.count("_part").alias("n_parts"),
        )
    )


def drop_marks(rows: DataFrame, marks: Sequence[str] = ("", "sil")) -> DataFrame:
    """Remove rows whose text is NULL or exactly one of ``marks``."""
    return rows.where(F.col("text").isNotNull() & ~F.col("text").isin(list(marks)))
