"""Turn-taking: who answers whom, and after how long.

A speaker's overlapping or touching turns are merged first.  A turn's answer is the
next start of anyone at or after its end: if only the speaker goes on, nobody
answered.  That next start is found by one ordered pass over starts and ends in
blocks of media time, running backwards, so a day-long recording is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierframe.operators.ordering import TIME_BLOCK_US, block_of, largest_before, last_marker_at_or_before
from tierframe.session import cut_lineage


def merged_turns(turns: DataFrame, key: str = "recording_id", label: str = "speaker") -> DataFrame:
    """Each label's turns of positive length (``start_us``, ``end_us``) joined
    where they overlap or touch."""
    keys, order = [key, label], ["start_us", "end_us"]
    block = block_of(F.col("start_us"), TIME_BLOCK_US)
    rows = turns.where(F.col("start_us") < F.col("end_us")).select(*keys, *order).distinct()
    reached = largest_before(rows, keys, order, block, F.col("end_us"), "_reach")
    fresh = F.col("_reach").isNull() | (F.col("start_us") > F.col("_reach"))
    islands = last_marker_at_or_before(reached, keys, order, block, fresh, F.col("start_us"), "_first")
    return islands.groupBy(*keys, F.col("_first").alias("start_us")).agg(F.max("end_us").alias("end_us"))


def response_gaps(turns: DataFrame, key: str = "recording_id", label: str = "speaker") -> DataFrame:
    """One row per answered merged turn: ``key``, ``gap_us`` and ``answered_by``,
    the other labels that start at that instant."""
    merged = cut_lineage(merged_turns(turns, key, label))
    starts = merged.groupBy(key, "start_us").agg(F.collect_set(label).alias("who"))
    events = starts.select(
        key,
        (-F.col("start_us")).alias("_t"),
        F.lit("").alias("_who"),
        F.lit(0).alias("_ends"),
        F.struct("start_us", "who").alias("_start"),
    ).unionByName(
        merged.select(key, (-F.col("end_us")).alias("_t"), F.col(label).alias("_who"), F.lit(1).alias("_ends")),
        allowMissingColumns=True,
    )
    block = block_of(F.col("_t"), TIME_BLOCK_US)
    found = last_marker_at_or_before(
        events, [key], ["_t", "_ends", "_who"], block, F.col("_ends") == 0, F.col("_start"), "_next"
    )
    others = F.array_except("_next.who", F.array("_who"))
    return found.where((F.col("_ends") == 1) & (F.size(others) > 0)).select(
        key, (F.col("_next.start_us") + F.col("_t")).alias("gap_us"), others.alias("answered_by")
    )


def join_episodes(stretches: DataFrame, pause_us: int, key: str = "recording_id") -> DataFrame:
    """Stretches of talk joined where at most ``pause_us`` of silence lies between them:
    ``key, start_us, end_us, n_turns, speakers``.

    ``stretches`` has the same columns, ``speakers`` being an array.  Joining the results
    for any parts of the turns gives the same as joining all turns at once.
    """
    order, everyone = ["start_us", "end_us"], F.array_distinct(F.flatten(F.collect_set("speakers"))).alias("speakers")
    block = block_of(F.col("start_us"), TIME_BLOCK_US)
    rows = stretches.groupBy(key, *order).agg(F.sum("n_turns").alias("n_turns"), everyone)
    reached = largest_before(rows, [key], order, block, F.col("end_us"), "_reach")
    fresh = F.col("_reach").isNull() | (F.col("start_us") > F.col("_reach") + pause_us)
    found = last_marker_at_or_before(reached, [key], order, block, fresh, F.col("start_us"), "_first")
    return found.groupBy(key, F.col("_first").alias("start_us")).agg(
        F.max("end_us").alias("end_us"), F.sum("n_turns").alias("n_turns"), everyone
    )
