"""Ordered passes over a key (a recording, a tier) that do not put a whole key
into one task.

A plain ``Window.partitionBy(recording_id).orderBy(...)`` sends every row of a
recording to one task.  One day-long recording can hold a large share of a
corpus, so each pass here works in two levels instead:

1. rows are cut into *blocks* by a block column that never decreases along the
   order (a minute of media time, or a range of ``seq``); a window runs inside
   each ``(key, block)``, which is bounded;
2. one summary row per block (its last row, its last marker, its row count) is
   carried to the next blocks by a window over blocks only, and joined back to
   the rows that need it.

The join back is on ``(key, block)``, the same columns the block window is
hashed on, so it adds no exchange of the row side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One minute of media per block for time-ordered passes.
TIME_BLOCK_US = 60_000_000
# Rows of consecutive seq per block for seq-ordered passes.
SEQ_BLOCK = 4096

_BLK = "_blk"


def block_of(value: Column, size: int) -> Column:
    """Floor division of a long by ``size``; monotone, also for negatives."""
    return ((value - F.pmod(value, F.lit(size))) / F.lit(size)).cast("long")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
    rank: str | None = None,
    keep_block: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the row just
    before this one in ``order`` within ``keys`` (NULL on the first row).

    ``order`` must be a total order within ``keys`` and ``block`` must not
    decrease along it.  With ``rank`` the same pass adds the 1-based rank of each
    row under that name; ``keep_block`` is as in ``last_marker_at_or_before``.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    d = df.withColumn(_BLK, block)
    in_block = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order))
    d = d.withColumn("_prev", F.lag(packed).over(in_block))
    if rank is not None:
        d = d.withColumn("_local", F.row_number().over(in_block))

    last = d.groupBy(*keys, _BLK).agg(
        F.max_by(packed, F.struct(*_cols(order))).alias("_last"), F.count(F.lit(1)).alias("_tot")
    )
    over_blocks = Window.partitionBy(*keys).orderBy(_BLK)
    earlier = over_blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = last.select(
        *keys, _BLK, F.lag("_last").over(over_blocks).alias("_carry"), F.sum("_tot").over(earlier).alias("_off")
    )

    out = d.join(carry_in, on=[*keys, _BLK], how="left").withColumn(
        "_prev", F.coalesce("_prev", "_carry")
    )
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_prev")[c])
    if rank is not None:
        out = out.withColumn(rank, F.coalesce("_off", F.lit(0)) + F.col("_local"))
    out = out.drop("_prev", "_carry", "_local", "_off")
    return out.drop(_BLK) if keep_block is None else out.withColumnRenamed(_BLK, keep_block)


def last_marker_at_or_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    is_marker: Column,
    value: Column,
    out: str,
    keep_block: str | None = None,
) -> DataFrame:
    """Backward as-of: for every row, ``value`` of the latest marker row at or
    before it in ``order`` within ``keys`` (NULL when none).

    This is the as-of join of a probe side and a marker side that were unioned
    into ``df``; it plans as windows and one small join, never a range join.
    With ``keep_block`` the block column is kept under that name: the rows
    leave hash-partitioned on ``keys`` and the block, so a later step keyed on
    them (plus anything else) needs no exchange.
    """
    marked = F.when(is_marker, value)
    d = df.withColumn(_BLK, block).withColumn("_mark", marked)
    in_block = (
        Window.partitionBy(*keys, _BLK)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_local", F.last("_mark", ignorenulls=True).over(in_block))

    per_block = d.groupBy(*keys, _BLK).agg(
        F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.struct(*_cols(order)))).alias(
            "_blk_last"
        )
    )
    earlier = (
        Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = per_block.select(
        *keys, _BLK, F.last("_blk_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    joined = (
        d.join(carry_in, on=[*keys, _BLK], how="left")
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_mark", "_local", "_carry")
    )
    if keep_block is not None:
        return joined.withColumnRenamed(_BLK, keep_block)
    return joined.drop(_BLK)


def rank_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    out: str,
    weight: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in ``order`` within ``keys``.

    With ``weight``, ``out`` is instead the exclusive running sum of ``weight``
    (the total weight of all earlier rows).  Either way it is the rows of
    earlier blocks, counted by one aggregate, plus a running count or sum inside
    the block.  Rows without a key or block have no rank.

    With ``carry`` the same pass also adds ``prev_`` columns, as ``with_previous``
    does; it goes with ranks only, not with ``weight``.
    """
    if carry:
        d = with_previous(df, keys, order, block, carry, rank=out, keep_block=_BLK)
        placed = reduce(Column.__and__, (F.col(c).isNotNull() for c in (*keys, _BLK)))
        return d.withColumn(out, F.when(placed, F.col(out))).drop(_BLK)
    d = df.withColumn(_BLK, block)
    in_block = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order))
    if weight is None:
        d = d.withColumn("_w", F.lit(1).cast("long")).withColumn(
            "_local", F.row_number().over(in_block).cast("long")
        )
    else:
        frame = in_block.rowsBetween(Window.unboundedPreceding, -1)
        d = d.withColumn("_w", weight.cast("long")).withColumn(
            "_local", F.coalesce(F.sum("_w").over(frame), F.lit(0)).cast("long")
        )
    totals = d.groupBy(*keys, _BLK).agg(F.sum("_w").alias("_tot"))
    earlier = (
        Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, _BLK, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).cast("long").alias("_off")
    )
    return (
        d.join(offsets, on=[*keys, _BLK], how="left")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_w", "_local", "_off", _BLK)
    )


def largest_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    out: str,
    keep_block: str | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows before this one in
    ``order`` within ``keys`` (NULL on the first row), computed as a running
    maximum inside each block plus the maximum of all earlier blocks.
    ``keep_block`` is as in ``last_marker_at_or_before``."""
    d = df.withColumn(_BLK, block).withColumn("_v", value)
    frame = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max("_v").over(frame))
    tops = d.groupBy(*keys, _BLK).agg(F.max("_v").alias("_top"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = tops.select(*keys, _BLK, F.max("_top").over(earlier).alias("_carry"))
    joined = (
        d.join(carry_in, on=[*keys, _BLK], how="left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_v", "_local", "_carry")
    )
    return joined.drop(_BLK) if keep_block is None else joined.withColumnRenamed(_BLK, keep_block)
