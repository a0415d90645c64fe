"""Mixing text sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents that is served in proportion to its
target.  A document's virtual finish time is the words its source has served by
its end, divided by the source's target.  All sources therefore advance evenly
through virtual time; at time 1 each has served its target and the mix has
reached its budget, the sum of the targets.  Ordering documents by finish time
interleaves the sources, and cutting the order at time 1 truncates it at the
budget.

A source may be read up to ``max_repeats`` times; what its weight would give it
beyond that goes to the other sources by weight.

No task holds a whole source: its shuffled order is cut into blocks, the blocks
are summed first, and the total before each block is added to the running totals
inside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierframe.session import cut_lineage
from tierframe.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEED = 17
BLOCK_DOCS = 2000
#: Up to this many sources their targets are broadcast; beyond, Spark joins by shuffling.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame,
    weights: Mapping[str, float] | None = None,
    cycle: Sequence[float] = CYCLE,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with
    ``target``, the words to take from each source.

    Sources weigh what ``weights`` says (0 if it doesn't), or the numbers of
    ``cycle`` in turn by code point order of their names, null last.  They share
    ``budget`` words (by default as many as there are) by weight, but none gets
    more than ``max_repeats`` times its size.

    In order of limit over weight, the first sources are full and the others
    share what those leave; the first source that this share doesn't overfill
    tells what a unit of weight gets.  The table has one row per source, so
    ordering it in one task is cheap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    if weights is None:
        turn = ((F.row_number().over(by_name) - 1) % len(cycle)).cast("int")
        weight = F.element_at(F.array(*(F.lit(float(w)) for w in cycle)), turn + 1)
    else:
        named = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(w))) for k, w in weights.items()))
        weight = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(0.0))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) if budget is None else F.lit(budget)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(0).cast("double"))
        .withColumn("weight", F.when(F.col("limit") > 0, F.col("weight")))
        .withColumn("share", (total - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("unit", F.max(F.expr("CASE WHEN share * weight <= limit THEN share END")).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("unit") * F.col("weight"), "limit"), "limit"))
        .drop("weight", "limit", "share", "unit")
    )


def queue_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: Mapping[str, float] | None = None,
    cycle: Sequence[float] = CYCLE,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``turns``: when the mix reads
    each document and how many of its words it takes.

    ``turns`` is an array of ``copy`` (from 1), ``taken`` and ``finish_time``
    (above 0, up to 1), empty for a document that the mix doesn't reach.  The
    copy that is being read when its source reaches its target is taken up to
    that word, so each source gives its target to the word.  Columns of ``docs``
    with the new names are replaced.

    Documents are shuffled by a hash of id, size and ``seed``, so reruns agree and those
    without an id are spread too.  Those without a source form one; those without words (size 0) have no turn.
    Repeated rows count each.  An empty table gives an empty result.
    """
    rows = docs.drop("source_size", "target", "turns").withColumn("_order", F.xxhash64(F.lit(seed), doc_id, size))
    sources = cut_lineage(
        rows.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"), F.count("*").alias("docs"))
    )
    plan = source_targets(sources, weights, cycle, budget, max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target", F.ceil(F.col("docs") / block_docs).alias("_blocks")
    )
    if sources.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    # The hash is even, so equal ranges of it hold about block_docs documents each.
    spot = (F.col("_order") / F.lit(2.0**64) + 0.5) * F.col("_blocks")
    placed = rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_block", F.least(F.floor(spot), F.col("_blocks") - 1)
    )
    earlier = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("_source", "_block")
        .agg(F.sum(size).alias("_words"))
        .select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), F.sum("_words").over(earlier).alias("_before"))
    )
    inside = Window.partitionBy("_source", "_block").orderBy("_order", doc_id, size)
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.coalesce("_before", F.lit(0)) + F.sum(size).over(inside)

    def turn(copy: Column) -> Column:
        start = F.col("_end") - F.col(size) + (copy - 1) * F.col("source_size")
        taken = F.least(F.col(size), F.round("target").cast("bigint") - start)
        # A source without words or weight has the target 0 and no turns.
        finish = F.least(F.try_divide(start + taken, F.col("target")), F.lit(1.0))
        return F.struct(copy.alias("copy"), taken.alias("taken"), finish.alias("finish_time"))

    turns = F.transform(F.sequence(F.lit(1), F.lit(max_repeats)), turn)
    return (
        placed.join(before, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
        .withColumn("_end", end)
        .withColumn("turns", F.filter(turns, lambda t: t.taken > 0))
        .drop("_order", "_source", "_blocks", "_block", "_s", "_b", "_before", "_end")
    )


def mix_sources(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The training mix: one row per document copy that it takes, ordered by
    virtual finish time over all partitions.

    Adds ``copy``, ``taken`` and ``finish_time`` to the columns of ``docs``
    (replacing columns with these names); the text of a copy that is taken in
    part is cut after its last taken word and keeps its layout.  ``options`` are those of
    ``queue_documents``, whose rules for odd rows hold.
    """
    rows = docs.drop("copy", "taken", "finish_time").withColumn("_size", word_count(F.col(text)))
    queued = queue_documents(rows, size="_size", **options).withColumn("_turn", F.explode("turns"))
    spaced_words = F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    part = F.array_join(F.slice(spaced_words, F.lit(1), F.col("_turn.taken")), "")
    return (
        queued.withColumn(text, F.when(F.col("_turn.taken") < F.col("_size"), part).otherwise(F.col(text)))
        .select(*rows.columns, "_turn.*")
        .drop("_size")
        .orderBy("finish_time", options.get("doc_id", "doc_id"), "copy")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes from each of them, in the order in which
    the mix first reads them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    queued = queue_documents(cut_lineage(docs))
    taken = F.aggregate("turns", F.lit(0).cast("bigint"), lambda total, turn: total + turn.taken)
    return queued.orderBy(F.get("turns", F.lit(0))["finish_time"].asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )
