"""The trie of conversation beginnings, with totals over every subtree.

Conversations that start with the same turns share the nodes of those turns, which
shows how much a cache of common prefixes would save.

A node is named by a 128-bit digest of its turns: the exclusive or of one hash for each
turn and its place.  So the digests of a conversation's prefixes are running values,
which are made block by block, and the node above is found by taking the last turn's
hash out again.

Totals over subtrees are made by bands of BAND depths.  Each node adds its values to the
nodes above it in its own band only.  The top nodes of the bands then form a trie of
their own that is BAND times less deep; it is totalled in the same way, and the whole
totals of the tops are added to the nodes above them in the next band up.  A trie of
depth d takes log(d) / log(BAND) such rounds, and no node is copied more than BAND times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierframe.llm.ordered_runs import in_order, joined_digests
from tierframe.operators.ordering import SEQ_BLOCK, block_of, rank_in_order
from tierframe.session import cut_lineage

BAND = 32
#: Conversation ids that are joined to one string before the digest of a node's ends.
ID_BLOCK = 4096

NODE = ["key_a", "key_b"]
VALUES = ["n_leaves", "saved_tokens"]


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, with the node reached there, the hashes of
    the turn that led to it and the length of that turn's text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(role, text).alias("said_a"),
        F.xxhash64(F.lit(1), text, role).alias("said_b"),
        F.length(text).alias("chars"),
    )
    block = F.coalesce(block_of(F.col("turn"), SEQ_BLOCK), F.lit(-(1 << 62)))
    placed = rank_in_order(said, ["conv_id"], ["turn", "said_a", "said_b"], block, "depth").select(
        "conv_id",
        F.col("depth").cast("int").alias("depth"),
        F.xxhash64("said_a", "depth").alias("turn_a"),
        F.xxhash64("said_b", "depth").alias("turn_b"),
        "chars",
    )
    every = said.select("conv_id")
    if conversations is not None:
        every = every.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    nothing = F.lit(0).cast("bigint")
    roots = every.distinct().select(
        "conv_id", F.lit(0).alias("depth"), nothing.alias("turn_a"), nothing.alias("turn_b"), F.lit(0).alias("chars")
    )
    rows = placed.unionByName(roots).withColumn("band", F.expr(f"depth div {BAND}"))

    inside = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("conv_id", "band").agg(F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"))
    before = bands.select("conv_id", "band", *(F.coalesce(F.bit_xor(c).over(earlier), nothing).alias(c) for c in "ab"))
    return rows.join(before, ["conv_id", "band"]).select(
        "conv_id",
        "depth",
        F.col("a").bitwiseXOR(F.bit_xor("turn_a").over(inside)).alias("key_a"),
        F.col("b").bitwiseXOR(F.bit_xor("turn_b").over(inside)).alias("key_b"),
        "turn_a",
        "turn_b",
        "chars",
    )


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, deepest: int) -> DataFrame:
    """The sums of VALUES over the subtree of every node.

    ``nodes`` have a member conversation each, whose rows in ``prefixes`` name the
    nodes above.
    """
    band = F.expr(f"depth div {BAND}").alias("band")
    paths = prefixes.groupBy("conv_id", band).agg(F.array_sort(F.collect_list(F.struct("depth", *NODE))).alias("path"))
    placed = nodes.select("*", band)

    def add_up(rows: DataFrame, path) -> DataFrame:
        spread = rows.select(F.explode(path).alias("above"), *VALUES)
        return spread.groupBy(*(F.col(f"above.{key}").alias(key) for key in NODE)).agg(*(F.sum(v).alias(v) for v in VALUES))

    within = add_up(placed.join(paths, ["conv_id", "band"]), F.slice("path", 1, F.col("depth") % BAND + 1))
    if deepest < BAND:
        return within
    within = cut_lineage(within)
    is_top, higher = F.col("depth") % BAND == 0, F.expr(f"cast(depth div {BAND} as int)").alias("depth")
    tops = nodes.where(is_top).select("conv_id", higher, *NODE)
    whole = subtree_totals(
        tops.join(within, NODE), prefixes.where(is_top).select("conv_id", higher, *NODE), deepest // BAND
    )
    lower = tops.where("depth > 0").join(whole, NODE).withColumn("band", F.col("depth") - 1)
    carried = add_up(lower.join(paths, ["conv_id", "band"]), F.col("path"))
    return within.unionByName(carried).groupBy(*NODE).agg(*(F.sum(v).alias(v) for v in VALUES))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are read in the
    order of ``turn``, null first; those of equal number in an order that depends only
    on what they say.  A null role or text is an empty one, every repeated row is a turn
    of its own, rows without ``conv_id`` are left out and other columns don't matter.
    ``conversations`` may list further ids in ``conv_id``, of conversations without turns.

    Returns one row per node, from the root at depth 0, which holds every conversation:

    - ``conv_id``: the smallest id of its members, the conversations that start with it;
    - ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``;
    - ``n_leaves``: nodes without children in its subtree, itself included;
    - ``saved_tokens``: characters that need not be read again, summed over its subtree:
      each node's last text times its members but one;
    - ``ends_sha256``: digest of the ids, in order and joined by commas, of members that
      end there.

    Without conversations there are no nodes.
    """
    prefixes = cut_lineage(_prefixes(turns, conversations))
    found = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("chars").alias("chars"),
        F.min(F.col("key_a").bitwiseXOR(F.col("turn_a"))).alias("above_a"),
        F.min(F.col("key_b").bitwiseXOR(F.col("turn_b"))).alias("above_b"),
    )
    found = cut_lineage(found)
    above = [F.col("above_a").alias("key_a"), F.col("above_b").alias("key_b")]
    children = found.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    valued = nodes.select(
        "conv_id",
        "depth",
        *NODE,
        (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    deepest = found.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(valued, prefixes, deepest)

    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end"))
    ids = last.groupBy("end.key_a", "end.key_b", block_of(F.col("conv_id"), ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ends = joined_digests(in_order(ids, NODE, ["block"]), NODE, "ids", ",", "ends_sha256")

    parents = found.select(F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("parent"))
    return (
        nodes.join(totals, NODE)
        .join(ends, NODE, "left")
        .join(parents, ["above_a", "above_b"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            *VALUES,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
