"""Connected components of a link table, as repeated Spark joins.

Each pass links every node to the smallest neighbour it knows (first its larger
neighbours, then its smaller ones) until each component is a star around its
smallest member.  The number of passes grows with the logarithm of the longest
chain, each pass is saved in the checkpoint folder, and nothing but one count and
one checksum per pass reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierframe.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each component: ``node, component`` for every node of
    ``links`` (columns ``a``, ``b``) that is not itself the smallest.

    Order, repeats and self-links do not matter; rows with a null are ignored.
    """
    pairs = links.where(F.col("a") != F.col("b"))
    stars = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _checksum(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(smallest, "a").where(F.col("b") > F.col("a"))
        larger = larger.select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        others = larger.join(smallest, "a").where(F.col("b") != F.col("low"))
        stars = cut_lineage(
            others.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smallest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        before, state = state, _checksum(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _checksum(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(mixed)).first())
