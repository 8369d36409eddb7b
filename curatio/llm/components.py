"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component goes by its least node.

    Alternates two steps until nothing changes: each node's greater neighbours
    are linked to its least neighbour, then its lesser ones. The number of
    rounds grows with the logarithm of the nodes, and no round has more links
    than the one before. Links with a null end, self-links and repeated links
    don't matter.
    """
    edges = stored(_pairs(links.select("a", "b")))
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("b > a").join(least, "a").select("b", F.least("a", "least").alias("c"))
        large = large.select(F.col("b").alias("a"), F.col("c").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_pairs(small.unionAll(least.select("a", F.col("least").alias("b")))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, from its greater to its lesser end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
