"""Connected components of a graph of any size, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.common import salted_lookup, stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``root``, the smallest of each ``a`` and its neighbours ``b``."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    return salted_lookup(pairs, smallest, "a", F.col("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node in ``links`` (a, b).

    Links of a node with itself or with null are ignored, so such a node has no
    row unless another link names it. Every pass ties all neighbours of a node
    to its smallest one; the passes end when nothing changes. Only sums come to
    the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        tied = _to_smallest(outward.distinct())
        inward = tied.select("b", "root").unionByName(tied.select(F.col("a").alias("b"), "root")).where("b != root")
        edges = stored(inward.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
