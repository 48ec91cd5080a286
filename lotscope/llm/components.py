"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` holds pairs of nodes in columns ``a`` and ``b``; the result has
    columns ``node`` and ``component``, without rows for nodes that no link
    names.  Large-star and small-star steps alternate until nothing changes:
    each hangs a node's neighbours under the smallest of them, so paths shrink
    by half or more at a time.  Every round is written to the shared
    checkpoint folder; only a count and a checksum reach the driver.
    """
    edges = links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
