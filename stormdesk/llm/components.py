"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormdesk.llm.frames import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Name each node of the links (a, b) by the smallest node it is connected with.

    Returns `node` and `component`. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node next to it. A
    component so turns into a star around its smallest node, in a number of
    rounds that grows with the logarithm of its size.
    """
    edges = cut_lineage(_ordered(links.select("a", "b")))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _ordered(both.where("b > a").join(smallest, "a").select("low", F.col("b")).toDF("a", "b"))
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(lowest, "b").select(F.col("low"), F.when(F.col("a") == F.col("low"), F.col("b")).otherwise(F.col("a")))
        edges = cut_lineage(_ordered(small.toDF("a", "b")))
        # The links stop changing when every component is a star.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its smaller node to its larger; none from a node to itself."""
    smaller, larger = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.where("a <> b").select(smaller, larger).distinct()
