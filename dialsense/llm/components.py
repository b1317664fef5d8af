"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialsense.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long) that isn't the least of its component.

    Two steps alternate until nothing changes: each node ties its greater neighbours, then its lesser
    ones, to the least it knows. The links then form stars around each component's least node.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(ordered.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = greater.groupBy("a").agg(F.min("b").alias("low"))
        lesser = greater.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(lesser.unionAll(least).distinct(), "links")
