"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of an edge.

    ``edges`` has long columns ``a`` and ``b``.  Large and small stars take turns: neighbours are
    re-attached to the smallest of them until only stars are left, which takes a number of turns
    that grows with the logarithm of the graph.  Each turn is checkpointed.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links if not larger else links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            moved = (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
                     .union(least.select("a", F.col("root").alias("b"))))
        return moved.where("a <> b").distinct()

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        links = star(star(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
