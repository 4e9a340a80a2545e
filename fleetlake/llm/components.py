"""Connected components of a graph given as an edge table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored


def _star(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of them and the node.

    The minimum is aggregated before the shuffle and joined back, so a node with very many
    neighbours is never held in one task.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = edges.join(least, "a")
    if keep_larger:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of ``a``-``b`` edges.

    Alternates large-star and small-star steps until the edges no longer change; components
    shrink to stars in a number of steps that grows with the logarithm of their size. Self
    links and repeated edges are harmless.
    """
    edges = edges.filter("a <> b").select("a", "b")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _star(both, keep_larger=True)
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_star(downward, keep_larger=False).filter("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
