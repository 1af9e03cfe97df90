"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.storage import stored


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another one; the component is its smallest node.

    Each round hangs every node's neighbours on the smallest of them, first those above the node, then those
    below it. Long chains shrink by half or more, so the rounds grow with the logarithm of the graph, and the
    work ends only when nothing changes. Edges with a null end are left out.
    """
    pairs = stored(_distinct(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())))
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        before = state
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upper = stored(_distinct(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))))
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(_distinct(lower.union(lowest.select("a", "low"))))
