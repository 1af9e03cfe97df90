"""Top-k with ties, without moving a whole table into one task.

A global window (``rank() over (order by n desc)``) puts every row into a single
partition. Here the cut is found first with a distributed top-k (each partition
keeps k candidates, then they are merged), rows at or above the cut are kept, and
ranks are computed over the distinct counts of the kept rows, of which there are
at most k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, order_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``order_col`` descending is at most k, with that rank.

    The rank of a row is 1 plus the number of rows with a strictly larger value,
    so ties at the cut are all kept. Null values are never kept.
    """
    cut = df.select(order_col).where(F.col(order_col).isNotNull()).orderBy(F.col(order_col).desc()).limit(k)
    threshold = cut.select(F.min(order_col)).scalar()
    kept = df.where(F.col(order_col) >= threshold)
    # At most k distinct values can be at or above the k-th largest one.
    levels = kept.groupBy(order_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        order_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(levels), order_col)
