"""Joining rides or pairs to the station lookup.

The lookup has one row per station id, so it is small for any real network, but
its size is checked before it is broadcast: above ``max_broadcast_rows`` the
join is left to Spark's shuffle join (and adaptive execution), so a huge lookup
can never be shipped whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geodesic import geodesic_km

# About 24 bytes a row: two million rows stay well under 100 MB per executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def rows_up_to(df: DataFrame, limit: int) -> int:
    """Number of rows of ``df`` now, counting no further than ``limit + 1``."""
    return df.limit(limit + 1).count()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count reads the side once; only use it on dimension-sized inputs.
    """
    return F.broadcast(df) if rows_up_to(df, max_rows) <= max_rows else df


def spread_for_compute(df: DataFrame) -> DataFrame:
    """Spread a small but CPU-heavy table over all cores before an expensive expression.

    Adaptive execution merges small shuffle outputs into one partition, which
    would evaluate every distance in a single task. A round-robin repartition to
    the cluster's parallelism keeps the work spread; the tables passed here are
    bounded by the number of station pairs, so the extra shuffle is cheap.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def attach_points(
    df: DataFrame,
    points: DataFrame,
    how: str = "inner",
    start: str = "start_station_id",
    end: str = "end_station_id",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``start_lat``, ``start_lon``, ``end_lat``, ``end_lon`` from the lookup.

    ``how="inner"`` keeps rows whose two stations both have a point;
    ``how="left"`` keeps every row, with null points for unknown stations.
    The lookup is joined twice, once per end; Spark reuses one broadcast for both.
    """
    pts = broadcast_if_small(points, max_broadcast_rows)
    a = pts.select(F.col("id").alias("_a_id"), F.col("latitude").alias("start_lat"), F.col("longitude").alias("start_lon"))
    b = pts.select(F.col("id").alias("_b_id"), F.col("latitude").alias("end_lat"), F.col("longitude").alias("end_lon"))
    out = df.join(a, df[start] == a["_a_id"], how).join(b, df[end] == b["_b_id"], how)
    return out.drop("_a_id", "_b_id")


def point_distance_km() -> Column:
    """Geodesic km between the attached start and end points."""
    return geodesic_km("start_lat", "start_lon", "end_lat", "end_lon")
