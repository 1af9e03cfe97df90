"""Sketches and samples: distinct bikes, duration quantiles, heavy routes, an audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import utc_month
from tripflow.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals

SAMPLE_COLUMNS = ("rental_id", "start_station_id", "end_station_id", "start_date", "duration", "bike_id")


def approx_distinct_bikes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bikes per start station and UTC month (HyperLogLog++, mergeable partials)."""
    h = tables.hires(spark, folder, ["start_station_id", "bike_id", "start_date"])
    h = h.where(F.col("start_station_id").isNotNull() & F.col("bike_id").isNotNull())
    return h.groupBy(F.col("start_station_id").alias("station_id"), utc_month("start_date").alias("month")).agg(
        F.approx_count_distinct("bike_id", rsd).alias("bikes")
    )


def approx_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Exact ride count and approximate median and 90th percentile duration per start station.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a hot station needs no more memory than a quiet one; its rank
    error is at most 1/accuracy of the rides.
    """
    cols = ["start_station_id", "duration"]
    r = current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *cols]), cols)
    r = r.where(F.col("start_station_id").isNotNull() & F.col("duration").between(1, 86400))
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    out = r.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("rides"), q.alias("q")
    )
    return out.select("station_id", "rides", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"))


def heavy_hitter_routes(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Directed routes carrying at least ``share`` of all rides with both ids, with their counts.

    The number of routes is bounded by the square of the number of stations, so
    counting every route with a partial aggregation is cheaper than a sketch and
    gives exact counts: the estimate never exceeds or falls short of the truth.
    """
    h = tables.load_trips(spark, folder).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    counts = h.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("est_count"))
    # The total is summed from the route counts themselves, so the trips are scanned once.
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))


def stratified_ride_sample(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.01,
    seed: int = 42,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """About ``fraction`` of current rides from every start station, at least one per station.

    Each ride is kept when a seeded hash of its rental id falls below
    ``fraction``, independently of every other ride and of how the data is
    partitioned, so the sample is the same on every run with the same seed. The
    ride with the smallest hash of each station is kept as well, found with a
    partial aggregation; the per-station minimum table has one row per station.
    """
    r = current_rentals(
        tables.hires(spark, folder, ["loaded_at", *SAMPLE_COLUMNS]), [c for c in SAMPLE_COLUMNS if c != "rental_id"]
    )
    # The low 53 bits of a seeded 64-bit hash, as a uniform number in [0, 1).
    u = F.xxhash64(F.col("rental_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    r = r.withColumn("_u", u)
    firsts = r.groupBy(F.col("start_station_id").alias("_sid")).agg(F.min("_u").alias("_min_u"))
    firsts = broadcast_if_small(firsts, max_broadcast_rows)
    j = r.join(firsts, r["start_station_id"].eqNullSafe(firsts["_sid"]), "left")
    return j.where((F.col("_u") < fraction) | (F.col("_u") == F.col("_min_u"))).select(*SAMPLE_COLUMNS)


# DuckDB statements of the exact values the estimates are checked against.

APPROX_DISTINCT_BIKES_EXACT_SQL = """
SELECT start_station_id AS station_id, date_trunc('month', timezone('UTC', start_date))::DATE AS month,
       count(DISTINCT bike_id)::BIGINT AS bikes
FROM hires WHERE start_station_id IS NOT NULL AND bike_id IS NOT NULL GROUP BY ALL
"""

HEAVY_HITTER_ROUTES_SQL = """
WITH c AS (SELECT start_station_id, end_station_id, count(*)::BIGINT AS est_count FROM hires
           WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE est_count >= 0.001 * (SELECT sum(est_count) FROM c)
"""
