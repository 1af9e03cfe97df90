"""Per-bike jobs: odometer, usage, relocations, overlapping rides, ride chains, implausible rides.

A bike's rides are a sequence ordered by start time. Jobs that compare a ride
with the previous one use ``tripflow.operators.sequences``, which works per bike
and day so no bike's history lands in a single task; the overlap search is an
interval join on (bike, day) buckets rather than a comparison of every pair of a
bike's rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import seconds_between, utc_date
from tripflow.operators.pairs import with_ride_km
from tripflow.operators.sequences import fill_forward, previous_row
from tripflow.plans.geodesic_sql import GEODESIC_CTES, STATION_POINTS_SQL
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals
from tripflow.sources.stations import station_points

CHAIN_GAP_S = 1800


def _rides(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    needed = sorted(set(columns) | {"loaded_at"})
    return current_rentals(tables.hires(spark, folder, ["rental_id", *needed]), columns)


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return station_points(tables.load_stations(spark, folder))


def bike_odometer(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, measured rides and total geodesic km per bike."""
    r = _rides(spark, folder, ["bike_id", "start_station_id", "end_station_id"]).where(F.col("bike_id").isNotNull())
    r = with_ride_km(r, _points(spark, folder))
    return r.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("km").alias("measured_rides"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("total_km"),
    )


def bike_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, minutes used and idle share per bike and UTC start day."""
    r = _rides(spark, folder, ["bike_id", "duration", "start_date"])
    r = r.where(F.col("bike_id").isNotNull() & F.col("duration").between(0, 86400))
    out = r.groupBy("bike_id", utc_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), (F.sum("duration") / 60.0).alias("minutes_used")
    )
    return out.withColumn("idle_share", 1 - F.col("minutes_used") / 1440.0)


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rides starting at a different dock from where the bike's previous ride ended."""
    r = _rides(spark, folder, ["bike_id", "start_date", "start_station_id", "end_station_id", "end_date"])
    r = r.where(F.col("bike_id").isNotNull())
    p = previous_row(
        r, ["bike_id"], ["start_date", "rental_id"], ["end_station_id", "end_date"], utc_date("start_date")
    )
    moved = (
        F.col("_has_prev")
        & F.col("prev_end_station_id").isNotNull()
        & F.col("start_station_id").isNotNull()
        & (F.col("prev_end_station_id") != F.col("start_station_id"))
    )
    return p.where(moved).select(
        "bike_id",
        "rental_id",
        F.col("prev_end_station_id").alias("from_station"),
        F.col("start_station_id").alias("to_station"),
        F.col("prev_end_date").alias("left_at"),
        F.col("start_date").alias("picked_at"),
    )


def bike_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a bike's rides whose time intervals overlap, with the overlap in seconds.

    For a pair ordered by start, the later ride starts inside the earlier one.
    Each ride is listed under every UTC day its interval touches, the later
    ride's start day is the join key, so each overlapping pair is found exactly
    once and rides far apart in time are never compared.
    """
    r = _rides(spark, folder, ["bike_id", "start_date", "end_date"])
    r = r.where(F.col("bike_id").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    spans = r.select(
        "bike_id",
        F.col("rental_id").alias("a_id"),
        F.col("start_date").alias("a_start"),
        F.col("end_date").alias("a_end"),
        F.explode(F.sequence(utc_date("start_date"), utc_date("end_date"))).alias("day"),
    )
    starts = r.select(
        "bike_id",
        F.col("rental_id").alias("b_id"),
        F.col("start_date").alias("b_start"),
        F.col("end_date").alias("b_end"),
        utc_date("start_date").alias("day"),
    )
    # a is the earlier ride (by start, then id); b starts strictly before a ends.
    earlier = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))
    )
    overlap = (F.col("a_start") < F.col("b_end")) & (F.col("b_start") < F.col("a_end"))
    pairs = spans.join(starts, ["bike_id", "day"]).where(earlier & overlap)
    return pairs.select(
        "bike_id",
        F.least("a_id", "b_id").alias("first_rental"),
        F.greatest("a_id", "b_id").alias("second_rental"),
        seconds_between("b_start", F.least("a_end", "b_end")).alias("overlap_s"),
    )


def bike_trip_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of a bike's rides, each starting at the previous ride's end dock within 30 minutes."""
    r = _rides(spark, folder, ["bike_id", "start_date", "end_date", "start_station_id", "end_station_id"])
    r = r.where(F.col("bike_id").isNotNull() & F.col("end_date").isNotNull())
    day = utc_date("start_date")
    p = previous_row(r, ["bike_id"], ["start_date", "rental_id"], ["end_station_id", "end_date"], day)
    continues = (
        F.col("_has_prev")
        & F.col("start_station_id").isNotNull()
        & (F.col("start_station_id") == F.col("prev_end_station_id"))
        & F.col("prev_end_date").isNotNull()
        & (F.unix_micros("start_date") - F.unix_micros("prev_end_date")).between(0, CHAIN_GAP_S * 1_000_000)
    )
    starts = p.withColumn("_starts", ~F.coalesce(continues, F.lit(False)))
    chained = fill_forward(
        starts,
        ["bike_id"],
        ["start_date", "rental_id"],
        F.when(F.col("_starts"), F.col("rental_id")),
        utc_date("start_date"),
        "first_rental",
    )
    order = F.struct("start_date", "rental_id")
    return chained.groupBy("bike_id", "first_rental").agg(
        F.count(F.lit(1)).alias("rides"),
        F.min("start_date").alias("started_at"),
        F.max_by("end_date", order).alias("ended_at"),
    )


def implausible_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Current rides breaking a plausibility rule, with the first rule broken and the implied speed."""
    r = _rides(spark, folder, ["duration", "start_station_id", "end_station_id"])
    r = with_ride_km(r, _points(spark, folder))
    speed = F.when(F.col("km").isNotNull() & (F.col("duration") > 0), F.col("km") / (F.col("duration") / 3600.0))
    flag = (
        F.when(F.col("duration") < 0, F.lit("negative_duration"))
        .when(F.col("duration") > 86400, F.lit("over_day"))
        .when(speed > 40, F.lit("too_fast"))
        .when((F.col("km") > 1) & (F.col("duration") < 60), F.lit("too_short"))
    )
    out = r.select("rental_id", flag.alias("flag"), "duration", "km", speed.alias("speed_kmh"))
    return out.where(F.col("flag").isNotNull())


def daily_network_km(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, measured rides and geodesic km ridden across the network per UTC day."""
    r = _rides(spark, folder, ["start_date", "start_station_id", "end_station_id"])
    r = with_ride_km(r, _points(spark, folder))
    out = r.groupBy(utc_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("km").alias("measured_rides"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("total_km"),
    )
    return out.withColumn("avg_km", F.col("total_km") / F.when(F.col("measured_rides") > 0, F.col("measured_rides")))


def distance_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Ride lengths in one-kilometre bins per bike model, the last bin holding all longer rides."""
    r = _rides(spark, folder, ["bike_model", "start_station_id", "end_station_id"])
    r = with_ride_km(r, _points(spark, folder)).where(F.col("km").isNotNull())
    b = F.when(F.col("km") < bins, F.floor("km")).otherwise(F.lit(bins)).cast("int")
    counted = r.groupBy("bike_model", b.alias("bin")).agg(F.count(F.lit(1)).alias("rides"))
    # One row per model and bin: at most bins + 1 rows per model.
    return counted.withColumn("share", F.col("rides") / F.sum("rides").over(Window.partitionBy("bike_model")))


# DuckDB statements of the same results, over views named after the tables.

_CUR_KM = f"""
WITH cur AS (SELECT * FROM hires QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1),
pts AS ({STATION_POINTS_SQL}),
legs AS (
  SELECT c.*, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
  FROM cur c LEFT JOIN pts a ON c.start_station_id = a.id LEFT JOIN pts b ON c.end_station_id = b.id),
{GEODESIC_CTES}
"""

BIKE_ODOMETER_SQL = (
    _CUR_KM
    + """
SELECT bike_id, count(*)::BIGINT AS rides, count(km)::BIGINT AS measured_rides, coalesce(sum(km), 0.0) AS total_km
FROM legs_km WHERE bike_id IS NOT NULL GROUP BY ALL
"""
)

IMPLAUSIBLE_RIDES_SQL = (
    _CUR_KM
    + """,
s AS (SELECT *, CASE WHEN km IS NOT NULL AND duration > 0 THEN km / (duration / 3600.0) END AS speed_kmh FROM legs_km)
SELECT rental_id,
       CASE WHEN duration < 0 THEN 'negative_duration' WHEN duration > 86400 THEN 'over_day'
            WHEN speed_kmh > 40 THEN 'too_fast' WHEN km > 1 AND duration < 60 THEN 'too_short' END AS flag,
       duration, km, speed_kmh
FROM s WHERE flag IS NOT NULL
"""
)

DAILY_NETWORK_KM_SQL = (
    _CUR_KM
    + """
SELECT timezone('UTC', start_date)::DATE AS day, count(*)::BIGINT AS rides, count(km)::BIGINT AS measured_rides,
       coalesce(sum(km), 0.0) AS total_km, sum(km) / nullif(count(km), 0) AS avg_km
FROM legs_km GROUP BY ALL
"""
)

DISTANCE_HISTOGRAM_SQL = (
    _CUR_KM
    + """,
b AS (SELECT bike_model, (CASE WHEN km < 20 THEN floor(km) ELSE 20 END)::INT AS bin, count(*)::BIGINT AS rides
      FROM legs_km WHERE km IS NOT NULL GROUP BY ALL)
SELECT *, rides / sum(rides) OVER (PARTITION BY bike_model) AS share FROM b
"""
)

_CUR_BIKE = """
WITH cur AS (SELECT * FROM hires QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1)
"""

BIKE_DAILY_USAGE_SQL = (
    _CUR_BIKE
    + """
SELECT bike_id, timezone('UTC', start_date)::DATE AS day, count(*)::BIGINT AS rides,
       sum(duration) / 60.0 AS minutes_used, 1 - sum(duration) / 60.0 / 1440.0 AS idle_share
FROM cur WHERE bike_id IS NOT NULL AND duration BETWEEN 0 AND 86400 GROUP BY ALL
"""
)

BIKE_RELOCATIONS_SQL = (
    _CUR_BIKE
    + """,
p AS (SELECT *, lag(end_station_id) OVER w AS prev_end, lag(end_date) OVER w AS prev_end_date,
             row_number() OVER w AS pos
      FROM cur WHERE bike_id IS NOT NULL
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, rental_id))
SELECT bike_id, rental_id, prev_end AS from_station, start_station_id AS to_station, prev_end_date AS left_at,
       start_date AS picked_at
FROM p WHERE pos > 1 AND prev_end IS NOT NULL AND start_station_id IS NOT NULL AND prev_end <> start_station_id
"""
)

BIKE_OVERLAPS_SQL = (
    _CUR_BIKE
    + """,
r AS (SELECT * FROM cur WHERE bike_id IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
SELECT a.bike_id, a.rental_id AS first_rental, b.rental_id AS second_rental,
       ((epoch_us(least(a.end_date, b.end_date)) - epoch_us(greatest(a.start_date, b.start_date))) // 1000000)::BIGINT
         AS overlap_s
FROM r a JOIN r b ON a.bike_id = b.bike_id AND a.rental_id < b.rental_id
WHERE a.start_date < b.end_date AND b.start_date < a.end_date
"""
)

BIKE_TRIP_CHAINS_SQL = (
    _CUR_BIKE
    + """,
p AS (SELECT *, lag(end_station_id) OVER w AS prev_end, lag(end_date) OVER w AS prev_end_date,
             row_number() OVER w AS pos
      FROM cur WHERE bike_id IS NOT NULL AND end_date IS NOT NULL
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, rental_id)),
s AS (SELECT *, NOT coalesce(pos > 1 AND start_station_id IS NOT NULL AND start_station_id = prev_end
                  AND prev_end_date IS NOT NULL
                  AND epoch_us(start_date) - epoch_us(prev_end_date) BETWEEN 0 AND 1800000000, false) AS starts
      FROM p),
c AS (SELECT *, sum(starts::INT) OVER (PARTITION BY bike_id ORDER BY start_date, rental_id) AS chain FROM s)
SELECT bike_id, arg_min(rental_id, (start_date, rental_id)) AS first_rental, count(*)::BIGINT AS rides,
       min(start_date) AS started_at, arg_max(end_date, (start_date, rental_id)) AS ended_at
FROM c GROUP BY bike_id, chain
"""
)
