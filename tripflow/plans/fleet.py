"""How much of the fleet is in use at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.plans.ride_stats import CURRENT_RENTALS_SQL
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals

_DAY = 86_400_000_000  # microseconds


def rides_in_use(rides: DataFrame) -> DataFrame:
    """(day, peak_rides, peak_at, avg_rides) of (start_date, end_date): the most rides under way at once, and when first.

    Each start adds one ride and each end takes one off. These changes are added up within each day first, then over
    the days, which are few; days on which nothing starts or ends are filled in from the one before.
    """
    real = rides.where("end_date > start_date")
    change = F.array(F.struct(F.col("start_date").alias("time"), F.lit(1).alias("change")), F.struct(F.col("end_date").alias("time"), F.lit(-1).alias("change")))
    moments = real.select(F.inline(change)).groupBy("time").agg(F.sum("change").alias("change")).withColumn("day", utc_date("time"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("time"))
    into_day = F.pmod(F.unix_micros("time"), F.lit(_DAY))
    daily = moments.select("day", "time", "change", so_far.alias("level"), into_day.alias("at")).groupBy("day").agg(
        F.sum("change").alias("change"),
        F.max(F.struct("level", (-F.col("at")).alias("at"))).alias("top"),
        F.min("at").alias("first"),
        F.sum(F.col("change") * (_DAY - F.col("at"))).alias("ride_time"),
    )
    days = Window.orderBy("day")  # one row for each day
    carried = daily.select("*", (F.sum("change").over(days) - F.col("change")).alias("before"), F.lead("day").over(days).alias("next"))
    midnight = (F.col("first") > 0) & (F.col("before") >= F.col("before") + F.col("top.level"))
    busy = carried.select(
        "day",
        F.when(midnight, F.col("before")).otherwise(F.col("before") + F.col("top.level")).alias("peak_rides"),
        F.when(midnight, F.lit(0)).otherwise(-F.col("top.at")).alias("at"),
        (F.col("before") + F.col("ride_time") / _DAY).alias("avg_rides"),
    )
    after = F.col("before") + F.col("change")
    gaps = carried.where((F.datediff("next", "day") > 1) & (after > 0))
    still = gaps.select(F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), after.alias("peak_rides"), F.lit(0).cast("bigint").alias("at"), after.cast("double").alias("avg_rides"))
    peak_at = F.timestamp_micros(F.unix_date("day").cast("bigint") * _DAY + F.col("at"))
    return busy.unionByName(still).where("peak_rides > 0").select("day", "peak_rides", peak_at.alias("peak_at"), "avg_rides")


def daily_peak_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the most rides under way at once across the network, when that was first, and the average."""
    times = ["start_date", "end_date"]
    return rides_in_use(current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *times]), times))


# A DuckDB statement of the same result, over views named after the tables.

DAILY_PEAK_IN_USE_SQL = f"""
WITH r AS (SELECT timezone('UTC', start_date) AS s, timezone('UTC', end_date) AS e FROM ({CURRENT_RENTALS_SQL}) WHERE end_date > start_date),
cut AS (SELECT s, e, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS d FROM r),
part AS (SELECT d, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e FROM cut WHERE e > d),
levels AS (SELECT d, t, sum(sum(n)) OVER (PARTITION BY d ORDER BY t) AS level
       FROM (SELECT d, s AS t, 1 AS n FROM part UNION ALL SELECT d, e, -1 FROM part) GROUP BY d, t),
top AS (SELECT d, t, level FROM levels WHERE t < d + INTERVAL 1 DAY QUALIFY row_number() OVER (PARTITION BY d ORDER BY level DESC, t) = 1)
SELECT d::DATE AS day, level::BIGINT AS peak_rides, timezone('UTC', t) AS peak_at,
       (SELECT sum(epoch_us(e) - epoch_us(s)) FROM part WHERE part.d = top.d) / 8.64e10 AS avg_rides
FROM top
"""
