"""How each month's pair report changed as late and corrected rentals arrived.

A report has two dates: the month whose rides it counts, and the month in which it was drawn up. What is kept
is a log of changes, one row for each pair whose count differs from the month before. Any report as it was known
at any time is a sum over this log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import utc_month
from tripflow.sources import tables
from tripflow.sources.tables import TRIP_KEYS


def pair_changes(hires: DataFrame) -> DataFrame:
    """(ride_month, as_of_month, start_station_id, end_station_id, change): how each pair's count changed in a month.

    A rental that is delivered again with another pair or start month leaves one count and joins another. Deliveries
    within one month replace each other first, so a rental has at most one row for each month.
    """
    values = ["start_date", *TRIP_KEYS]
    known = hires.groupBy("rental_id", utc_month("loaded_at").alias("as_of_month")).agg(*(F.max_by(c, "loaded_at").alias(c) for c in values))
    counted = F.when(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull(), F.struct(utc_month("start_date").alias("ride_month"), *TRIP_KEYS))
    now = known.select("rental_id", "as_of_month", counted.alias("now"))
    both = now.withColumn("was", F.lag("now").over(Window.partitionBy("rental_id").orderBy("as_of_month"))).where(~F.col("now").eqNullSafe(F.col("was")))
    moved = F.array(F.struct(F.col("now").alias("pair"), F.lit(1).alias("change")), F.struct(F.col("was").alias("pair"), F.lit(-1).alias("change")))
    changes = both.select("as_of_month", F.inline(moved)).where("pair IS NOT NULL").select("pair.ride_month", "as_of_month", *(f"pair.{c}" for c in TRIP_KEYS), "change")
    return changes.groupBy("ride_month", "as_of_month", *TRIP_KEYS).agg(F.sum("change").alias("change")).where("change <> 0")


def pair_report_as_of(changes: DataFrame, month: str) -> DataFrame:
    """(ride_month, start_station_id, end_station_id, ride_count) as known at the end of ``month`` (its first day)."""
    known = changes.where(F.col("as_of_month") <= F.lit(month).cast("date"))
    return known.groupBy("ride_month", *TRIP_KEYS).agg(F.sum("change").alias("ride_count")).where("ride_count <> 0")


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per ride month and month of reporting: how many pairs changed, all rides then known, and how many were added."""
    changes = pair_changes(tables.hires(spark, folder, ["rental_id", "loaded_at", "start_date", *TRIP_KEYS]))
    monthly = changes.groupBy("ride_month", "as_of_month").agg(F.count("*").alias("changed_pairs"), F.sum("change").alias("added"))
    rides = F.sum("added").over(Window.partitionBy("ride_month").orderBy("as_of_month"))
    return monthly.select("ride_month", "as_of_month", "changed_pairs", rides.alias("rides"), "added")


# A DuckDB statement of the same result, over views named after the tables: every report is drawn up anew.

REPORT_RESTATEMENTS_SQL = """
WITH h AS (SELECT *, date_trunc('month', timezone('UTC', loaded_at))::DATE AS a FROM hires),
months AS (SELECT unnest(generate_series(min(a), max(a), INTERVAL 1 MONTH))::DATE AS a FROM h),
known AS (SELECT m.a, date_trunc('month', timezone('UTC', h.start_date))::DATE AS r, h.start_station_id AS s, h.end_station_id AS e
          FROM months m JOIN h ON h.a <= m.a
          QUALIFY row_number() OVER (PARTITION BY m.a, h.rental_id ORDER BY h.loaded_at DESC) = 1),
reports AS (SELECT a, r, s, e, count(*) AS n FROM known WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a, r, s, e FROM reports UNION SELECT (a + INTERVAL 1 MONTH)::DATE, r, s, e FROM reports),
compared AS (SELECT p.*, coalesce(x.n, 0) AS n, coalesce(y.n, 0) AS was FROM pairs p
         LEFT JOIN reports x ON (p.a, p.r, p.s, p.e) = (x.a, x.r, x.s, x.e)
         LEFT JOIN reports y ON (p.a, p.r, p.s, p.e) = ((y.a + INTERVAL 1 MONTH)::DATE, y.r, y.s, y.e)
         WHERE p.a <= (SELECT max(a) FROM months))
SELECT r AS ride_month, a AS as_of_month, count(*) FILTER (WHERE n <> was)::BIGINT AS changed_pairs,
       sum(n)::BIGINT AS rides, sum(n - was)::BIGINT AS added
FROM compared GROUP BY r, a HAVING count(*) FILTER (WHERE n <> was) > 0
"""
