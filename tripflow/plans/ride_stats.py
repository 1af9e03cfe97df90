"""Ride analytics over current rentals: flows, profiles, routes, rankings.

Every job here starts from the latest version of each rental (see
``tripflow.sources.rentals``), carrying only the columns it needs. Aggregations
run with map-side partial aggregation, so a hot station such as a central
interchange is collapsed before the shuffle. Windows are only applied after
aggregation, where a partition holds at most one row per day, month or station.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import is_weekend, utc_date, utc_hour, utc_month
from tripflow.operators.ranking import top_k_with_ties
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals as _current_rentals

# The span of the ride history that per-day averages are taken over.
HISTORY_START = datetime.date(2022, 1, 1)
HISTORY_END = datetime.date(2024, 12, 31)


def _rides(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    needed = sorted(set(columns) | {"loaded_at"})
    return _current_rentals(tables.hires(spark, folder, ["rental_id", *needed]), columns)


def current_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rental id: all columns of its latest delivered version."""
    return _current_rentals(tables.hires(spark, folder))


def write_current_rentals(spark: SparkSession, folder: str, out_path: str) -> None:
    """Store current rentals as Parquet partitioned by start month, so jobs can prune by month.

    Rows are range-partitioned on (month, rental id): a month spreads over as
    many tasks as its size needs, and each task writes files for few months.
    """
    rentals = current_rentals(spark, folder).withColumn("start_month", utc_month("start_date"))
    ordered = rentals.repartitionByRange("start_month", "rental_id")
    ordered.write.mode("errorifexists").partitionBy("start_month").parquet(out_path)


def station_daily_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net flow per station and UTC day."""
    r = _rides(spark, folder, ["start_station_id", "start_date", "end_station_id", "end_date"])
    # One pass: each ride becomes a departure row and an arrival row.
    moves = r.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    utc_date("start_date").alias("day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.when(F.col("end_date").isNotNull(), F.col("end_station_id")).alias("station_id"),
                    utc_date("end_date").alias("day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    out = (
        moves.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def _days_of_kind(start: datetime.date, end: datetime.date) -> tuple[int, int]:
    """(weekend days, weekdays) in [start, end]."""
    days = (end - start).days + 1
    weekend = sum(1 for i in range(days) if (start + datetime.timedelta(days=i)).weekday() >= 5)
    return weekend, days - weekend


def hourly_departure_profile(
    spark: SparkSession,
    folder: str,
    start: datetime.date = HISTORY_START,
    end: datetime.date = HISTORY_END,
) -> DataFrame:
    """Departures per station, weekday/weekend and UTC hour, and their average per day of that kind."""
    weekend_days, weekdays = _days_of_kind(start, end)
    r = _rides(spark, folder, ["start_station_id", "start_date"]).where(F.col("start_station_id").isNotNull())
    counted = r.groupBy(
        F.col("start_station_id").alias("station_id"),
        is_weekend(utc_date("start_date")).alias("is_weekend"),
        utc_hour("start_date").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("rides"))
    return counted.withColumn(
        "avg_per_day", F.col("rides") / F.when(F.col("is_weekend"), F.lit(weekend_days)).otherwise(F.lit(weekdays))
    )


def _pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = _rides(spark, folder, ["start_station_id", "end_station_id"])
    r = r.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return r.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("ride_count"))


def top_routes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k busiest directed pairs of current rides, ties at the cut kept."""
    return top_k_with_ties(_pair_counts(spark, folder), "ride_count", k).select(
        "start_station_id", "end_station_id", "ride_count", "rank"
    )


def top_destinations_per_station(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each start station's k most frequent destinations, ties kept, with their share."""
    counts = _pair_counts(spark, folder)
    # A start station has at most one row per destination, so a partition is
    # bounded by the number of stations however many rides it has.
    w = Window.partitionBy("start_station_id")
    ranked = counts.select(
        "*",
        F.rank().over(w.orderBy(F.col("ride_count").desc())).alias("rank"),
        (F.col("ride_count") / F.sum("ride_count").over(w)).alias("share"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "start_station_id", "end_station_id", "ride_count", F.col("rank").cast("int"), "share"
    )


def pair_asymmetry(spark: SparkSession, folder: str) -> DataFrame:
    """Rides each way between two different stations, and the imbalance."""
    r = _rides(spark, folder, ["start_station_id", "end_station_id"])
    r = r.where(
        F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
        & (F.col("start_station_id") != F.col("end_station_id"))
    )
    a = F.least("start_station_id", "end_station_id")
    b = F.greatest("start_station_id", "end_station_id")
    out = r.groupBy(a.alias("station_a"), b.alias("station_b")).agg(
        F.count(F.when(F.col("start_station_id") < F.col("end_station_id"), 1)).alias("a_to_b"),
        F.count(F.when(F.col("start_station_id") > F.col("end_station_id"), 1)).alias("b_to_a"),
    )
    return out.withColumn(
        "imbalance", (F.col("a_to_b") - F.col("b_to_a")) / (F.col("a_to_b") + F.col("b_to_a"))
    )


def round_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per start station: rides, rides back to the same dock, and their share."""
    r = _rides(spark, folder, ["start_station_id", "end_station_id"])
    r = r.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    out = r.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("start_station_id") == F.col("end_station_id"), 1)).alias("round_trips"),
    )
    return out.withColumn("share", F.col("round_trips") / F.col("rides"))


def pair_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per directed pair over durations of 1 s to one day.

    The median is exact: Spark's discrete percentile keeps a count per distinct
    value, and durations have at most 86,400 distinct values, so even a pair
    holding a third of all rides needs bounded memory, merged across partitions.
    """
    r = _rides(spark, folder, ["start_station_id", "end_station_id", "duration"])
    r = r.where(
        F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
        & F.col("duration").between(1, 86400)
    )
    return r.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.min("duration").alias("min_s"),
        F.max("duration").alias("max_s"),
        F.avg("duration").alias("avg_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("bigint").alias("median_s"),
    )


def monthly_rides_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rides and hours ridden per UTC month and bike model (null model its own group)."""
    r = _rides(spark, folder, ["start_date", "bike_model", "duration"])
    return r.groupBy(utc_month("start_date").alias("month"), "bike_model").agg(
        F.count(F.lit(1)).alias("rides"),
        (
            F.coalesce(F.sum(F.when(F.col("duration").between(0, 86400), F.col("duration"))), F.lit(0)) / 3600.0
        ).alias("hours"),
    )


def _daily_departures(spark: SparkSession, folder: str) -> DataFrame:
    r = _rides(spark, folder, ["start_station_id", "start_date"]).where(F.col("start_station_id").isNotNull())
    return r.groupBy(F.col("start_station_id").alias("station_id"), utc_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def _every_day(daily: DataFrame) -> DataFrame:
    """Daily departures with a zero for the days in between on which a station had none."""
    spans = daily.groupBy("station_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("station_id", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(daily, ["station_id", "day"], "left").select(
        "station_id", "day", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures")
    )


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a station had at least twice or at most half its usual departures, by more than chance explains.

    Usual is the lower median of the same weekday in the four weeks before and the four after, so a
    season's rise or a long closure counts as usual soon. Days with fewer than four such dates are left out.
    """
    filled = _every_day(_daily_departures(spark, folder))
    # Partitions hold one row per week of one station, seven days apart.
    w = Window.partitionBy("station_id", F.dayofweek("day")).orderBy("day")
    around = F.array_sort(F.concat(*(F.collect_list("departures").over(w.rowsBetween(*rows)) for rows in ((-4, -1), (1, 4)))))
    compared = filled.select("station_id", "day", "departures", around.alias("around")).where(F.size("around") >= 4)
    usual = F.get("around", F.expr("(size(around) - 1) div 2").cast("int"))
    found = compared.select("station_id", "day", "departures", usual.alias("usual"))
    return found.where(
        "(departures >= 2 * usual OR 2 * departures <= usual)"
        " AND (departures - usual) * (departures - usual) > 16 * (usual + 1)"
    )


def rolling_7day_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per station and day, zero-filled, with the trailing seven-day sum and mean."""
    filled = _every_day(_daily_departures(spark, folder))
    # Partitions hold one row per day of one station.
    w = Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select(
        "station_id",
        "day",
        "departures",
        F.sum("departures").over(w).cast("bigint").alias("rolling_7d"),
    ).withColumn("rolling_avg", F.col("rolling_7d") / 7.0)


def station_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by departures within each month, with the change from the previous month."""
    r = _rides(spark, folder, ["start_station_id", "start_date"]).where(F.col("start_station_id").isNotNull())
    monthly = r.groupBy(F.col("start_station_id").alias("station_id"), utc_month("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    # A month partition holds one row per station.
    ranked = monthly.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("departures").desc())).cast("int")
    )
    prev = monthly.select(
        "station_id", F.add_months("month", 1).alias("month"), F.col("departures").alias("prev_departures")
    )
    out = ranked.join(prev, ["station_id", "month"], "left")
    return out.select(
        "station_id",
        "month",
        "departures",
        "rank",
        "prev_departures",
        (F.col("departures") / F.col("prev_departures") - 1).alias("growth"),
    )


# DuckDB statements of the same results, over views named after the tables.

CURRENT_RENTALS_SQL = """
SELECT * FROM hires QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
"""

_CUR = f"cur AS ({CURRENT_RENTALS_SQL})"

STATION_DAILY_FLOWS_SQL = f"""
WITH {_CUR},
moves AS (
  SELECT start_station_id AS station_id, timezone('UTC', start_date)::DATE AS day, 1 AS dep, 0 AS arr
  FROM cur WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, timezone('UTC', end_date)::DATE, 0, 1
  FROM cur WHERE end_station_id IS NOT NULL AND end_date IS NOT NULL)
SELECT station_id, day, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net
FROM moves GROUP BY ALL
"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH {_CUR},
c AS (SELECT start_station_id AS station_id,
             dayofweek(timezone('UTC', start_date)) IN (0, 6) AS is_weekend,
             hour(timezone('UTC', start_date))::INT AS hour,
             count(*)::BIGINT AS rides
      FROM cur WHERE start_station_id IS NOT NULL GROUP BY ALL)
SELECT *, rides / CASE WHEN is_weekend THEN 314.0 ELSE 782.0 END AS avg_per_day FROM c
"""

_PAIR_COUNTS = f"""
WITH {_CUR},
pc AS (SELECT start_station_id, end_station_id, count(*)::BIGINT AS ride_count FROM cur
       WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
"""

TOP_ROUTES_SQL = (
    _PAIR_COUNTS
    + """
SELECT * FROM (SELECT *, (rank() OVER (ORDER BY ride_count DESC))::INT AS rank FROM pc) WHERE rank <= 20
"""
)

TOP_DESTINATIONS_PER_STATION_SQL = (
    _PAIR_COUNTS
    + """
SELECT * FROM (
  SELECT start_station_id, end_station_id, ride_count,
         (rank() OVER (PARTITION BY start_station_id ORDER BY ride_count DESC))::INT AS rank,
         ride_count / sum(ride_count) OVER (PARTITION BY start_station_id) AS share
  FROM pc) WHERE rank <= 3
"""
)

PAIR_ASYMMETRY_SQL = f"""
WITH {_CUR}
SELECT least(start_station_id, end_station_id) AS station_a, greatest(start_station_id, end_station_id) AS station_b,
       count(*) FILTER (WHERE start_station_id < end_station_id)::BIGINT AS a_to_b,
       count(*) FILTER (WHERE start_station_id > end_station_id)::BIGINT AS b_to_a,
       (a_to_b - b_to_a) / (a_to_b + b_to_a) AS imbalance
FROM cur WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
GROUP BY ALL
"""

ROUND_TRIP_SHARE_SQL = f"""
WITH {_CUR}
SELECT start_station_id AS station_id, count(*)::BIGINT AS rides,
       count(*) FILTER (WHERE start_station_id = end_station_id)::BIGINT AS round_trips,
       round_trips / rides AS share
FROM cur WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""

PAIR_DURATION_STATS_SQL = f"""
WITH {_CUR},
r AS (SELECT start_station_id, end_station_id, duration,
             row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY duration) AS pos,
             count(*) OVER (PARTITION BY start_station_id, end_station_id) AS n
      FROM cur WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        AND duration BETWEEN 1 AND 86400)
SELECT start_station_id, end_station_id, count(*)::BIGINT AS rides, min(duration) AS min_s, max(duration) AS max_s,
       avg(duration) AS avg_s, max(duration) FILTER (WHERE pos = ceil(n / 2.0)) AS median_s
FROM r GROUP BY ALL
"""

MONTHLY_RIDES_BY_MODEL_SQL = f"""
WITH {_CUR}
SELECT date_trunc('month', timezone('UTC', start_date))::DATE AS month, bike_model, count(*)::BIGINT AS rides,
       coalesce(sum(duration) FILTER (WHERE duration BETWEEN 0 AND 86400), 0) / 3600.0 AS hours
FROM cur GROUP BY ALL
"""

_DAILY = f"""
WITH {_CUR},
daily AS (SELECT start_station_id AS station_id, timezone('UTC', start_date)::DATE AS day, count(*) AS departures
          FROM cur WHERE start_station_id IS NOT NULL GROUP BY ALL)
"""

ROLLING_7DAY_DEPARTURES_SQL = (
    _DAILY
    + """,
spans AS (SELECT station_id, min(day) AS first, max(day) AS last FROM daily GROUP BY ALL),
cal AS (SELECT station_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans),
filled AS (SELECT c.station_id, c.day, coalesce(d.departures, 0)::BIGINT AS departures
           FROM cal c LEFT JOIN daily d USING (station_id, day))
SELECT station_id, day, departures,
       (sum(departures) OVER (PARTITION BY station_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING
                              AND CURRENT ROW))::BIGINT AS rolling_7d,
       rolling_7d / 7.0 AS rolling_avg
FROM filled
"""
)

UNUSUAL_DAYS_SQL = (
    _DAILY
    + """,
spans AS (SELECT station_id, min(day) AS first, max(day) AS last FROM daily GROUP BY ALL),
cal AS (SELECT station_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans),
filled AS (SELECT c.station_id, c.day, coalesce(d.departures, 0)::BIGINT AS departures
           FROM cal c LEFT JOIN daily d USING (station_id, day)),
near AS (SELECT a.station_id, a.day, a.departures, list_sort(list(b.departures)) AS others
         FROM filled a JOIN filled b ON a.station_id = b.station_id AND abs(a.day - b.day) IN (7, 14, 21, 28)
         GROUP BY ALL),
judged AS (SELECT station_id, day, departures, others[(len(others) + 1) // 2] AS usual FROM near WHERE len(others) >= 4)
SELECT * FROM judged
WHERE (departures >= 2 * usual OR departures <= usual / 2) AND (departures - usual) ** 2 > 16 * (usual + 1)
"""
)

STATION_MONTHLY_RANK_SQL = f"""
WITH {_CUR},
m AS (SELECT start_station_id AS station_id, date_trunc('month', timezone('UTC', start_date))::DATE AS month,
             count(*)::BIGINT AS departures
      FROM cur WHERE start_station_id IS NOT NULL GROUP BY ALL)
SELECT a.station_id, a.month, a.departures,
       (dense_rank() OVER (PARTITION BY a.month ORDER BY a.departures DESC))::INT AS rank,
       p.departures AS prev_departures, a.departures / p.departures - 1 AS growth
FROM m a LEFT JOIN m p ON p.station_id = a.station_id AND p.month = a.month - INTERVAL 1 MONTH
"""
