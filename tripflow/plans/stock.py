"""Bikes standing at the docks, compared with the rides that take and bring them.

Polls and rides are two event tables. They are merged into one sequence per dock, with one row for each moment
at which something happened, so neither has to be searched for the rows of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.operators.sequences import since_marked
from tripflow.plans.ride_stats import CURRENT_RENTALS_SQL
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals

_HOUR, _DAY = 3_600_000_000, 86_400_000_000  # microseconds


def usable_polls(feed: DataFrame) -> DataFrame:
    """(station_id, time, nb_bikes) of the polls with a possible number of bikes; repeats may remain."""
    possible = "station_id IS NOT NULL AND nb_bikes >= 0 AND nb_bikes <= nb_docks"
    return feed.where(possible).select("station_id", F.col("observed_at").alias("time"), F.col("nb_bikes").cast("bigint").alias("nb_bikes"))


def dock_events(feed: DataFrame, rides: DataFrame) -> DataFrame:
    """(station_id, time, nb_bikes, departures, arrivals): each moment at which a dock was polled or used.

    ``nb_bikes`` is null where there was no poll. A ride's side without a dock or a time is left out.
    """
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("time"), F.lit(1).cast("bigint").alias("departures"), none.alias("arrivals")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_date").alias("time"), none.alias("departures"), F.lit(1).cast("bigint").alias("arrivals")),
    )
    used = rides.select(F.inline(sides)).where("station_id IS NOT NULL AND time IS NOT NULL")
    both = usable_polls(feed).unionByName(used, allowMissingColumns=True)
    return both.groupBy("station_id", "time").agg(
        F.max("nb_bikes").alias("nb_bikes"),
        F.coalesce(F.sum("departures"), none).alias("departures"),
        F.coalesce(F.sum("arrivals"), none).alias("arrivals"),
    )


def _events(spark: SparkSession, folder: str) -> DataFrame:
    sides = ["start_station_id", "start_date", "end_station_id", "end_date"]
    rides = current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *sides]), sides)
    return dock_events(tables.station_feed(spark, folder, ["station_id", "observed_at", "nb_bikes", "nb_docks"]), rides)


def _since_polls(events: DataFrame, totals: list[str]) -> DataFrame:
    return since_marked(events, ["station_id"], ["time"], F.col("nb_bikes").isNotNull(), ["time", "nb_bikes"], totals, utc_date("time"))


def explained_changes(events: DataFrame) -> DataFrame:
    """Every change in bikes from one poll of a dock to the next, with the rides after the first up to the second."""
    polls = _since_polls(events, ["departures", "arrivals"]).where(F.col("nb_bikes").isNotNull() & F.col("_has_prev"))
    change = F.col("nb_bikes") - F.col("prev_nb_bikes")
    return polls.select(
        "station_id",
        F.col("prev_time").alias("from_time"),
        F.col("time").alias("to_time"),
        change.alias("change"),
        F.col("since_departures").alias("departures"),
        F.col("since_arrivals").alias("arrivals"),
        (change - F.col("since_arrivals") + F.col("since_departures")).alias("unexplained"),
    )


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Changes in bikes between status polls, split into arrivals, departures and what rides don't explain."""
    return explained_changes(_events(spark, folder))


def _until(time: Column, hour: Column) -> Column:
    """Microseconds that fell into an hour of day before ``time``."""
    micros = F.unix_micros(time)
    today = F.least(F.greatest(F.pmod(micros, F.lit(_DAY)) - hour * _HOUR, F.lit(0)), F.lit(_HOUR))
    return F.floor(micros / _DAY) * _HOUR + today


def _hours(start: Column, end: Column) -> Column:
    """The hours of day that a span touches, each once."""
    first, last = F.floor(F.unix_micros(start) / _HOUR), F.floor((F.unix_micros(end) - 1) / _HOUR)
    return F.transform(F.sequence(first, F.least(last, first + 23)), lambda hour: F.pmod(hour, F.lit(24)))


def lost_departures(events: DataFrame) -> DataFrame:
    """Per dock, the hours with and without bikes, and the rides that the empty ones would have had.

    A poll holds until the next one. An hour of day has the same rate of departures whether bikes are there or not.
    """
    seen = _since_polls(events, ["departures"])
    last = events.where("nb_bikes IS NOT NULL").groupBy("station_id").agg(F.max("time").alias("last_time"))
    none = F.lit(0).cast("bigint")

    def part(hour: Column, stocked: Column, empty: Column, departures: Column) -> Column:
        return F.struct(hour.cast("bigint").alias("hour"), stocked.alias("stocked"), empty.alias("empty"), departures.alias("departures"))

    def span(hour: Column) -> Column:
        length = _until(F.col("time"), hour) - _until(F.col("prev_time"), hour)
        return part(hour, F.when(F.col("prev_nb_bikes") > 0, length).otherwise(none), F.when(F.col("prev_nb_bikes") == 0, length).otherwise(none), none)

    ended = F.col("nb_bikes").isNotNull() & F.col("_has_prev")
    spans = F.when(ended, F.transform(_hours(F.col("prev_time"), F.col("time")), span))
    here = F.coalesce("nb_bikes", "prev_nb_bikes")
    taken = (F.col("departures") > 0) & (here > 0) & (F.col("time") < F.col("last_time"))
    hour = F.pmod(F.floor(F.unix_micros("time") / _HOUR), F.lit(24))
    rides = F.when(taken, F.array(part(hour, none, none, F.col("departures"))))
    empty_list = F.array().cast("array<struct<hour:bigint,stocked:bigint,empty:bigint,departures:bigint>>")
    parts = seen.join(last, "station_id").select("station_id", F.inline(F.concat(F.coalesce(spans, empty_list), F.coalesce(rides, empty_list))))
    hourly = parts.groupBy("station_id", "hour").agg(*(F.sum(c).alias(c) for c in ("stocked", "empty", "departures")))
    missed = F.when(F.col("stocked") > 0, F.col("empty") * F.col("departures") / F.col("stocked")).otherwise(0.0)
    return hourly.groupBy("station_id").agg(
        (F.sum("stocked") / _HOUR).alias("stocked_hours"),
        (F.sum("empty") / _HOUR).alias("empty_hours"),
        F.sum("departures").alias("departures"),
        F.sum(missed).alias("missed_departures"),
    )


def missed_departures(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate of the rides that each dock lost while it stood empty."""
    return lost_departures(_events(spark, folder))


# DuckDB statements of the same results, over views named after the tables.

_POLLS_SQL = """
polls AS (SELECT DISTINCT station_id, observed_at, nb_bikes::BIGINT AS nb_bikes FROM station_feed
          WHERE nb_bikes >= 0 AND nb_bikes <= nb_docks AND station_id IS NOT NULL),
spans AS (SELECT station_id, lag(observed_at) OVER w AS from_time, observed_at AS to_time,
                 lag(nb_bikes) OVER w AS was, nb_bikes
          FROM polls WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
          QUALIFY from_time IS NOT NULL)
"""

STOCK_RECONCILIATION_SQL = f"""
WITH cur AS ({CURRENT_RENTALS_SQL}), {_POLLS_SQL},
dep AS (SELECT s.station_id, s.to_time, count(*) AS n FROM spans s JOIN cur c
        ON c.start_station_id = s.station_id AND c.start_date > s.from_time AND c.start_date <= s.to_time GROUP BY ALL),
arr AS (SELECT s.station_id, s.to_time, count(*) AS n FROM spans s JOIN cur c
        ON c.end_station_id = s.station_id AND c.end_date > s.from_time AND c.end_date <= s.to_time GROUP BY ALL)
SELECT station_id, from_time, to_time, nb_bikes - was AS change, coalesce(dep.n, 0)::BIGINT AS departures,
       coalesce(arr.n, 0)::BIGINT AS arrivals,
       (nb_bikes - was - coalesce(arr.n, 0) + coalesce(dep.n, 0))::BIGINT AS unexplained
FROM spans LEFT JOIN dep USING (station_id, to_time) LEFT JOIN arr USING (station_id, to_time)
"""

MISSED_DEPARTURES_SQL = f"""
WITH cur AS ({CURRENT_RENTALS_SQL}), {_POLLS_SQL},
dep AS (SELECT s.station_id, hour(timezone('UTC', c.start_date)) AS h, count(*) AS n FROM spans s JOIN cur c
        ON c.start_station_id = s.station_id AND c.start_date >= s.from_time AND c.start_date < s.to_time
        WHERE s.was > 0 GROUP BY ALL),
cut AS (SELECT station_id, was, from_time, to_time,
               unnest(generate_series(date_trunc('hour', timezone('UTC', from_time)), timezone('UTC', to_time), INTERVAL 1 HOUR)) AS h0
        FROM spans),
time AS (SELECT station_id, hour(h0) AS h,
                sum(CASE WHEN was > 0 THEN us ELSE 0 END) / 3.6e9 AS stocked, sum(CASE WHEN was = 0 THEN us ELSE 0 END) / 3.6e9 AS empty
         FROM (SELECT *, epoch_us(least(h0 + INTERVAL 1 HOUR, timezone('UTC', to_time))) - epoch_us(greatest(h0, timezone('UTC', from_time))) AS us FROM cut)
         GROUP BY ALL)
SELECT station_id, sum(stocked) AS stocked_hours, sum(empty) AS empty_hours, coalesce(sum(n), 0)::BIGINT AS departures,
       sum(CASE WHEN stocked > 0 THEN empty * coalesce(n, 0) / stocked ELSE 0 END) AS missed_departures
FROM time LEFT JOIN dep USING (station_id, h) GROUP BY station_id
"""
