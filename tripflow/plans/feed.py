"""Jobs over the dock status feed: occupancy, glitches, empty episodes, moves, history, upserts.

The feed is a time series per dock. Sequence logic (previous poll, runs of equal
values) goes through ``tripflow.operators.sequences``, which works per dock and
day. Exact repeated polls (same dock and time) are identical, so where a job
counts polls they are collapsed first on (station_id, observed_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.geodesic import geodesic_km
from tripflow.functions.time import utc_date, utc_hour
from tripflow.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small, spread_for_compute
from tripflow.operators.sequences import fill_forward, previous_row
from tripflow.plans.geodesic_sql import GEODESIC_CTES, STATION_POINTS_SQL
from tripflow.sinks.published import publish_table, published_table
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals
from tripflow.sources.stations import station_points

_POLL_KEY = ["station_id", "observed_at"]


def _polls(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Feed rows with repeats collapsed to one per (station_id, observed_at)."""
    cols = list(dict.fromkeys([*_POLL_KEY, *columns]))
    return tables.station_feed(spark, folder, cols).dropDuplicates(_POLL_KEY)


def occupancy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dock and UTC hour: polls, mean bikes available, and the shares of empty and full polls."""
    f = tables.station_feed(spark, folder, [*_POLL_KEY, "nb_bikes", "nb_docks", "nb_empty_docks"])
    f = f.where((F.col("nb_bikes") >= 0) & (F.col("nb_bikes") <= F.col("nb_docks"))).dropDuplicates(_POLL_KEY)
    return f.groupBy("station_id", utc_hour("observed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("nb_bikes").alias("avg_bikes"),
        F.avg((F.col("nb_bikes") == 0).cast("double")).alias("empty_share"),
        F.avg((F.col("nb_empty_docks") == 0).cast("double")).alias("full_share"),
    )


def feed_glitches(spark: SparkSession, folder: str) -> DataFrame:
    """Per dock: repeated polls and polls with impossible counts or no point."""
    f = tables.station_feed(
        spark, folder, [*_POLL_KEY, "nb_bikes", "nb_ebikes", "nb_docks", "latitude", "longitude"]
    )
    flags = {
        "negative_bikes": F.col("nb_bikes") < 0,
        "over_capacity": F.col("nb_bikes") > F.col("nb_docks"),
        "ebikes_over": F.col("nb_ebikes") > F.col("nb_bikes"),
        "no_point": F.col("latitude").isNull() | F.col("longitude").isNull(),
    }
    # Repeats share (station_id, observed_at) and are identical: count copies per poll first.
    per_poll = f.groupBy(*_POLL_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(k) for k, c in flags.items()],
    )
    out = per_poll.groupBy("station_id").agg(
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated"),
        *[F.sum(F.col(k) * F.col("_copies")).cast("bigint").alias(k) for k in flags],
    )
    any_glitch = F.col("repeated") > 0
    for k in flags:
        any_glitch = any_glitch | (F.col(k) > 0)
    return out.where(any_glitch)


def empty_dock_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive polls with no bikes: start, the first poll with bikes again, and length."""
    f = _polls(spark, folder, ["nb_bikes"]).where(F.col("nb_bikes") >= 0)
    day = utc_date("observed_at")
    p = previous_row(f, ["station_id"], ["observed_at"], ["nb_bikes"], day)
    empty = F.col("nb_bikes") == 0
    starts = empty & (~F.col("_has_prev") | (F.col("prev_nb_bikes") > 0))
    marked = fill_forward(
        p, ["station_id"], ["observed_at"], F.when(starts, F.col("observed_at")), day, "episode"
    )
    episodes = marked.where(empty).groupBy("station_id", F.col("episode").alias("started_at")).agg(
        F.count(F.lit(1)).alias("polls")
    )
    enders = marked.where((F.col("nb_bikes") > 0) & F.col("_has_prev") & (F.col("prev_nb_bikes") == 0)).select(
        "station_id", F.col("episode").alias("started_at"), F.col("observed_at").alias("ended_at")
    )
    return episodes.join(enders, ["station_id", "started_at"], "left").select(
        "station_id", "started_at", "ended_at", "polls"
    )


def station_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Polls whose point differs from the dock's previous point, with the distance moved."""
    f = tables.station_feed(spark, folder, [*_POLL_KEY, "latitude", "longitude"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    p = previous_row(f, ["station_id"], ["observed_at"], ["latitude", "longitude"], utc_date("observed_at"))
    moved = p.where(
        F.col("_has_prev")
        & ((F.col("latitude") != F.col("prev_latitude")) | (F.col("longitude") != F.col("prev_longitude")))
    )
    moved = spread_for_compute(moved)
    return moved.select(
        "station_id",
        F.col("observed_at").alias("moved_at"),
        F.col("prev_latitude").alias("old_latitude"),
        F.col("prev_longitude").alias("old_longitude"),
        F.col("latitude").alias("new_latitude"),
        F.col("longitude").alias("new_longitude"),
        geodesic_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"),
    )


def _versions(f: DataFrame, attrs: list[str]) -> DataFrame:
    """Rows where any of ``attrs`` differs from the dock's previous row: (station_id, valid_from, attrs)."""
    p = previous_row(f, ["station_id"], ["observed_at"], attrs, utc_date("observed_at"))
    changed = ~F.col("_has_prev")
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col("prev_" + a))
    return p.where(changed).select("station_id", F.col("observed_at").alias("valid_from"), *attrs)


HISTORY_FIELDS = ["name", "latitude", "longitude"]


def _located(feed: DataFrame) -> DataFrame:
    """The rows that say where a dock is, each once."""
    rows = feed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.select(*_POLL_KEY, *HISTORY_FIELDS).dropDuplicates(_POLL_KEY)


def history_of(feed: DataFrame) -> DataFrame:
    """(station_id, name, latitude, longitude, valid_from, valid_to, is_current): one row per version of a dock."""
    return _with_ends(_versions(_located(feed), HISTORY_FIELDS))


def _with_ends(versions: DataFrame) -> DataFrame:
    # A dock has one row per version here, far fewer than its polls.
    nxt = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return versions.select("station_id", *HISTORY_FIELDS, "valid_from", nxt.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def merge_into_history(arrived: DataFrame, feed: DataFrame, root: str) -> None:
    """Merge newly arrived feed rows into the history table published under ``root``.

    A dock whose rows are all later than those merged before goes on from its current version, which is closed if
    something changed. A row that comes late can split an old version, so the history of its dock is taken from
    ``feed`` again, which holds all rows so far, ``arrived`` included. Merging rows again changes nothing.
    """
    spark = feed.sparkSession
    stored = published_table(spark, root)
    if stored is None:
        seen = _located(feed).groupBy("station_id").agg(F.max("observed_at").alias("last_seen"))
        publish_table(history_of(feed).join(seen, "station_id"), root)
        return
    new = _located(arrived)
    touched = new.groupBy("station_id").agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    touched = touched.join(stored.where("is_current").select("station_id", "last_seen"), "station_id", "left").withColumn("late", F.coalesce(F.col("first") <= F.col("last_seen"), F.lit(False)))
    late = touched.where("late").select("station_id")
    again = _versions(_located(feed).join(late, "station_id", "left_semi"), HISTORY_FIELDS)
    kept = stored.join(late, "station_id", "left_anti")
    current = kept.where("is_current").select("station_id", F.col("valid_from").alias("observed_at"), *HISTORY_FIELDS)
    going_on = _versions(new.join(late, "station_id", "left_anti").unionByName(current), HISTORY_FIELDS)
    versions = kept.where("NOT is_current").select("station_id", "valid_from", *HISTORY_FIELDS).unionByName(going_on).unionByName(again)
    seen = stored.where("is_current").select("station_id", "last_seen").unionByName(touched.select("station_id", F.col("last").alias("last_seen")))
    publish_table(_with_ends(versions).join(seen.groupBy("station_id").agg(F.max("last_seen").alias("last_seen")), "station_id"), root)


def stored_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The history table under ``root`` as last merged, or None if nothing was."""
    stored = published_table(spark, root)
    return None if stored is None else stored.drop("last_seen")


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version of a dock's (name, latitude, longitude), with its validity interval."""
    return history_of(tables.station_feed(spark, folder, [*_POLL_KEY, *HISTORY_FIELDS]))


def station_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The station dimension refreshed from the feed: the latest reported name, point and capacity per dock.

    Docks the feed never reports with a point keep their listed values (the
    listing with the smallest point) and a null ``updated_at``.
    """
    f = tables.station_feed(spark, folder, [*_POLL_KEY, "name", "latitude", "longitude", "nb_docks"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("station_id").isNotNull()
    )
    latest = f.groupBy(F.col("station_id").alias("id")).agg(
        F.max_by(F.struct("name", "latitude", "longitude", "nb_docks", "observed_at"), "observed_at").alias("n")
    )
    s = tables.stations(spark, folder, ["id", "name", "latitude", "longitude", "docks_count"]).where(
        F.col("id").isNotNull()
    )
    listed = s.groupBy("id").agg(
        F.min_by(F.struct("name", "latitude", "longitude", "docks_count"), F.struct("latitude", "longitude")).alias("o")
    )
    ids = tables.station_feed(spark, folder, ["station_id"]).where(F.col("station_id").isNotNull())
    all_ids = ids.select(F.col("station_id").alias("id")).unionByName(s.select("id")).distinct()
    out = all_ids.join(latest, "id", "left").join(listed, "id", "left")
    use_feed = F.col("n").isNotNull()
    return out.select(
        "id",
        F.when(use_feed, F.col("n.name")).otherwise(F.col("o.name")).alias("name"),
        F.when(use_feed, F.col("n.latitude")).otherwise(F.col("o.latitude")).alias("latitude"),
        F.when(use_feed, F.col("n.longitude")).otherwise(F.col("o.longitude")).alias("longitude"),
        F.when(use_feed, F.col("n.nb_docks")).otherwise(F.col("o.docks_count")).alias("docks_count"),
        F.col("n.observed_at").alias("updated_at"),
    )


def station_dock_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per dock and UTC day relative to the dock's capacity reported that day."""
    cols = ["start_station_id", "start_date"]
    r = current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *cols]), cols)
    dep = (
        r.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), utc_date("start_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    cap = (
        tables.station_feed(spark, folder, ["station_id", "observed_at", "nb_docks"])
        .groupBy("station_id", utc_date("observed_at").alias("day"))
        .agg(F.max("nb_docks").alias("docks"))
    )
    out = dep.join(cap, ["station_id", "day"])
    return out.select("station_id", "day", "departures", "docks", (F.col("departures") / F.col("docks")).alias("turnover"))


def point_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each dock's location over time: (station_id, valid_from, valid_to, latitude, longitude).

    From the feed, one interval per run of equal points; the first interval
    starts at the beginning of time (a ride before the first poll takes the
    earliest reported point) and the last has no end. Docks the feed never
    locates get their listed point for all time. Intervals are few per dock,
    since docks rarely move.
    """
    f = tables.station_feed(spark, folder, [*_POLL_KEY, "latitude", "longitude"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("station_id").isNotNull()
    )
    v = _versions(f, ["latitude", "longitude"])
    w = Window.partitionBy("station_id").orderBy("valid_from")
    feed_iv = v.select(
        "station_id",
        F.when(F.row_number().over(w) > 1, F.col("valid_from")).alias("valid_from"),
        F.lead("valid_from").over(w).alias("valid_to"),
        "latitude",
        "longitude",
    )
    listed = station_points(tables.load_stations(spark, folder))
    listed_only = listed.join(f.select(F.col("station_id").alias("id")).distinct(), "id", "left_anti")
    listed_iv = listed_only.select(
        F.col("id").alias("station_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "latitude",
        "longitude",
    )
    return feed_iv.unionByName(listed_iv)


def as_of_trip_distance(
    spark: SparkSession, folder: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Ride count and km per directed pair, placing each dock where the feed reported it at ride time.

    An as-of join: each ride end is matched to the dock's location interval
    containing its time. The intervals table is small (docks x moves) and its
    size is checked before it is broadcast; each ride then meets only the few
    intervals of its own dock. Rides are counted per pair of location versions
    before distances are taken, so each distinct pair of points is measured once.
    """
    cols = ["start_station_id", "end_station_id", "start_date", "end_date"]
    r = current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *cols]), cols).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    r = r.select(
        "start_station_id", "end_station_id", "start_date", F.coalesce("end_date", "start_date").alias("end_t")
    )
    # The interval table is small and used three times (size check, two joins): keep it in memory.
    iv = broadcast_if_small(point_intervals(spark, folder).persist(), max_broadcast_rows)

    def side(prefix: str):
        return iv.select(
            F.col("station_id").alias(f"{prefix}_id"),
            F.col("valid_from").alias(f"{prefix}_from"),
            F.col("valid_to").alias(f"{prefix}_to"),
            F.col("latitude").alias(f"{prefix}_lat"),
            F.col("longitude").alias(f"{prefix}_lon"),
        )

    def within(t: str, prefix: str):
        return (F.col(f"{prefix}_from").isNull() | (F.col(t) >= F.col(f"{prefix}_from"))) & (
            F.col(f"{prefix}_to").isNull() | (F.col(t) < F.col(f"{prefix}_to"))
        )

    a, b = side("a"), side("b")
    j = r.join(a, (r["start_station_id"] == a["a_id"]) & within("start_date", "a"), "left")
    j = j.join(b, (j["end_station_id"] == b["b_id"]) & within("end_t", "b"), "left")
    counted = j.groupBy("start_station_id", "end_station_id", "a_lat", "a_lon", "b_lat", "b_lon").agg(
        F.count(F.lit(1)).alias("n")
    )
    counted = spread_for_compute(counted)
    km = F.coalesce(geodesic_km("a_lat", "a_lon", "b_lat", "b_lon"), F.lit(0.0))
    return counted.groupBy("start_station_id", "end_station_id").agg(
        F.sum("n").alias("ride_count"), F.sum(F.col("n") * km).alias("total_km")
    )


# DuckDB statements of the same results, over views named after the tables.

OCCUPANCY_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT ON (station_id, observed_at) * FROM station_feed WHERE nb_bikes BETWEEN 0 AND nb_docks)
SELECT station_id, hour(timezone('UTC', observed_at))::INT AS hour, count(*)::BIGINT AS polls,
       avg(nb_bikes) AS avg_bikes, avg((nb_bikes = 0)::INT) AS empty_share, avg((nb_empty_docks = 0)::INT) AS full_share
FROM f GROUP BY ALL
"""

FEED_GLITCHES_SQL = """
SELECT station_id,
       (count(*) - count(DISTINCT observed_at))::BIGINT AS repeated,
       count(*) FILTER (WHERE nb_bikes < 0)::BIGINT AS negative_bikes,
       count(*) FILTER (WHERE nb_bikes > nb_docks)::BIGINT AS over_capacity,
       count(*) FILTER (WHERE nb_ebikes > nb_bikes)::BIGINT AS ebikes_over,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL)::BIGINT AS no_point
FROM station_feed GROUP BY station_id
HAVING repeated > 0 OR negative_bikes > 0 OR over_capacity > 0 OR ebikes_over > 0 OR no_point > 0
"""

EMPTY_DOCK_EPISODES_SQL = """
WITH f AS (SELECT DISTINCT ON (station_id, observed_at) station_id, observed_at, nb_bikes FROM station_feed
           WHERE nb_bikes >= 0),
p AS (SELECT *, lag(nb_bikes) OVER (PARTITION BY station_id ORDER BY observed_at) AS prev FROM f),
s AS (SELECT *, sum(CASE WHEN nb_bikes = 0 AND (prev IS NULL OR prev > 0) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY observed_at) AS ep FROM p),
e AS (SELECT station_id, ep, min(observed_at) AS started_at, count(*)::BIGINT AS polls FROM s
      WHERE nb_bikes = 0 GROUP BY ALL),
x AS (SELECT station_id, ep, min(observed_at) AS ended_at FROM s WHERE nb_bikes > 0 AND prev = 0 GROUP BY ALL)
SELECT e.station_id, e.started_at, x.ended_at, e.polls FROM e LEFT JOIN x USING (station_id, ep)
"""

STATION_MOVES_SQL = f"""
WITH f AS (SELECT DISTINCT station_id, observed_at, latitude, longitude FROM station_feed
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT *, lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1 FROM f
      WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)),
legs AS (SELECT station_id, observed_at, lat1, lon1, latitude AS lat2, longitude AS lon2 FROM p
         WHERE lat1 IS NOT NULL AND (lat1 <> latitude OR lon1 <> longitude)),
{GEODESIC_CTES}
SELECT station_id, observed_at AS moved_at, lat1 AS old_latitude, lon1 AS old_longitude, lat2 AS new_latitude,
       lon2 AS new_longitude, km FROM legs_km
"""

STATION_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT ON (station_id, observed_at) station_id, observed_at, name, latitude, longitude
           FROM station_feed WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT *, lag(name) OVER w AS pn, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo,
             row_number() OVER w AS pos FROM f WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)),
v AS (SELECT station_id, name, latitude, longitude, observed_at AS valid_from FROM p
      WHERE pos = 1 OR pn IS DISTINCT FROM name OR pla <> latitude OR plo <> longitude)
SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current FROM v
"""

STATION_UPSERT_SQL = """
WITH latest AS (SELECT station_id AS id, arg_max(name, observed_at) AS name, arg_max(latitude, observed_at) AS latitude,
                       arg_max(longitude, observed_at) AS longitude, arg_max(nb_docks, observed_at) AS docks_count,
                       max(observed_at) AS updated_at
                FROM station_feed WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_id IS NOT NULL
                GROUP BY ALL),
listed AS (SELECT id, arg_min(name, (latitude, longitude)) AS name, min((latitude, longitude))[1] AS latitude,
                  min((latitude, longitude))[2] AS longitude, arg_min(docks_count, (latitude, longitude)) AS docks_count
           FROM stations WHERE id IS NOT NULL GROUP BY ALL),
ids AS (SELECT station_id AS id FROM station_feed WHERE station_id IS NOT NULL UNION SELECT id FROM listed)
SELECT ids.id,
       CASE WHEN l.id IS NOT NULL THEN l.name ELSE s.name END AS name,
       CASE WHEN l.id IS NOT NULL THEN l.latitude ELSE s.latitude END AS latitude,
       CASE WHEN l.id IS NOT NULL THEN l.longitude ELSE s.longitude END AS longitude,
       CASE WHEN l.id IS NOT NULL THEN l.docks_count ELSE s.docks_count END AS docks_count,
       l.updated_at
FROM ids LEFT JOIN latest l ON l.id = ids.id LEFT JOIN listed s ON s.id = ids.id
"""

STATION_DOCK_PRESSURE_SQL = """
WITH cur AS (SELECT * FROM hires QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT start_station_id AS station_id, timezone('UTC', start_date)::DATE AS day, count(*)::BIGINT AS departures
      FROM cur WHERE start_station_id IS NOT NULL GROUP BY ALL),
c AS (SELECT station_id, timezone('UTC', observed_at)::DATE AS day, max(nb_docks) AS docks FROM station_feed GROUP BY ALL)
SELECT station_id, day, departures, docks, departures / docks AS turnover FROM d JOIN c USING (station_id, day)
"""

AS_OF_TRIP_DISTANCE_SQL = f"""
WITH cur AS (SELECT * FROM hires QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1),
r AS (SELECT rental_id, start_station_id, end_station_id, start_date, coalesce(end_date, start_date) AS end_t
      FROM cur WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
f AS (SELECT station_id, observed_at, latitude, longitude FROM station_feed
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_id IS NOT NULL),
firsts AS (SELECT station_id, arg_min(latitude, observed_at) AS latitude, arg_min(longitude, observed_at) AS longitude
           FROM f GROUP BY ALL),
pts AS ({STATION_POINTS_SQL}),
sa AS (SELECT r.*, f.latitude AS la, f.longitude AS lo FROM r ASOF LEFT JOIN f
       ON r.start_station_id = f.station_id AND r.start_date >= f.observed_at),
sb AS (SELECT sa.*, f.latitude AS lb, f.longitude AS lob FROM sa ASOF LEFT JOIN f
       ON sa.end_station_id = f.station_id AND sa.end_t >= f.observed_at),
legs AS (SELECT sb.start_station_id, sb.end_station_id,
                coalesce(la, fa.latitude, pa.latitude) AS lat1, coalesce(lo, fa.longitude, pa.longitude) AS lon1,
                coalesce(lb, fb.latitude, pb.latitude) AS lat2, coalesce(lob, fb.longitude, pb.longitude) AS lon2
         FROM sb LEFT JOIN firsts fa ON fa.station_id = sb.start_station_id
                 LEFT JOIN firsts fb ON fb.station_id = sb.end_station_id
                 LEFT JOIN pts pa ON pa.id = sb.start_station_id AND fa.station_id IS NULL
                 LEFT JOIN pts pb ON pb.id = sb.end_station_id AND fb.station_id IS NULL),
{GEODESIC_CTES}
SELECT start_station_id, end_station_id, count(*)::BIGINT AS ride_count, sum(coalesce(km, 0.0)) AS total_km
FROM legs_km GROUP BY ALL
"""
