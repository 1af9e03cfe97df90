"""Data-quality jobs over the hires feed: health counts, lateness, unknown ids, names, corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from tripflow.operators.sequences import previous_row
from tripflow.sources import tables
from tripflow.sources.rentals import current_rentals

TWO_DAYS_S = 172_800
ROWS_TOGETHER = 250_000  # hires rows whose rentals a task compares


def null_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of current rides: rides missing a start or end station or an end time."""
    cols = ["start_station_id", "end_station_id", "end_date", "start_date"]
    r = current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *cols]), cols)
    incomplete = F.col("start_station_id").isNull() | F.col("end_station_id").isNull() | F.col("end_date").isNull()
    out = r.groupBy(utc_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("start_station_id").isNull(), 1)).alias("null_start"),
        F.count(F.when(F.col("end_station_id").isNull(), 1)).alias("null_end"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("not_returned"),
        F.count(F.when(incomplete, 1)).alias("_incomplete"),
    )
    return out.withColumn("share_incomplete", F.col("_incomplete") / F.col("rides")).drop("_incomplete")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: rows, rows over two days late, the largest and 99th-percentile delay."""
    h = tables.hires(spark, folder, ["end_date", "start_date", "loaded_at"])
    delay = F.floor(
        (F.unix_micros("loaded_at") - F.unix_micros(F.coalesce("end_date", "start_date"))) / 1_000_000
    ).cast("bigint")
    delays = h.groupBy(utc_date("loaded_at").alias("load_day"), delay.alias("delay")).agg(F.count("*").alias("rows"))
    # The percentile is exact: whole hours are counted first, then the seconds of the hour in which the cut lies.
    delays = delays.withColumn("hour", F.floor(F.col("delay") / 3600))
    hours = delays.groupBy("load_day", "hour").agg(
        F.sum("rows").alias("n"), F.sum(F.when(F.col("delay") > TWO_DAYS_S, F.col("rows")).otherwise(0)).alias("late"), F.max("delay").alias("longest")
    )
    day = Window.partitionBy("load_day")
    so_far = F.sum("n").over(day.orderBy("hour"))
    totals = [F.sum("n").over(day).alias("total"), F.sum("late").over(day).alias("late_rows"), F.max("longest").over(day).alias("max_delay_s")]
    hours = hours.select("load_day", "hour", (so_far - F.col("n")).alias("before"), so_far.alias("so_far"), *totals)
    cut = hours.withColumn("wanted", F.ceil(F.col("total") * 99 / 100)).where("before < wanted AND wanted <= so_far")
    within = F.col("before") + F.sum("rows").over(day.orderBy("delay"))
    reached = delays.join(cut, ["load_day", "hour"]).withColumn("within", within).where("within >= wanted")
    return reached.groupBy("load_day").agg(
        F.first("total").alias("rows"), F.first("late_rows").alias("late_rows"), F.first("max_delay_s").alias("max_delay_s"), F.min("delay").alias("p99_delay_s")
    )


QUALITY_RULES = (
    "null_start_id",
    "null_end_id",
    "unknown_start_id",
    "unknown_end_id",
    "not_returned",
    "zero_duration",
    "negative_duration",
    "over_day",
    "end_before_start",
    "duration_mismatch",
    "repeated_row",
    "superseded",
)


def hires_quality_report(spark: SparkSession, folder: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per data-quality rule with the number and share of hires rows breaking it.

    The rules for single rows are plain counts. Only the version rules compare the rows of a
    rental, and need no more than their arrival times; partitions of about ``ROWS_TOGETHER``
    rows keep a task's memory the same however many rentals there are.
    """
    h = tables.hires(
        spark, folder, ["rental_id", "loaded_at", "start_station_id", "end_station_id", "end_date", "start_date", "duration"]
    )
    ids = broadcast_if_small(
        tables.stations(spark, folder, ["id"]).where(F.col("id").isNotNull()).distinct(), max_broadcast_rows
    )
    known_start = ids.select(F.col("id").alias("_s"), F.lit(True).alias("_start_known"))
    known_end = ids.select(F.col("id").alias("_e"), F.lit(True).alias("_end_known"))
    h = h.join(known_start, h["start_station_id"] == known_start["_s"], "left").join(
        known_end, h["end_station_id"] == known_end["_e"], "left"
    )
    gap = (F.unix_micros("end_date") - F.unix_micros("start_date")) / 1_000_000
    flags = {
        "null_start_id": F.col("start_station_id").isNull(),
        "null_end_id": F.col("end_station_id").isNull(),
        "unknown_start_id": F.col("start_station_id").isNotNull() & F.col("_start_known").isNull(),
        "unknown_end_id": F.col("end_station_id").isNotNull() & F.col("_end_known").isNull(),
        "not_returned": F.col("end_date").isNull(),
        "zero_duration": F.col("duration") == 0,
        "negative_duration": F.col("duration") < 0,
        "over_day": F.col("duration") > 86400,
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "duration_mismatch": F.abs(F.col("duration") - gap) >= 120,
    }
    by_row = h.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(name) for name, c in flags.items()])
    arrivals = tables.hires(spark, folder, ["rental_id", "loaded_at"])
    arrivals = arrivals.repartition(max(spark.sparkContext.defaultParallelism, arrivals.count() // ROWS_TOGETHER), "rental_id")
    per_rental = arrivals.groupBy("rental_id", "loaded_at").agg(F.count(F.lit(1)).alias("_copies")).groupBy("rental_id").agg(
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
        (F.sum("_copies") - F.max_by("_copies", "loaded_at")).alias("superseded"),
    )
    by_version = per_rental.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("repeated_row", "superseded")])
    totals = by_row.crossJoin(by_version)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in QUALITY_RULES])
    )
    out = totals.select(F.col("_rows"), stacked.alias("r")).select("r.rule", "r.rows", "_rows")
    return out.select("rule", "rows", (F.col("rows") / F.col("_rows")).alias("share"))


def _station_uses(h: DataFrame) -> DataFrame:
    """Each hires row as two uses: (station_id, role, name, start_date)."""
    return h.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.lit("start").alias("role"),
                    F.col("start_station_name").alias("name"),
                    F.col("start_date").alias("start_date"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.lit("end").alias("role"),
                    F.col("end_station_name").alias("name"),
                    F.col("start_date").alias("start_date"),
                ),
            )
        ).alias("u")
    ).select("u.*").where(F.col("station_id").isNotNull())


def unknown_station_ids(spark: SparkSession, folder: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Station ids used by hires but absent from stations, with usage and the names recorded for them."""
    h = tables.hires(
        spark, folder, ["start_station_id", "end_station_id", "start_station_name", "end_station_name", "start_date"]
    )
    ids = broadcast_if_small(
        tables.stations(spark, folder, ["id"]).where(F.col("id").isNotNull()).distinct(), max_broadcast_rows
    )
    uses = _station_uses(h)
    unknown = uses.join(ids, uses["station_id"] == ids["id"], "left_anti")
    return unknown.groupBy("station_id").agg(
        F.count(F.when(F.col("role") == "start", 1)).alias("as_start"),
        F.count(F.when(F.col("role") == "end", 1)).alias("as_end"),
        F.min("start_date").alias("first_seen"),
        F.max("start_date").alias("last_seen"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )


def normalise_name(c: Column | str) -> Column:
    """Trim, collapse white space to one space, drop spaces before commas, lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    collapsed = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.lower(F.regexp_replace(collapsed, " ,", ","))


def station_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Names recorded on rides that differ, beyond case and spacing, from every listed name of the station."""
    h = tables.hires(
        spark, folder, ["start_station_id", "end_station_id", "start_station_name", "end_station_name", "start_date"]
    )
    uses = _station_uses(h).where(F.col("name").isNotNull()).select(
        "station_id", normalise_name("name").alias("ride_name"), "start_date"
    )
    listed = (
        tables.stations(spark, folder, ["id", "name"])
        .where(F.col("id").isNotNull())
        .select(F.col("id").alias("station_id"), normalise_name("name").alias("listed_name"))
    )
    names = uses.groupBy("station_id", "ride_name").agg(
        F.count(F.lit(1)).alias("rides"), F.min("start_date").alias("first_seen"), F.max("start_date").alias("last_seen")
    )
    known = names.join(listed.select("station_id").distinct(), "station_id", "left_semi")
    matched = listed.select("station_id", F.col("listed_name").alias("ride_name")).distinct()
    return known.join(matched, ["station_id", "ride_name"], "left_anti").select(
        "station_id", "ride_name", "rides", "first_seen", "last_seen"
    )


CORRECTABLE_COLUMNS = (
    "duration",
    "end_date",
    "end_station_id",
    "end_station_name",
    "start_date",
    "start_station_id",
    "bike_id",
)


def rental_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals delivered in two or more differing versions, and which columns the last one changed."""
    cols = list(CORRECTABLE_COLUMNS)
    h = tables.hires(spark, folder, ["rental_id", "loaded_at", *cols])
    # Copies share (rental_id, loaded_at); collapse them first.
    versions = h.groupBy("rental_id", "loaded_at").agg(F.first(F.struct(*cols)).alias("v"))
    per_rental = versions.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min_by("v", "loaded_at").alias("first_v"),
        F.max_by("v", "loaded_at").alias("last_v"),
    ).where(F.col("versions") >= 2)
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"first_v.{c}").eqNullSafe(F.col(f"last_v.{c}")), F.lit(c)) for c in sorted(cols)])
    )
    return per_rental.select("rental_id", "versions", "first_loaded", "last_loaded", changed.alias("changed"))


def repair_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A station id for each side of a current rental that lacks one, and what it was found by.

    'name': the recorded name belongs to one id only, in the station table and on all rides. 'bike': the bike's
    previous ride ended there, or its next one started there. Sides that neither rule settles have nulls.
    """
    text = ["start_station_name", "end_station_name"]
    uses = _station_uses(tables.hires(spark, folder, ["start_station_id", "end_station_id", *text, "start_date"]))
    listed = tables.stations(spark, folder, ["id", "name"]).select(F.col("id").alias("station_id"), "name")
    named = uses.select("station_id", "name").union(listed).where("station_id IS NOT NULL")
    owners = named.groupBy(normalise_name("name").alias("known_name")).agg(F.min("station_id").alias("named_id"), F.max("station_id").alias("_last"))
    owners = owners.where("known_name <> '' AND named_id = _last").drop("_last")

    needed = ["rental_id", "loaded_at", "bike_id", "start_date", "start_station_id", "end_station_id"]
    recorded = ["start_station_id", "end_station_id", *text]
    names = current_rentals(tables.hires(spark, folder, ["rental_id", "loaded_at", *recorded]), recorded)
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"{side}_station_id").alias("id"), F.col(f"{side}_station_name").alias("name")) for side in ("start", "end")))
    lacking = names.select("rental_id", F.inline(sides)).where("id IS NULL")
    # A side without a name gets a key that no name has, so that such sides don't all meet in one task.
    key = F.coalesce(F.nullif(normalise_name("name"), F.lit("")), F.concat(F.lit(" "), F.col("rental_id").cast("string")))
    lacking = lacking.select("rental_id", "side", key.alias("known_name")).join(owners, "known_name", "left")

    rides = current_rentals(tables.hires(spark, folder, needed), needed[2:]).where("bike_id IS NOT NULL")
    linked = previous_row(rides, ["bike_id"], ["start_date", "rental_id"], ["rental_id", "end_station_id"], utc_date("start_date"))
    # Each pair of rides in a row tells where the later one started and where the earlier one ended.
    own = F.when(F.col("start_station_id").isNull(), F.struct(F.col("rental_id"), F.lit("start").alias("side"), F.col("prev_end_station_id").alias("seen_id")))
    before = F.when(F.col("prev_end_station_id").isNull(), F.struct(F.col("prev_rental_id").alias("rental_id"), F.lit("end").alias("side"), F.col("start_station_id").alias("seen_id")))
    seen = linked.where("_has_prev").select(F.inline(F.filter(F.array(own, before), lambda x: x["seen_id"].isNotNull())))
    found = lacking.join(seen, ["rental_id", "side"], "left")
    source = F.when(F.col("named_id").isNotNull(), "name").when(F.col("seen_id").isNotNull(), "bike")
    return found.select("rental_id", "side", F.coalesce("named_id", "seen_id").alias("station_id"), source.alias("source"))


# DuckDB statements of the same results, over views named after the tables.

NULL_STATION_DAILY_SQL = """
WITH cur AS (SELECT * FROM hires QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1)
SELECT timezone('UTC', start_date)::DATE AS day, count(*)::BIGINT AS rides,
       count(*) FILTER (WHERE start_station_id IS NULL)::BIGINT AS null_start,
       count(*) FILTER (WHERE end_station_id IS NULL)::BIGINT AS null_end,
       count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS not_returned,
       count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL OR end_date IS NULL) / count(*)
         AS share_incomplete
FROM cur GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT timezone('UTC', loaded_at)::DATE AS load_day,
         floor(epoch_us(loaded_at) / 1e6 - epoch_us(coalesce(end_date, start_date)) / 1e6)::BIGINT AS delay
  FROM hires),
r AS (SELECT *, row_number() OVER (PARTITION BY load_day ORDER BY delay) AS pos,
             count(*) OVER (PARTITION BY load_day) AS n FROM d)
SELECT load_day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay > 172800)::BIGINT AS late_rows,
       max(delay) AS max_delay_s, max(delay) FILTER (WHERE pos = ceil(0.99 * n)) AS p99_delay_s
FROM r GROUP BY ALL
"""

HIRES_QUALITY_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM stations WHERE id IS NOT NULL),
h AS (SELECT h.*, s.id IS NOT NULL AS sk, e.id IS NOT NULL AS ek,
             max(loaded_at) OVER (PARTITION BY rental_id) AS newest
      FROM hires h LEFT JOIN ids s ON h.start_station_id = s.id LEFT JOIN ids e ON h.end_station_id = e.id),
t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE start_station_id IS NULL) AS null_start_id,
  count(*) FILTER (WHERE end_station_id IS NULL) AS null_end_id,
  count(*) FILTER (WHERE start_station_id IS NOT NULL AND NOT sk) AS unknown_start_id,
  count(*) FILTER (WHERE end_station_id IS NOT NULL AND NOT ek) AS unknown_end_id,
  count(*) FILTER (WHERE end_date IS NULL) AS not_returned,
  count(*) FILTER (WHERE duration = 0) AS zero_duration,
  count(*) FILTER (WHERE duration < 0) AS negative_duration,
  count(*) FILTER (WHERE duration > 86400) AS over_day,
  count(*) FILTER (WHERE end_date < start_date) AS end_before_start,
  count(*) FILTER (WHERE abs(duration - (epoch_us(end_date) - epoch_us(start_date)) / 1e6) >= 120) AS duration_mismatch,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hires)) AS repeated_row,
  count(*) FILTER (WHERE loaded_at < newest) AS superseded
  FROM h)
SELECT rule, rows::BIGINT AS rows, rows / n AS share FROM t
UNPIVOT (rows FOR rule IN (null_start_id, null_end_id, unknown_start_id, unknown_end_id, not_returned, zero_duration,
         negative_duration, over_day, end_before_start, duration_mismatch, repeated_row, superseded))
"""

_USES = """
uses AS (
  SELECT start_station_id AS station_id, 'start' AS role, start_station_name AS name, start_date FROM hires
  WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, 'end', end_station_name, start_date FROM hires WHERE end_station_id IS NOT NULL)
"""

UNKNOWN_STATION_IDS_SQL = f"""
WITH {_USES}
SELECT station_id, count(*) FILTER (WHERE role = 'start')::BIGINT AS as_start,
       count(*) FILTER (WHERE role = 'end')::BIGINT AS as_end,
       min(start_date) AS first_seen, max(start_date) AS last_seen,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS names
FROM uses WHERE station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
GROUP BY ALL
"""

STATION_NAME_DRIFT_SQL = f"""
WITH {_USES},
norm AS (SELECT station_id, lower(replace(trim(regexp_replace(name, '\\s+', ' ', 'g')), ' ,', ',')) AS ride_name,
                start_date FROM uses WHERE name IS NOT NULL),
listed AS (SELECT id AS station_id, lower(replace(trim(regexp_replace(name, '\\s+', ' ', 'g')), ' ,', ','))
                  AS listed_name FROM stations WHERE id IS NOT NULL)
SELECT station_id, ride_name, count(*)::BIGINT AS rides, min(start_date) AS first_seen, max(start_date) AS last_seen
FROM norm
WHERE station_id IN (SELECT station_id FROM listed)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.station_id = norm.station_id AND l.listed_name = norm.ride_name)
GROUP BY ALL
"""

RENTAL_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT rental_id, loaded_at, duration, end_date, end_station_id, end_station_name, start_date,
                  start_station_id, bike_id FROM hires),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at) = 1),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT rental_id, count(*)::BIGINT AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
      FROM v GROUP BY ALL HAVING count(*) >= 2)
SELECT n.*, list_filter([
    CASE WHEN f.bike_id IS DISTINCT FROM l.bike_id THEN 'bike_id' END,
    CASE WHEN f.duration IS DISTINCT FROM l.duration THEN 'duration' END,
    CASE WHEN f.end_date IS DISTINCT FROM l.end_date THEN 'end_date' END,
    CASE WHEN f.end_station_id IS DISTINCT FROM l.end_station_id THEN 'end_station_id' END,
    CASE WHEN f.end_station_name IS DISTINCT FROM l.end_station_name THEN 'end_station_name' END,
    CASE WHEN f.start_date IS DISTINCT FROM l.start_date THEN 'start_date' END,
    CASE WHEN f.start_station_id IS DISTINCT FROM l.start_station_id THEN 'start_station_id' END], lambda x: x IS NOT NULL)
  AS changed
FROM n JOIN f USING (rental_id) JOIN l USING (rental_id)
"""

REPAIR_STATION_IDS_SQL = """
WITH cur AS (SELECT DISTINCT ON (rental_id) * FROM hires ORDER BY rental_id, loaded_at DESC),
named AS (SELECT id, lower(replace(trim(regexp_replace(name, '\\s+', ' ', 'g')), ' ,', ',')) AS name FROM (
            SELECT id, name FROM stations UNION ALL SELECT start_station_id, start_station_name FROM hires
            UNION ALL SELECT end_station_id, end_station_name FROM hires) WHERE id IS NOT NULL),
owners AS (SELECT name, min(id) AS id FROM named WHERE name <> '' GROUP BY name HAVING min(id) = max(id)),
near AS (SELECT rental_id, lag(end_station_id) OVER w AS before, lead(start_station_id) OVER w AS after
         FROM cur WHERE bike_id IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, rental_id)),
sides AS (SELECT rental_id, 'start' AS side, start_station_name AS name, before AS bike FROM cur LEFT JOIN near USING (rental_id)
          WHERE start_station_id IS NULL
          UNION ALL
          SELECT rental_id, 'end', end_station_name, after FROM cur LEFT JOIN near USING (rental_id) WHERE end_station_id IS NULL)
SELECT rental_id, side, coalesce(o.id, bike) AS station_id,
       CASE WHEN o.id IS NOT NULL THEN 'name' WHEN bike IS NOT NULL THEN 'bike' END AS source
FROM sides s LEFT JOIN owners o ON o.name = lower(replace(trim(regexp_replace(s.name, '\\s+', ' ', 'g')), ' ,', ','))
"""
