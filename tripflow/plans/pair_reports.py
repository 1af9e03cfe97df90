"""The per-pair count and distance reports over the hires and stations tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; ``write_reports`` writes the two report files from one read of the
trips and one grouping.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import formatting
from tripflow.operators import pairs
from tripflow.plans.geodesic_sql import GEODESIC_CTES, STATION_POINTS_SQL
from tripflow.sinks.text import write_single_file, write_single_files
from tripflow.sources import tables
from tripflow.sources.stations import station_points as _station_points

COUNT_REPORT = "easy_test.txt"
TOTALS_REPORT = "hard_test.txt"


def ride_counts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per directed pair over all hires, null ids kept as keys."""
    return pairs.ride_counts(tables.load_trips(spark, folder), keep_null_ids=True)


def ride_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per directed pair of non-null ids."""
    return pairs.ride_counts(tables.load_trips(spark, folder))


def pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Total km per pair over rides whose two stations have a point."""
    return pairs.pair_distance(tables.load_trips(spark, folder), tables.load_stations(spark, folder))


def pair_totals_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Count and km per pair, one distance per ride; unknown stations add 0 km."""
    return pairs.pair_totals(tables.load_trips(spark, folder), tables.load_stations(spark, folder), per_trip=True)


def pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and km per pair, counting first; unknown stations give 0 km."""
    return pairs.pair_totals(tables.load_trips(spark, folder), tables.load_stations(spark, folder))


def pair_totals_known(spark: SparkSession, folder: str) -> DataFrame:
    """Count and km per pair, counting first; pairs with an unknown station dropped."""
    return pairs.pair_totals(tables.load_trips(spark, folder), tables.load_stations(spark, folder), on_unknown="drop")


def count_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The count report as text lines ``start,end,count``, nulls as None."""
    return formatting.count_lines(ride_counts_all(spark, folder))


def totals_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The distance report as text lines ``start,end,count,km``."""
    return formatting.count_distance_lines(pair_totals(spark, folder))


def station_points(spark: SparkSession, folder: str) -> DataFrame:
    """One validated point per station id."""
    return _station_points(tables.load_stations(spark, folder))


def trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every hire row with the geodesic km between its two stations (null if unknown)."""
    rides = tables.hires(spark, folder, ["rental_id", "start_station_id", "end_station_id"])
    out = pairs.ride_distances(rides, _station_points(tables.load_stations(spark, folder)))
    return out.select("rental_id", "start_station_id", "end_station_id", "km")


Variant = Literal["counted", "per_trip", "known"]


def write_reports(spark: SparkSession, folder: str, out_folder: str, variant: Variant = "counted") -> tuple[str, str]:
    """``write_reports_of`` for the trips and stations of ``folder``."""
    return write_reports_of(tables.load_trips(spark, folder), tables.load_stations(spark, folder), out_folder, variant)


def write_reports_of(trips: DataFrame, stations: DataFrame, out_folder: str, variant: Variant = "counted") -> tuple[str, str]:
    """Write the count report and the distance report of any two tables that hold trips and stations.

    ``counted`` (default) counts the pairs once, keeps them in memory and feeds
    both reports from them, with unknown stations at 0 km. ``known`` is the same
    but leaves pairs with an unknown station out of the distance report.
    ``per_trip`` takes a distance per ride. Returns the two paths written. If one
    report fails, neither is written.
    """
    if variant == "per_trip":
        rides = pairs.drop_null_ids(pairs.trip_pairs(trips))
        kept = pairs.ride_distances(rides, _station_points(stations), on_unknown="zero").persist()
        counts, totals = pairs.count_per_pair(kept.select(*tables.TRIP_KEYS)), pairs.count_sum_per_pair(kept)
    else:
        counts = kept = pairs.ride_counts(trips).persist()
        totals = pairs.pair_totals_from_counts(counts, stations, "drop" if variant == "known" else "zero")
    reports = {COUNT_REPORT: formatting.count_lines(counts), TOTALS_REPORT: formatting.count_distance_lines(totals)}
    try:
        easy, hard = write_single_files(reports, out_folder)
    finally:
        kept.unpersist()
    return easy, hard


def write_count_report(spark: SparkSession, folder: str, out_folder: str, keep_null_ids: bool = True) -> str:
    """Write only the count report (the separate count job keeps null ids)."""
    counts = pairs.ride_counts(tables.load_trips(spark, folder), keep_null_ids=keep_null_ids)
    return write_single_file(formatting.count_lines(counts), out_folder, COUNT_REPORT)


def write_distance_report(spark: SparkSession, folder: str, out_folder: str) -> str:
    """Write only the distance report of the separate distance job: ``start,end,km``."""
    return write_single_file(formatting.distance_lines(pair_distance(spark, folder)), out_folder, TOTALS_REPORT)


# DuckDB statements of the same results, over views named after the tables.

RIDE_COUNTS_ALL_SQL = """
SELECT start_station_id, end_station_id, count(*)::BIGINT AS ride_count
FROM hires GROUP BY ALL
"""

RIDE_COUNTS_SQL = """
SELECT start_station_id, end_station_id, count(*)::BIGINT AS ride_count
FROM hires WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""

STATION_POINTS_QUERY_SQL = STATION_POINTS_SQL

_PAIR_KM_CTES = f"""
WITH pts AS ({STATION_POINTS_SQL}),
counts AS ({RIDE_COUNTS_SQL}),
legs AS (
  SELECT c.start_station_id, c.end_station_id, c.ride_count,
         a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
  FROM counts c LEFT JOIN pts a ON c.start_station_id = a.id LEFT JOIN pts b ON c.end_station_id = b.id),
{GEODESIC_CTES}
"""

PAIR_TOTALS_SQL = (
    _PAIR_KM_CTES
    + """
SELECT start_station_id, end_station_id, ride_count, ride_count * coalesce(km, 0.0) AS total_km FROM legs_km
"""
)

PAIR_TOTALS_PER_TRIP_SQL = PAIR_TOTALS_SQL

PAIR_TOTALS_KNOWN_SQL = (
    _PAIR_KM_CTES
    + """
SELECT start_station_id, end_station_id, ride_count, ride_count * km AS total_km FROM legs_km
WHERE lat1 IS NOT NULL AND lat2 IS NOT NULL
"""
)

PAIR_DISTANCE_SQL = (
    _PAIR_KM_CTES
    + """
SELECT start_station_id, end_station_id, ride_count * km AS total_km FROM legs_km
WHERE lat1 IS NOT NULL AND lat2 IS NOT NULL
"""
)

COUNT_REPORT_LINES_SQL = f"""
SELECT concat_ws(',', coalesce(start_station_id::VARCHAR, 'None'), coalesce(end_station_id::VARCHAR, 'None'),
                 ride_count::VARCHAR) AS value
FROM ({RIDE_COUNTS_ALL_SQL})
"""

TOTALS_REPORT_LINES_SQL = f"""
SELECT concat_ws(',', start_station_id::VARCHAR, end_station_id::VARCHAR, ride_count::VARCHAR,
                 printf('%.2f', total_km)) AS value
FROM ({PAIR_TOTALS_SQL})
"""

TRIP_DISTANCES_SQL = f"""
WITH pts AS ({STATION_POINTS_SQL}),
legs AS (
  SELECT h.rental_id, h.start_station_id, h.end_station_id,
         a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
  FROM hires h LEFT JOIN pts a ON h.start_station_id = a.id LEFT JOIN pts b ON h.end_station_id = b.id),
{GEODESIC_CTES}
SELECT rental_id, start_station_id, end_station_id, km FROM legs_km
"""
