"""The building blocks of the pair reports, each run as a job over the whole tables.

Every step of the reports (scan, projection, filter, lookup join, aggregation,
distance, formatting, sink) can be run and inspected on its own; each function
here takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import formatting
from tripflow.functions.geodesic import geodesic_km as _geodesic_km
from tripflow.operators import lookups, pairs
from tripflow.plans import ingest, pair_reports
from tripflow.session import checkpoint_dir
from tripflow.sinks.text import write_single_file
from tripflow.sources import tables
from tripflow.sources.stations import station_points


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return station_points(tables.load_stations(spark, folder))


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The two station ids of every hire (a two-column scan)."""
    return tables.load_trips(spark, folder)


def scan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Id, latitude and longitude of every station row."""
    return tables.load_stations(spark, folder)


def supplied_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rides given as an arbitrary DataFrame, conformed to the trips schema and counted."""
    supplied = spark.read.format("parquet").load(tables.table_path(folder, "hires"))
    return pairs.ride_counts(tables.as_trips(supplied), keep_null_ids=True)


def trip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every hire as its directed pair, duplicates kept."""
    return pairs.trip_pairs(tables.load_trips(spark, folder))


def drop_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Hires whose two station ids are present."""
    return pairs.drop_null_ids(tables.load_trips(spark, folder))


def count_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per pair, nulls grouping as keys."""
    return pairs.count_per_pair(tables.load_trips(spark, folder))


def lookup_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Counted pairs whose two stations are known, with their km."""
    return pairs.with_pair_km(pair_reports.ride_counts(spark, folder), _points(spark, folder), on_unknown="drop")


def lookup_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Counted pairs with their km, 0.0 where a station is unknown."""
    return pairs.with_pair_km(pair_reports.ride_counts(spark, folder), _points(spark, folder), on_unknown="zero")


def scale_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counted pairs with km and total_km = ride_count x km."""
    return pairs.scale_by_count(lookup_zero_fill(spark, folder))


def drop_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """Rides with a distance: those whose two stations are known."""
    rides = pairs.drop_null_ids(tables.load_trips(spark, folder))
    return pairs.drop_unresolved(pairs.ride_distances(rides, _points(spark, folder)))


def sum_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ride distances summed per pair, over rides with both stations known."""
    return pairs.sum_per_pair(drop_unresolved(spark, folder))


def count_sum_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Count and summed per-ride km per pair in one aggregation; unknown stations add 0 km."""
    rides = pairs.drop_null_ids(tables.load_trips(spark, folder))
    return pairs.count_sum_per_pair(pairs.ride_distances(rides, _points(spark, folder), on_unknown="zero"))


def geodesic_km(spark: SparkSession, folder: str) -> DataFrame:
    """The geodesic of every distinct ridden pair whose stations are known."""
    ridden = pairs.drop_null_ids(tables.load_trips(spark, folder)).distinct()
    joined = lookups.attach_points(ridden, _points(spark, folder), "inner")
    return joined.select(
        "start_station_id",
        "end_station_id",
        _geodesic_km("start_lat", "start_lon", "end_lat", "end_lon").alias("km"),
    )


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``start,end,count`` lines of the pairs of non-null ids."""
    return formatting.count_lines(pair_reports.ride_counts(spark, folder))


def distance_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``start,end,km`` lines of the separate distance job."""
    return formatting.distance_lines(pair_reports.pair_distance(spark, folder))


def count_distance_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``start,end,count,km`` lines of the flagship totals."""
    return formatting.count_distance_lines(pair_reports.pair_totals(spark, folder))


def _fresh_folder(spark: SparkSession, what: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the count report to one named file in the shared folder and read it back."""
    out = _fresh_folder(spark, "count-report")
    path = write_single_file(formatting.count_lines(pair_reports.ride_counts_all(spark, folder)), out, "easy_test.txt")
    return spark.read.text(path)


def _lines_of(spark: SparkSession, paths: tuple[str, str]) -> DataFrame:
    """(report, value) of both report files."""
    counts, totals = (spark.read.text(path).select(F.lit(path.rsplit("/", 1)[1]).alias("report"), "value") for path in paths)
    return counts.unionByName(totals)


def both_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write both reports from one read of the trips, and read the two files back."""
    return _lines_of(spark, pair_reports.write_reports(spark, folder, _fresh_folder(spark, "reports")))


def republish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports over the delivered rentals, replaced by those over the rentals merged with the journey files.

    Returns the lines that the two files hold in the end.
    """
    out = _fresh_folder(spark, "republished")
    pair_reports.write_reports(spark, folder, out)
    merged = tables.as_trips(ingest.upsert_rentals(spark, folder))
    return _lines_of(spark, pair_reports.write_reports_of(merged, tables.load_stations(spark, folder), out))


# A DuckDB statement of the last result, over views named after the tables.

_MERGED_COUNTS_SQL = pair_reports.RIDE_COUNTS_SQL.replace("FROM hires", f"FROM ({ingest.UPSERT_RENTALS_SQL})")

REPUBLISH_REPORTS_SQL = f"""
SELECT 'easy_test.txt' AS report, concat_ws(',', start_station_id, end_station_id, ride_count) AS value FROM ({_MERGED_COUNTS_SQL})
UNION ALL
SELECT 'hard_test.txt', concat_ws(',', start_station_id, end_station_id, ride_count, printf('%.2f', total_km))
FROM ({pair_reports.PAIR_TOTALS_SQL.replace(pair_reports.RIDE_COUNTS_SQL, _MERGED_COUNTS_SQL)})
"""
