"""Reading the bicycle-hire tables.

Each table is read from ``<folder>/<name>.parquet`` with only the columns a job
needs, so Spark's Parquet scan prunes columns and receives pushed-down filters.
``as_trips`` and ``as_stations`` give caller-supplied DataFrames (any source, or
literal rows) the same shape, so every job runs on them unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

TRIP_KEYS = ("start_station_id", "end_station_id")

TRIPS_SCHEMA = StructType(
    [StructField("start_station_id", LongType()), StructField("end_station_id", LongType())]
)
STATIONS_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]
)

HIRES_COLUMNS = (
    "rental_id",
    "duration",
    "bike_id",
    "bike_model",
    "end_date",
    "end_station_id",
    "end_station_name",
    "start_date",
    "start_station_id",
    "start_station_name",
    "loaded_at",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def hires(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "hires", columns)


def stations(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "stations", columns)


def station_feed(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "station_feed", columns)


def journey_extracts(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "journey_extracts", columns)


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The two station ids of every hire, nothing else (column-pruned scan)."""
    return hires(spark, folder, TRIP_KEYS)


def load_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Id, latitude and longitude of every station row."""
    return stations(spark, folder, STATIONS_SCHEMA.fieldNames())


def as_trips(df: DataFrame, start: str = "start_station_id", end: str = "end_station_id") -> DataFrame:
    """Give any DataFrame of rides the trip shape (two BIGINT ids)."""
    return df.select(F.col(start).alias("start_station_id"), F.col(end).alias("end_station_id")).to(TRIPS_SCHEMA)


def as_stations(df: DataFrame, id_col: str = "id", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Give any DataFrame of stations the station shape (BIGINT id, DOUBLE point)."""
    return df.select(F.col(id_col).alias("id"), F.col(lat).alias("latitude"), F.col(lon).alias("longitude")).to(
        STATIONS_SCHEMA
    )


def trips_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Literal (start, end) rows as a trips DataFrame."""
    return spark.createDataFrame(list(rows), TRIPS_SCHEMA)


def stations_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Literal (id, latitude, longitude) rows as a stations DataFrame."""
    return spark.createDataFrame(list(rows), STATIONS_SCHEMA)
