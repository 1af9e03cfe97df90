"""Structured Streaming jobs over the hires and status feed tables.

Each job reads its table as a stream of Parquet files, keeps its state in a
checkpoint folder (so a restart resumes where it stopped, without counting a row
twice) and writes its output table through ``foreachBatch`` to Parquet. A batch that
comes again after a failure changes nothing: it is either skipped or replaces the table
by the same one. ``run_*`` functions drain the available input
and stop; the query functions run them into fresh folders under the shared
checkpoint folder and return the final table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.session import checkpoint_dir
from tripflow.sinks.keyed import keyed_table, upsert
from tripflow.sinks.published import all_published, publish, published
from tripflow.sources import tables

LATENESS = "48 hours"
_HOUR = 3_600_000_000  # microseconds


def _stream(spark: SparkSession, folder: str, name: str, columns: list[str], files_per_batch: int = 1000) -> DataFrame:
    """The table as a stream of its files: the part files of a folder, or the one file of that name."""
    path = tables.table_path(folder, name)
    schema: StructType = spark.read.parquet(path).select(*columns).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return reader.parquet(path).select(*columns)
    return reader.option("pathGlobFilter", target.getName()).parquet(folder).select(*columns)


def _whole_table(batch: DataFrame, out_path: str) -> None:
    """A batch that holds the whole table takes the place of the last one."""
    batch.write.mode("overwrite").parquet(out_path)


def _fresh(spark: SparkSession, what: str) -> tuple[str, str]:
    root = f"{checkpoint_dir(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"
    return f"{root}/out", f"{root}/state"


WINDOW_KEY = ["station_id", "window_start"]


def _close_windows(out_path: str):
    """foreachBatch sink: windows that can't change any more are appended once, the others wait in a small table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = published(spark, out_path) or {"batch": -1, "newest": None}
        if batch_id <= state["batch"]:  # comes again after a restart
            return
        rows = batch
        if "open" in state:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(state["open"]))
        rows = rows.groupBy(*WINDOW_KEY).agg(F.max("departures").alias("departures")).persist()  # counts only grow
        try:
            newest = rows.agg(F.unix_micros(F.max("window_start"))).first()[0]
            newest = max((t for t in (newest, state["newest"]) if t is not None), default=None)
            # The next batch can't reach windows that end two days or more before the newest one begins.
            closed = F.coalesce(F.unix_micros("window_start") + _HOUR + 48 * _HOUR <= F.lit(newest), F.lit(False))
            path = f"{out_path}/batch-{batch_id}-{uuid.uuid4().hex}"
            rows.where(closed).write.parquet(f"{path}/closed")
            rows.where(~closed).write.parquet(f"{path}/open")
        finally:
            rows.unpersist()
        publish(spark, out_path, {"batch": batch_id, "newest": newest, "closed": f"{path}/closed", "open": f"{path}/open"})

    return write


def run_hourly_departures(stream: DataFrame, out_path: str, state_path: str) -> None:
    """Departures per station and UTC hour; rows more than two days late are dropped.

    The watermark on start_date lets the engine drop a window's state once no
    on-time row can reach it any more. Such a window is written to the table of
    finished windows, once; those that may still grow are kept beside it.

    Files that arrive far out of order can push the watermark past rows that were
    delivered in time. That raises an error instead of losing them.
    """
    on_time = stream.where(
        F.col("start_station_id").isNotNull()
        & (F.col("loaded_at") <= F.col("start_date") + F.expr(f"INTERVAL {LATENESS}"))
    )
    deduped = on_time.withWatermark("start_date", LATENESS).dropDuplicatesWithinWatermark(["rental_id", "loaded_at"])
    counts = deduped.groupBy(F.col("start_station_id").alias("station_id"), F.window("start_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    out = counts.select("station_id", F.col("window.start").alias("window_start"), "departures")
    q = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", state_path)
        .foreachBatch(_close_windows(out_path))
        .trigger(availableNow=True)
        .start()
    )
    dropped, done = {}, False
    while not done:  # only the last reports are kept, so they are read along the way
        done = q.awaitTermination(2)
        dropped |= {p["batchId"]: sum(state["numRowsDroppedByWatermark"] for state in p["stateOperators"]) for p in q.recentProgress}
    if lost := sum(dropped.values()):
        raise RuntimeError(f"{lost} rows delivered in time came after the watermark; read more files in each batch")


def finished_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """The hourly departures that are final."""
    return spark.read.parquet(*(state["closed"] for state in all_published(spark, out_path)))


def open_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """The hourly departures of the last days, as counted so far."""
    return spark.read.parquet(published(spark, out_path)["open"])


def stream_hourly_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly departures per station after draining the hires stream."""
    out, state = _fresh(spark, "hourly-departures")
    cols = ["rental_id", "start_station_id", "start_date", "loaded_at"]
    run_hourly_departures(_stream(spark, folder, "hires", cols), out, state)
    return finished_windows(spark, out).unionByName(open_windows(spark, out))


def run_pair_counts(stream: DataFrame, out_path: str, state_path: str) -> None:
    """Per-pair ride counts over every row with both ids, kept as a complete table."""
    counts = stream.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()).groupBy(
        "start_station_id", "end_station_id"
    ).agg(F.count(F.lit(1)).alias("ride_count"))
    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", state_path)
        .foreachBatch(lambda batch, _: _whole_table(batch, out_path))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pair ride counts maintained from the hires stream; equals the batch count once drained."""
    out, state = _fresh(spark, "pair-counts")
    run_pair_counts(_stream(spark, folder, "hires", ["start_station_id", "end_station_id"]), out, state)
    return spark.read.parquet(out)


STATUS_COLUMNS = ["observed_at", "nb_bikes", "nb_ebikes", "nb_empty_docks", "nb_docks", "locked"]


def run_latest_status(stream: DataFrame, out_path: str, state_path: str) -> None:
    """Keep the status table under ``out_path`` at the latest row of every dock. Only docks that report are rewritten."""
    q = (
        stream.select("station_id", *STATUS_COLUMNS)
        .writeStream.option("checkpointLocation", state_path)
        .foreachBatch(lambda batch, batch_id: upsert(batch, batch_id, out_path, "station_id", "observed_at"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """The live board: latest reported status of every dock after draining the feed stream."""
    out, state = _fresh(spark, "latest-status")
    stream = _stream(spark, folder, "station_feed", ["station_id", *STATUS_COLUMNS])
    run_latest_status(stream, out, state)
    board = keyed_table(spark, out)
    return spark.createDataFrame([], stream.schema) if board is None else board


# DuckDB statement of the final drained result.

STREAM_HOURLY_DEPARTURES_SQL = """
WITH r AS (SELECT DISTINCT rental_id, loaded_at, start_station_id, start_date FROM hires
           WHERE start_station_id IS NOT NULL AND loaded_at <= start_date + INTERVAL 48 HOUR)
SELECT start_station_id AS station_id, time_bucket(INTERVAL 1 HOUR, start_date) AS window_start,
       count(*)::BIGINT AS departures
FROM r GROUP BY ALL
"""

STREAM_LATEST_STATUS_SQL = """
SELECT DISTINCT ON (station_id) station_id, observed_at, nb_bikes, nb_ebikes, nb_empty_docks, nb_docks, locked
FROM station_feed ORDER BY station_id, observed_at DESC
"""
