"""A restartable daily job keeping per-pair ride counts current as hires rows arrive.

Rows are taken in batches of UTC arrival days (``loaded_at``), oldest first.
Each batch adds its rows with both station ids to the stored counts and writes
the result as a new snapshot folder; only then is it published as the next version,
with the last arrival day it covers. A run stopped at any point leaves the
previous version in place, so the next run resumes after the last recorded day and never counts a row twice; running again
when no new day has arrived changes nothing.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.session import checkpoint_dir
from tripflow.sinks.published import publish, published
from tripflow.sources import tables


def _arrival_days(hires: DataFrame, after: datetime.date | None) -> list[datetime.date]:
    days = hires.select(utc_date("loaded_at").alias("d")).distinct()
    if after is not None:
        days = days.where(F.col("d") > F.lit(after))
    # One row per arrival day: a short list that schedules the batches.
    return sorted(r["d"] for r in days.collect())


def run_incremental_pair_counts(
    spark: SparkSession, folder: str, state_root: str, days_per_batch: int = 1, max_batches: int | None = None
) -> dict | None:
    """Process every arrival day after the recorded one, ``days_per_batch`` days per batch.

    Returns the published state. ``max_batches`` stops early (the next run resumes).
    """
    hires = tables.hires(spark, folder, ["start_station_id", "end_station_id", "loaded_at"])
    state = published(spark, state_root)
    last = datetime.date.fromisoformat(state["last_day"]) if state else None
    pending = _arrival_days(hires, last)
    batches = [pending[i : i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    for n, days in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            break
        lo, hi = days[0], days[-1] + datetime.timedelta(days=1)
        lo_ts = datetime.datetime.combine(lo, datetime.time(), tzinfo=datetime.timezone.utc)
        hi_ts = datetime.datetime.combine(hi, datetime.time(), tzinfo=datetime.timezone.utc)
        batch = hires.where(
            (F.col("loaded_at") >= F.lit(lo_ts))
            & (F.col("loaded_at") < F.lit(hi_ts))
            & F.col("start_station_id").isNotNull()
            & F.col("end_station_id").isNotNull()
        ).groupBy("start_station_id", "end_station_id").agg(
            F.count(F.lit(1)).alias("ride_count"), F.max("loaded_at").alias("last_loaded")
        )
        if state:
            batch = (
                spark.read.parquet(state["snapshot"])
                .unionByName(batch)
                .groupBy("start_station_id", "end_station_id")
                .agg(F.sum("ride_count").alias("ride_count"), F.max("last_loaded").alias("last_loaded"))
            )
        snapshot = f"{state_root.rstrip('/')}/counts-{days[-1].isoformat()}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(snapshot)
        state = {"snapshot": snapshot, "last_day": days[-1].isoformat()}
        publish(spark, state_root, state)
    return state


def incremental_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored per-pair counts after processing every arrival day (catching up a year per batch)."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/pair-counts-{uuid.uuid4().hex}"
    state = run_incremental_pair_counts(spark, folder, root, days_per_batch=366)
    if state is None:
        return spark.createDataFrame(
            [], "start_station_id BIGINT, end_station_id BIGINT, ride_count BIGINT, last_loaded TIMESTAMP"
        )
    return spark.read.parquet(state["snapshot"])


# DuckDB statement of the final stored table.

INCREMENTAL_PAIR_COUNTS_SQL = """
SELECT start_station_id, end_station_id, count(*)::BIGINT AS ride_count, max(loaded_at) AS last_loaded
FROM hires WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""
