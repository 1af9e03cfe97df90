"""A stored table with one row for each key, kept up to date in batches.

Keys are dealt to buckets by hash. A batch reads and writes only the buckets of its own keys and then publishes
where each bucket lies, so readers see whole batches, and a batch that comes again after it was published is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.published import publish, published

BUCKETS = 64


def upsert(batch: DataFrame, batch_id: int, root: str, key: str, order: str, buckets: int = BUCKETS) -> None:
    """Merge a batch into the table under ``root``: of each key, the row with the greatest ``order`` stays.

    ``buckets`` must stay the same for all batches of a table.
    """
    spark = batch.sparkSession
    state = published(spark, root) or {"batch": -1, "buckets": {}}
    if batch_id <= state["batch"]:
        return
    values = [c for c in batch.columns if c != key]

    def newest(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), order).alias("_v"))
        return latest.select(key, *(F.col(f"_v.{c}").alias(c) for c in values))

    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("key_bucket")
    rows = newest(batch).persist()
    try:
        changed = [str(r.key_bucket) for r in rows.select(bucket).distinct().collect()]  # no more than there are buckets
        before = [state["buckets"][b] for b in changed if b in state["buckets"]]
        merged = newest(rows.unionByName(spark.read.schema(rows.schema).parquet(*before))) if before else rows
        path = f"{root.rstrip('/')}/batch-{batch_id}-{uuid.uuid4().hex}"
        merged.select("*", bucket).repartition("key_bucket").write.partitionBy("key_bucket").parquet(path)
    finally:
        rows.unpersist()
    places = state["buckets"] | {b: f"{path}/key_bucket={b}" for b in changed}
    publish(spark, root, {"batch": batch_id, "buckets": places})


def keyed_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table under ``root`` after the last batch, or None if it has no rows yet."""
    state = published(spark, root)
    return spark.read.parquet(*state["buckets"].values()) if state and state["buckets"] else None
