"""Spark session helpers.

Jobs take the session they are given. ``local_session`` builds one for running on
a single machine (tests, local trials); on a cluster, the cluster's own settings
apply and nothing here overrides them.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition
# counts at run time from measured sizes, and skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tripflow") -> SparkSession:
    """A local SparkSession with UTC time, adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints that cut long lineages.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). When neither is set and Spark runs in local mode, a fresh
    temporary folder is used; on a cluster an unset directory is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="tripflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
