"""Stored tables that are replaced as a whole.

A new version of a table is written to a folder of its own. Only then does a small
numbered file name it, and the highest number holds. No earlier file is touched, so a
run stopped at any point leaves readers with the old table or the new one.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow.sinks.text import _fs

_VERSION = re.compile(r"_version-(\d{10})\.json")


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, folder, _ = _fs(spark, root)
    if not fs.exists(folder):
        return []
    names = (_VERSION.fullmatch(s.getPath().getName()) for s in fs.listStatus(folder))
    return sorted(int(m[1]) for m in names if m)


def _path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_version-{version:010d}.json"


def _read(spark: SparkSession, path: str) -> dict:
    fs, file, jvm = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
    text = reader.readLine()
    reader.close()
    return json.loads(text)


def published(spark: SparkSession, root: str) -> dict | None:
    """What the last version under ``root`` says of itself, or None if there is none."""
    versions = _versions(spark, root)
    return _read(spark, _path(root, versions[-1])) if versions else None


def all_published(spark: SparkSession, root: str) -> list[dict]:
    """What every version under ``root`` says of itself, oldest first."""
    return [_read(spark, _path(root, version)) for version in _versions(spark, root)]


def publish(spark: SparkSession, root: str, state: dict) -> None:
    """Make ``state`` the last version under ``root``. Raises ``OSError`` if another run took its number."""
    fs, path, jvm = _fs(spark, _path(root, max(_versions(spark, root), default=0) + 1))
    staged = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    out.write(bytearray(json.dumps(state).encode("utf-8")))
    out.close()
    if fs.exists(path) or not fs.rename(staged, path):
        raise OSError(f"could not publish {path}")


def publish_table(table: DataFrame, root: str) -> None:
    """Write ``table`` as the next version under ``root``. It may be made from the last one."""
    path = f"{root.rstrip('/')}/table-{uuid.uuid4().hex}"
    table.write.mode("errorifexists").parquet(path)
    publish(table.sparkSession, root, {"table": path})


def published_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The last version of the table under ``root``, or None if there is none."""
    state = published(spark, root)
    return spark.read.parquet(state["table"]) if state else None
