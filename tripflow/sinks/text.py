"""Writing report lines as text files.

``write_single_files`` produces exactly one headerless file with a fixed name for each
report, as downstream consumers of the reports expect. One file means one writer task, so
the lines are first moved to one partition with ``repartition(1)``: the work that
produces them (aggregation, distances) still runs in parallel, and only the
final write is serial. Report sizes are bounded by the number of station pairs.

Files are written through the Hadoop file system API, so the same code works on
local disks, HDFS and object stores. Each report is first written to a fresh staging
folder beside its target. When all are complete, a small note lists them, and from then on
the new reports hold: each is moved over the one of an earlier run. If a run stops before
the note, the earlier reports stay; if it stops after it, the next run, or
``finish_replacement``, moves what is left. Nothing has to be cleaned up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_NOTE = "_replacing.json"


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, replacing one that has the name."""
    fs, path, jvm = _fs(spark, source)
    options = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(options, 1)
    how[0] = options.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(path).toUri(), fs.getConf())
    context.rename(fs.makeQualified(path), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target)), how)
    # A checksumming local file system moves the new file's own .crc along with it.
    folder, name = target.rsplit("/", 1)
    crc = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.crc")
    if fs.exists(crc):
        fs.delete(crc, False)


def _stage(lines: DataFrame, staging: str) -> str:
    """Write the lines to one file in a new folder and return its path."""
    lines.select("value").repartition(1).write.mode("errorifexists").text(staging)
    fs, path, jvm = _fs(lines.sparkSession, staging)
    parts = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")]
    if not parts:
        parts = ["part-empty"]
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{staging}/{parts[0]}"), False).close()
    return f"{staging}/{parts[0]}"


def write_single_file(lines: DataFrame, folder: str, file_name: str) -> str:
    """Write the ``value`` column of ``lines`` to ``<folder>/<file_name>``, replacing the file of an earlier run.

    An empty DataFrame gives an empty file. Returns the path written.
    """
    return write_single_files({file_name: lines}, folder)[0]


def write_single_files(reports: Mapping[str, DataFrame], folder: str) -> list[str]:
    """``write_single_file`` for several reports by file name, replaced together or not at all."""
    folder = folder.rstrip("/")
    spark = next(iter(reports.values())).sparkSession
    finish_replacement(spark, folder)
    stagings = {name: f"{folder}/_staging_{name}_{uuid.uuid4().hex}" for name in reports}
    files = {name: _stage(lines, stagings[name])[len(folder) + 1 :] for name, lines in reports.items()}
    fs, draft, jvm = _fs(spark, f"{folder}/_note_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(files).encode("utf-8")))
    out.close()
    _move_over(spark, f"{folder}/{draft.getName()}", f"{folder}/{_NOTE}")
    finish_replacement(spark, folder)
    for made in (*stagings.values(), f"{folder}/{_NOTE}"):
        fs.delete(jvm.org.apache.hadoop.fs.Path(made), True)
    return [f"{folder}/{name}" for name in reports]


def finish_replacement(spark: SparkSession, folder: str) -> None:
    """Move the reports of a run that stopped on the way into place. Does nothing if there are none."""
    folder = folder.rstrip("/")
    fs, note, jvm = _fs(spark, f"{folder}/{_NOTE}")
    if not fs.exists(note):
        return
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(note), "UTF-8"))
    files = json.loads(reader.readLine())
    reader.close()
    for name, staged in files.items():
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{staged}")):
            _move_over(spark, f"{folder}/{staged}", f"{folder}/{name}")
