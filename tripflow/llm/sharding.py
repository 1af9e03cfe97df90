"""Cutting a corpus into shards of bounded size by extendible hashing.

Every row has a hash code. A directory, indexed by the first bits of the code, says
which shard a row is in. It starts with one bucket for all rows; only a bucket over the
byte limit is split on one more bit, until every bucket fits. Small corpora get few
shards and skewed ones deeper splits where they are needed.

The splits are found from sums by code prefix, eight bits at a time; rows move only
when shards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.storage import stored

BITS = 62
STEP = 8


def hash_code(key: str) -> Column:
    """31 bits from ``key`` and 31 that tell rows with equal keys apart, so that one key can fill many shards."""
    by_key = F.xxhash64(key).bitwiseAND(F.lit((1 << 31) - 1))
    by_row = F.xxhash64(key, F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 31) - 1))
    return F.shiftleft(by_key, 31).bitwiseOR(by_row)


def _prefix(code: str, depth: int) -> Column:
    return F.shiftright(code, BITS - depth)


def directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """The shards of a stored table (code, bytes), as (depth, entries) for each step of the directory that has any.

    An entry (prefix, shard, depth, shard_bytes, shard_rows) holds for all codes that begin with its ``depth`` bits;
    ``shard`` has the bits that the whole shard shares. A row over the limit gets a shard of its own.
    """
    found, full = [], None
    for depth in range(0, BITS, STEP):
        step = min(STEP, BITS - depth)
        inside = sizes if full is None else sizes.withColumn("_open", _prefix("code", depth)).join(full, "_open", "left_semi")
        low = inside.groupBy(_prefix("code", depth + step).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        level = F.explode(F.sequence(F.lit(0), F.lit(step))).alias("level")
        node = F.expr(f"shiftright(prefix, {step} - level)")
        fits = F.col("bytes") <= max_bytes
        nodes = low.select("*", level).groupBy("level", node.alias("node")).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        nodes = stored(nodes.withColumn("fits", fits | (F.col("rows") == 1) | (F.lit(depth) + F.col("level") == BITS)))
        above = nodes.where("NOT fits").select((F.col("level") + 1).alias("level"), "node")
        leaves = nodes.where("fits AND level > 0").withColumn("_above", F.shiftright("node", 1)).join(above.withColumnRenamed("node", "_above"), ["level", "_above"], "left_semi")
        if depth == 0:
            leaves = leaves.drop("_above").unionByName(nodes.where("fits AND level = 0"), allowMissingColumns=True)
        bits = F.lit(depth) + F.col("level")
        name = F.when(bits == 0, "").otherwise(F.expr(f"lpad(bin(node), CAST({depth} + level AS INT), '0')"))
        covered = F.expr(f"explode(sequence(shiftleft(node, {step} - level), shiftleft(node + 1, {step} - level) - 1))")
        entries = stored(leaves.select(covered.alias("prefix"), name.alias("shard"), bits.alias("depth"), F.col("bytes").alias("shard_bytes"), F.col("rows").alias("shard_rows")))
        if not entries.isEmpty():
            found.append((depth + step, entries))
        full = stored(nodes.where(f"NOT fits AND level = {step}").select(F.col("node").alias("_open")))
        if full.isEmpty():
            break
    return found


def with_shards(docs: DataFrame, max_bytes: int = 32 << 20, key: str = "doc_id") -> DataFrame:
    """Adds ``shard``, ``depth``, ``shard_bytes`` and ``shard_rows`` to each row; columns of these names are replaced.

    A row weighs the bytes of its ``text``, 0 if that is null. ``shard`` is the string of code bits that its rows share,
    empty if all rows fit one shard. Rows with a null key are spread as those of one key are.

    The rows are stored with their codes first. A code depends on where its row stands, which may change when a
    lost task runs again, and the directory only knows the codes that it was built from.
    """
    docs = docs.drop("shard", "depth", "shard_bytes", "shard_rows")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    coded = stored(docs.withColumns({"_code": hash_code(key), "_bytes": size}))
    sizes = coded.select(F.col("_code").alias("code"), F.col("_bytes").alias("bytes"))
    added, placed = ["shard", "depth", "shard_bytes", "shard_rows"], coded
    steps = directory(sizes, max_bytes)
    for depth, entries in steps:
        named = entries.select(F.col("prefix").alias(f"_prefix{depth}"), F.struct(*added).alias(f"_shard{depth}"))
        placed = placed.withColumn(f"_prefix{depth}", _prefix("_code", depth)).join(named, f"_prefix{depth}", "left")
    which = F.coalesce(*(F.col(f"_shard{depth}") for depth, _ in steps)) if steps else F.lit(None).cast("struct<shard:string,depth:int,shard_bytes:bigint,shard_rows:bigint>")
    return placed.withColumn("_shard", which).select(*docs.columns, *(F.col("_shard")[name].alias(name) for name in added))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder and file for each shard, as Parquet. The folder must not exist."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
