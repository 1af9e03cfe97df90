"""Documents whose word shingles overlap by four fifths or more, found by parity sketches.

A document is its set of distinct five-word shingles. If two sets have a Jaccard
similarity of 0.8, at most (a + b) / 9 shingles stand in one of them only. So the
shingles of a set are dealt by hash to somewhat more parts than that, and the
shingles of each part are summed up: parts without a difference have equal sums, and
such parts must exist. Documents are joined on equal sums of a part. How many parts
there are depends on the size band, and documents near the edge of two bands are also
joined across it.

Similar sets have over a fifth of their parts in common, so each set can do without almost
a fifth of them: those that most sets have. These are the parts filled by passages that many
otherwise different documents share.

A pair that comes up is checked by the parity sketches of both sets first, in which
every shingle flips one bit: they differ in no more bits than the sets in shingles.
What is left is compared exactly.

Groups of copies are never expanded into pairs. Equal sets count once. Documents with
equal part sums are first compared with one of them; what is still apart is compared
with the rest of the group, sketches first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.hashing import mixed, shingles, slices, text_bytes, word_hashes, words
from tripflow.operators.components import connected_components
from tripflow.storage import stored

SHINGLE = 5
SKETCH_BITS = 1024
SMALL_SET = 64  # sets up to this size are joined on single shingles
SPARE_PARTS = 20  # parts beyond the greatest difference; but for 1 case in a million, similar sets then share a fifth of all parts
SAMPLE = 48


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and where each text's begin (with the end of the last)."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    starts, ends, docs = words(data, offsets)
    hashes, docs = shingles(word_hashes(data, starts, ends, lower=True), docs, n, SHINGLE)
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return hashes[new], np.searchsorted(docs[new], np.arange(n + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int64)))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's set, and about SAMPLE of its shingles: those with the smallest hashes.
    What a larger set picks, a smaller one that has it picks too."""
    for batch in slices(batches):
        hashes, bounds = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        limit = np.where(sizes > SAMPLE, SAMPLE / np.maximum(sizes, 1), 1.0) * 2.0**63
        picked = (hashes >> np.uint64(1)).astype(float) <= np.repeat(limit, sizes)
        ends = np.concatenate([[0], np.cumsum(picked)])[bounds]
        columns = [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(_sums(hashes, bounds)), pa.array(_sums(mixed(hashes), bounds)), _lists(hashes[picked], ends)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key1", "key2", "sample"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole sets and parity sketches of the documents that a class stands for."""
    for batch in slices(batches):
        hashes, bounds = shingle_sets(batch.column("text"))
        sizes, n = np.diff(bounds), batch.num_rows
        bits = (mixed(hashes + np.uint64(1)) % np.uint64(SKETCH_BITS)).astype(np.int64) + np.repeat(np.arange(n), sizes) * SKETCH_BITS
        sketches = np.packbits(np.bincount(bits, minlength=n * SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)
        same = (_sums(hashes, bounds) == batch.column("key1").to_numpy()) & (_sums(mixed(hashes), bounds) == batch.column("key2").to_numpy())
        columns = [batch.column("class"), pa.array(sizes.astype(np.int64)), _lists(hashes, bounds), _lists(sketches, np.arange(n + 1) * (SKETCH_BITS // 64))]
        yield pa.RecordBatch.from_arrays(columns, ["class", "size", "shingles", "sketch"]).filter(pa.array(same))


def part_sums(hashes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """What a set is joined on: for its own size band and for the edges it is near, the sums of its parts and how
    many of them it can do without. A small set gives its single shingles.
    """
    n = len(hashes)
    found = [(hashes, -(-4 * n // 5) - 1)] if n <= SMALL_SET * 5 // 4 else []
    if n <= SMALL_SET:
        return found
    band = 1 << (n - 1).bit_length()
    schemes = [(band, 2 * band // 9)]
    if 5 * n >= 4 * band:
        schemes.append((-band, band // 4))
    if 8 * n <= 5 * band:
        schemes.append((-(band // 2), band // 8))
    for name, difference in schemes:
        parts = difference + SPARE_PARTS
        part = (mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        counts = np.bincount(part, minlength=parts)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        key = _sums(mixed(hashes)[order], bounds).astype(np.uint64) + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed(key + np.uint64(name % (1 << 64)))[counts > 0], parts // 5 - 1))
    return found


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("shingles")
        bounds, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
        for at in range(0, len(bounds) - 1, 1000):
            to = min(at + 1000, len(bounds) - 1)
            found = [(row, k, sums, spare) for row in range(at, to) for k, (sums, spare) in enumerate(part_sums(values[bounds[row] : bounds[row + 1]]))]
            rows, schemes, spares = (np.repeat([f[k] for f in found], [len(f[2]) for f in found]) for k in (0, 1, 3))
            columns = [pa.array(np.concatenate([f[2] for f in found]).view(np.int64)), batch.column("class").take(pa.array(rows)), pa.array(schemes.astype(np.int32)), pa.array(spares.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "class", "scheme", "spare"])


def _shared_parts(sets: DataFrame) -> DataFrame:
    """(part, class) of the parts that several classes have, without those most common ones that a class can spare."""
    rows = stored(sets.select("class", "shingles").mapInArrow(_parts, "part long, class long, scheme int, spare int"))
    counts = stored(rows.groupBy("part").count().where("count > 1"))
    rank = F.row_number().over(Window.partitionBy("class", "scheme").orderBy(F.desc("count"), "part"))
    return stored(rows.join(counts, "part").withColumn("rank", rank).where("rank > spare").select("part", "class"))


def _may_match() -> Column:
    """Whether the sizes and sketches of a and b allow for a link."""
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (5 * F.least("size_a", "size_b") >= 4 * F.greatest("size_a", "size_b")) & (9 * bits <= F.col("size_a") + F.col("size_b"))


def _named(table: DataFrame, end: str) -> DataFrame:
    """The table with its columns named for one end of a pair; the class gets the end's own name."""
    return table.select(*(F.col(c).alias(end if c == "class" else f"{c}_{end}") for c in table.columns))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs (a, b) of classes whose sets are similar enough."""
    light, whole = sets.select("class", "size", "sketch"), sets.select("class", "shingles")
    near = pairs.join(_named(light, "a"), "a").join(_named(light, "b"), "b").where(_may_match())
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    compared = near.select("a", "b", "size_a", "size_b").join(_named(whole, "a"), "a").join(_named(whole, "b"), "b")
    return compared.where(100 * common >= 80 * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def _links(sets: DataFrame) -> DataFrame:
    """(node, component) of the classes that are linked with others."""
    rows = _shared_parts(sets)
    leaders = rows.groupBy("part").agg(F.min_by("class", F.xxhash64("class", "part")).alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = rows.join(leaders, "part").where("class <> leader").select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b"))
    components = stored(connected_components(_verified(pairs.distinct(), sets)))

    # What the leaders didn't link may still be linked with others of its group. The largest component of a part is
    # compared with the rest only, not within itself.
    rows = rows.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    rows = stored(rows)
    sizes = rows.groupBy("part", "component").count().groupBy("part")
    main = stored(sizes.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n"))
    light = sets.select("class", "size", "sketch")
    rows = stored(rows.join(main, "part").withColumn("apart", F.col("component") != F.col("main")).drop("main").join(light, "class"))
    ends = _named(rows.where("apart").withColumnRenamed("part", "class_part"), "a").join(
        _named(rows.withColumnRenamed("part", "class_part"), "b"),
        (F.col("class_part_a") == F.col("class_part_b")) & (F.col("component_a") != F.col("component_b")) & (~F.col("apart_b") | (F.col("a") < F.col("b"))) & _may_match(),
    )
    more = stored(_verified(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets))
    if more.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Words part at ASCII white space and count without regard to the case of A to Z. A text of fewer than five
    words is one shingle; a null or wordless one has none and is linked with nothing. ``component_id`` is the
    smallest doc_id that links lead to, the row's own included; it is null where the row has no id. Repeated rows
    each get the same figures.
    """
    digests = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digests, "doc_id long, n_shingles long, key1 long, key2 long, sample array<long>").withColumn("row", F.monotonically_increasing_id()))
    usable = digests.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("key1", "key2").agg(F.min("row").alias("class"), F.min("doc_id").alias("doc_id"), F.first("sample").alias("sample")))

    # A set that is linked with another shares most of its shingles. One that shares few of those sampled is left out.
    sampled = classes.select("class", F.size("sample").alias("n"), F.explode("sample").alias("shingle"))
    common = stored(sampled.groupBy("shingle").count().where("count > 1").select("shingle"))
    near = sampled.join(common, "shingle").groupBy("class", "n").count().where("5 * count >= 2 * n").select("class")
    wanted = classes.join(near, "class").select("doc_id", "class", "key1", "key2")
    sets = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").mapInArrow(_sets, "class long, size long, shingles array<long>, sketch array<long>")
    sets = stored(sets.withColumn("row", F.monotonically_increasing_id()))
    repeated = stored(sets.groupBy("class").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").select("class", "first"))
    if not repeated.isEmpty():  # the document that stands for a class is there several times
        sets = stored(sets.join(repeated, "class", "left").where("first IS NULL OR row = first").drop("first"))
    sets = sets.drop("row")

    linked = classes.select("key1", "key2", "class", "doc_id").join(_links(sets).withColumnRenamed("node", "class"), "class", "left")
    linked = stored(linked.withColumn("component", F.coalesce("component", "class")))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(smallest, "component").select("key1", "key2", "component_id")
    return digests.join(named, ["key1", "key2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
