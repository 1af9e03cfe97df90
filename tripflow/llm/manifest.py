"""A dataset's hash tree: one digest that stands for every row, and for each row the proof that it belongs to it.

The rows of a source are the leaves of its tree, in order of their ids. Every three neighbours become one
node, level by level, until one is left; the sources' trees are joined in the same way. Each node is stored
under its digest with the digests of its children, the nodes of a few levels together in one row.

Proofs are found from the top down. The digits of a leaf's rank say which child to follow; the children
not followed are collected on the way. Leaves share this way until they part, so it is walked once for all
of them. Read backwards, the collected digests lead from the leaf up to the root.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.storage import stored

ARITY = 3
LEVELS = 4  # levels of nodes in one stored row
WIDTH = ARITY**LEVELS
_TOP = ""  # the tree over the sources; the names of the others sort like their sources, null first
_STEP = "struct<place:int,siblings:array<string>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in front, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a proof's path."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: step["siblings"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""

    def node(digest: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.lit(ARITY))
        return F.sha2(F.concat(F.array_join(before, ""), digest, F.array_join(after, "")), 256)

    return F.aggregate(path, leaf, node)


def _levels(size: int) -> int:
    """How many levels of a tree with ``size`` nodes go into the next stored rows."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``rank`` from 0 in its ``tree`` and the tree's ``size``. No tree has to fit into one task."""
    placed = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    so_far = F.sum("_rows").over(tree.orderBy("_part"))
    runs = runs.select("tree", "_part", (so_far - F.col("_rows") - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each run of neighbours its top digest and the children of every digest between."""
    for batch in batches:
        tops, stores = [], []
        for size, nodes in zip(batch.column("size").to_pylist(), batch.column("digests").to_pylist(), strict=True):
            children = {}
            for _ in range(_levels(size)):
                runs = [nodes[k : k + ARITY] for k in range(0, len(nodes), ARITY)]
                nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
                children.update(zip(nodes, runs, strict=True))
            tops.append(nodes[0])
            stores.append(list(children.items()))
        own = [pa.array(tops, pa.string()), pa.array(stores, pa.map_(pa.string(), pa.list_(pa.string())))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, "digest", "children"])


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored rows of trees over (tree, rank, size, digest, row), lowest first, and (tree, digest) of the roots."""
    rows, tops, nodes = [], [], leaves
    while True:
        run = F.floor(F.col("rank") / WIDTH).alias("rank")
        members = F.sort_array(F.collect_list(F.struct("rank", "digest", "row"))).alias("members")
        runs = nodes.groupBy("tree", run, "size").agg(members).select("*", F.col("members.digest").alias("digests"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema)
        rows.append(stored(runs.mapInArrow(_nodes, f"{schema}, digest string, children map<string,array<string>>").drop("digests")))
        tops.append(rows[-1].where(F.col("size") <= WIDTH).select("tree", "digest"))
        upper = rows[-1].where(F.col("size") > WIDTH)
        if upper.isEmpty():
            return rows, functools.reduce(DataFrame.union, tops)
        nodes = upper.select("tree", "rank", F.ceil(F.col("size") / WIDTH).alias("size"), "digest", F.lit(None).cast("string").alias("row"))


def _descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows every member of a stored row from its top digest and adds the children not followed to its path."""
    for batch in batches:
        for k in range(batch.num_rows):
            own = batch.slice(k, 1)
            members = own.column("members").flatten().flatten()
            (size,), (top,), (above,), (children,) = (own.column(c).to_pylist() for c in ("size", "digest", "path", "children"))
            children, paths = dict(children), []
            for rank in members[0].to_pylist():
                at, steps = top, []
                for level in range(_levels(size) - 1, -1, -1):
                    digit, below = rank % WIDTH // ARITY**level % ARITY, children[at]
                    steps.append({"place": digit, "siblings": below[:digit] + below[digit + 1 :]})
                    at = below[digit]
                paths.append(steps[::-1] + above)
            tree = own.column("tree").take(pa.array([0] * len(paths)))
            path = pa.array(paths, pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))])))
            yield pa.RecordBatch.from_arrays([tree, *members, path], ["tree", "rank", "digest", "row", "path"])


def _proven(rows: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, rank, digest, row, path) of all leaves; ``roots`` are (tree, digest, path) where the walk begins."""
    begin = roots.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
    paths = begin
    for level in reversed(rows):
        row = level.schema["members"].dataType.elementType["row"].dataType.simpleString()
        found = level.join(paths, ["tree", "rank", "digest"]).select("tree", "size", "members", "digest", "children", "path")
        below = found.mapInArrow(_descend, f"tree string, rank long, digest string, row {row}, path array<{_STEP}>")
        paths = begin.union(below.select("tree", "rank", "digest", "path"))
    return below


def with_proofs(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows that have the digest of each in ``leaf``.

    ``path`` leads from the leaf to the root: the siblings at each level, and how many of them stand before the
    node. Columns of these names are replaced. A source's rows are ordered by ``order``, null first, and equal
    ones by their digests; repeated rows are leaves of their own. Sources are ordered by their UTF-8 bytes, null
    first. An empty table has no root and gives no rows. Keep long columns out of ``rows``: it is shuffled.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit("-")).alias("tree")
    leaves = _ranked(rows.select(tree, F.struct(*rows.columns).alias("row"), F.col(order).alias("order"), F.col(leaf).alias("digest")), ["order", "digest"])
    lower, subroots = _grown(leaves.select("tree", "rank", "size", "digest", "row"))
    sources = subroots.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("row"), "digest")
    upper, root = _grown(_ranked(sources, ["row"]))
    none = F.array().cast(f"array<{_STEP}>")
    above = stored(_proven(upper, root.withColumn("path", none)))
    tops = above.select(F.col("row").alias("tree"), F.col("digest").alias("subroot"))
    found = _proven(lower, above.select(F.col("row").alias("tree"), "digest", "path"))
    digest = next((r.digest for r in root.collect()), None)  # a single row, or none
    return found.join(tops, "tree").select("row.*", "subroot", F.lit(digest).alias("root"), "path")
