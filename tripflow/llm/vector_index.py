"""Nearest neighbours by inner product through a permutation index.

A vector is represented by the order of the pivots nearest to it. In each shard of
the index every pivot has an inverted file: the vectors that list it, and at which
place. A query adds up, over the files of its own pivots, how well the places agree.
That ranks the shard by Spearman's footrule, the sum of differences in place, with
absent pivots counted as last. The best part of each shard is then compared with the
query itself, in double precision, and the shards' lists are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.storage import stored


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with one row for each id. Vectors that are null or zero, hold a null or non-finite
    component, or have another length than most are left out; of several for one id the smallest counts."""
    values = F.col("embedding")
    fit = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    found = vectors.where(F.col("vec_id").isNotNull() & values.isNotNull() & fit).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    found = stored(found.agg(F.min(values.cast("array<double>")).alias("embedding")))
    common = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("embedding") == (common.n if common else 0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table, by id."""
    table = table.combine_chunks()
    ids = table.column("vec_id").to_numpy()
    rows = np.concatenate([c.flatten().to_numpy() for c in table.column("embedding").chunks]).reshape(len(ids), -1)
    order = np.argsort(ids)
    return ids[order], rows[order]


class PivotFiles:
    """The inverted files of some vectors: for each pivot, the vectors that list it and its place there."""

    def __init__(self, rows: np.ndarray, pivots: np.ndarray, listed: int):
        self.rows, self.pivots, self.listed = rows, pivots, min(listed, len(pivots))
        places = self.order(rows)
        pivot, vector = places.ravel(), np.repeat(np.arange(len(rows)), self.listed)
        place = np.tile(np.arange(self.listed, dtype=np.int16), len(rows))
        by_pivot = np.argsort(pivot, kind="stable")
        cuts = np.searchsorted(pivot[by_pivot], np.arange(1, len(pivots)))
        self.vectors, self.places = np.split(vector[by_pivot], cuts), np.split(place[by_pivot], cuts)

    def order(self, rows: np.ndarray) -> np.ndarray:
        """Each vector's nearest pivots, nearest first."""
        return np.argsort(-(rows @ self.pivots.T), axis=1, kind="stable")[:, : self.listed]

    def agreement(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a number that falls as their footrule distance grows."""
        total = np.zeros((len(queries), len(self.rows)), np.int32)
        own = np.full((len(queries), len(self.pivots)), self.listed, np.int16)
        np.put_along_axis(own, self.order(queries), np.arange(self.listed, dtype=np.int16)[None].repeat(len(queries), 0), 1)
        for pivot, (vectors, places) in enumerate(zip(self.vectors, self.places, strict=True)):
            asking = np.flatnonzero(own[:, pivot] < self.listed)
            if len(asking) and len(vectors):
                total[np.ix_(asking, vectors)] += self.listed - np.maximum(own[asking, pivot][:, None], places[None])
        return total

    def nearest(self, queries: np.ndarray, reranked: int) -> np.ndarray:
        """The ``reranked`` vectors of best agreement for each query; ties go to the earlier vector."""
        n = len(self.rows)
        if reranked >= n:
            return np.tile(np.arange(n), (len(queries), 1))
        keys = self.agreement(queries).astype(np.int64) * n + np.arange(n)[::-1]
        return np.argpartition(-keys, reranked, axis=1)[:, :reranked]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    pivots: int = 256,
    listed: int = 64,
    reranked: float = 0.15,
    shard_rows: int = 50_000,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest other ``vectors`` found for each of ``queries`` (both as from ``usable_vectors``), as
    (query_id, rank, vec_id, score), ranks from 1, ties by smaller id.

    The pivots are ``pivots`` vectors picked by a hash of their ids. All vectors are indexed, in at least 16 shards
    of about ``shard_rows``. In each shard the share ``reranked`` is compared exactly, and 64 vectors at least.
    """
    order = F.xxhash64("vec_id"), "vec_id"
    ids = vectors.select("vec_id").orderBy(*order).limit(pivots)  # so that only the pivots move
    first = vectors.join(F.broadcast(ids), "vec_id", "left_semi").orderBy(*order).limit(pivots).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    anchors = np.array([r.embedding for r in first])
    shards = max(16, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if index.num_rows and asked.num_rows:
            ids, rows = _matrix(index)
            files = PivotFiles(rows, anchors, listed)
            query_ids, query_rows = _matrix(asked)
            for at in range(0, len(query_ids), 256):
                near = files.nearest(query_rows[at : at + 256], max(64, math.ceil(reranked * len(ids))))
                for query_id, query, candidates in zip(query_ids[at : at + 256], query_rows[at : at + 256], near, strict=True):
                    candidates = candidates[ids[candidates] != query_id]
                    scores = (rows[candidates] * query).sum(1)
                    best = np.lexsort((ids[candidates], -scores))[:k]
                    found["query_id"].append(np.full(len(best), query_id))
                    found["vec_id"].append(ids[candidates][best])
                    found["score"].append(scores[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate(parts).astype(kinds[name]) if parts else np.zeros(0, kinds[name]) for name, parts in found.items()})

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), numbers(blocks).alias("block"))
    asked = queries.select("vec_id", "embedding", numbers(shards).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
