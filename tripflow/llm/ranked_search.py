"""The best documents for each of a set of texts, ranked by the words they share.

Documents are counted once: how many words each has, and how often it holds the words that
are asked for. From these counts, each block of documents becomes an inverted index with the
impact of every word on a document's score. Beside the lists of single words it holds lists of
pairs: the documents with both words and their joint impact. A pair's greatest joint impact is
mostly well below the sum of the two words' own, as few documents are the best for both.

A search adds up these bounds, weakest pairs first. As long as their sum is below the tenth best
score so far, documents that hold nothing but these words are skipped, and others are dropped as
soon as what they still could gain is too little. The tenth greatest joint impact of a pair is
itself a score that ten documents reach, so skipping begins before the first document is scored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.hashing import slices, text_bytes, word_hashes, words
from tripflow.storage import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BREAKS = np.ones(256, bool)
for first, last in ("09", "AZ", "az"):
    _BREAKS[ord(first) : ord(last) + 1] = False
_BREAKS[128:] = False

MAX_TERMS = 1_000_000  # about how many terms of items every task gets at once; more items are searched in turns
_NO_ID = 2**63 - 1


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every term."""
    data, offsets = text_bytes(column)
    starts, ends, texts = words(data, offsets, _BREAKS)
    return word_hashes(data, starts, ends, lower=True), texts


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """One list for each of ``n`` owners; ``owners`` ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, texts = _terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), _lists(hashes.view(np.int64), texts, batch.num_rows)], ["item_id", "terms"])


def _count(asked: np.ndarray) -> Callable:
    """Counts each document's terms, and those among the sorted hashes ``asked`` one by one."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, texts = _terms(batch.column("text"))
            place = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
            known = asked[place] == hashes
            keys, times = np.unique(texts[known] * len(asked) + place[known], return_counts=True)
            owners, terms = np.divmod(keys, len(asked))
            n = np.bincount(texts, minlength=batch.num_rows)
            columns = [batch.column("doc_id"), pa.array(n), _lists(terms.astype(np.int32), owners, batch.num_rows), _lists(times, owners, batch.num_rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return count


class Block:
    """An inverted index of some documents: for each term, its documents and their impacts."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.ids, self.k = batch.column("doc_id").to_numpy(), k
        terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
        docs = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        length = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[docs]))
        order = np.argsort(terms, kind="stable")
        held, starts = np.unique(terms[order], return_index=True)
        self.lists = dict(zip(held.tolist(), zip(np.split(docs[order], starts[1:]), np.split(impacts[order], starts[1:]), strict=True), strict=True)) if len(held) else {}
        self.best = {(t,): self._greatest(own) for t, (_, own) in self.lists.items()}

    def _greatest(self, impacts: np.ndarray) -> tuple[int, int]:
        """The greatest impact, and the one that k documents reach (0 if fewer are there)."""
        if len(impacts) < self.k:
            return int(impacts.max(initial=0)), 0
        return int(impacts.max()), int(np.partition(impacts, -self.k)[-self.k])

    def pairs(self, terms: np.ndarray) -> list[tuple[int, ...]]:
        """The terms that this block has, in pairs of similar strength, weakest first; lists of new pairs are intersected."""
        held = sorted((t for t in terms.tolist() if t in self.lists), key=lambda t: (self.best[t,][0], t))
        groups = [tuple(held[max(end - 2, 0) : end]) for end in range(len(held), 0, -2)][::-1]
        for group in groups:
            if group not in self.best:
                (docs, own), (others, theirs) = (self.lists[t] for t in group)
                _, i, j = np.intersect1d(docs, others, assume_unique=True, return_indices=True)
                most, reached = self._greatest(own[i] + theirs[j])
                self.best[group] = max(most, *(self.best[t,][0] for t in group)), max(reached, *(self.best[t,][1] for t in group))
        return groups

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best documents with a score of ``least`` or more."""
        groups = self.pairs(terms)
        least = max([least, *(self.best[g][1] for g in groups)])
        bounds = np.cumsum([0, *(self.best[g][0] for g in groups)])
        skipped = int(np.searchsorted(bounds, least)) - 1  # documents with terms of these groups only score too little
        scores = np.zeros(len(self.ids), np.int64)
        for t in (t for g in groups[skipped:] for t in g):
            docs, impacts = self.lists[t]
            scores[docs] += impacts
        near = np.flatnonzero(scores >= max(least - bounds[skipped], 1))
        for k in range(skipped - 1, -1, -1):
            for t in groups[k]:
                docs, impacts = self.lists[t]
                place = np.minimum(np.searchsorted(docs, near), len(docs) - 1)
                scores[near] += np.where(docs[place] == near, impacts[place], 0)
            near = near[scores[near] >= least - bounds[k]]
        return _first(scores[near], self.ids[near], self.k)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _rank(items: pa.Table, terms: list[np.ndarray], index: Callable[[pa.RecordBatch], Block], k: int) -> Callable:
    """Searches all documents of a task for every item, block by block."""

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(terms)
        for batch in batches:
            block = index(batch)
            for i, own in enumerate(terms):
                scores, ids = best[i]
                more = block.search(own, int(scores[-1]) if len(scores) == k else 1)
                best[i] = _first(np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]]), k)
        owners = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        item_ids = items.column("item_id").combine_chunks().take(pa.array(owners))
        yield pa.RecordBatch.from_arrays([item_ids, *(pa.array(np.concatenate([b[c] for b in best])) for c in (1, 0))], ["item_id", "doc_id", "score"])

    return rank


def _search(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score) of the k best documents of each task."""
    items = asked.toArrow()
    bounds = items.column("terms").combine_chunks()
    hashes, places = np.unique(bounds.flatten().to_numpy().view(np.uint64), return_inverse=True)
    terms = np.split(places, np.cumsum(bounds.value_lengths().to_numpy())[:-1])
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    counted = stored(rows.mapInArrow(_count(hashes), "doc_id long, n long, terms array<int>, times array<long>"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(hashes), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    index = functools.partial(Block, weights=weights, n_docs=n_docs, n_terms=max(n_terms, 1), k=k)
    schema = f"item_id {asked.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    return counted.where("size(terms) > 0").mapInArrow(_rank(items, terms, index, k), schema)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, max_terms: int = MAX_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of (doc_id, text) that score best for each of (item_id, text).

    A rare term weighs more than a common one, further occurrences add less and less, and long documents gain less
    from each. Only documents with a score above 0 are returned; equal scores rank by id, documents without an id
    last. A null text has no terms. Rows of one item id form one item, whose terms count once; repeated documents
    each have a rank of their own. Without documents or items the result is empty.
    """
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>"
    split = items.select("item_id", "text").mapInArrow(_item_terms, schema)
    asked = stored(split.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0"))
    turns = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // max_terms)
    if not turns:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(turns))
    parts = [own for t in range(turns) if not (own := asked.where(turn == t)).isEmpty()]
    found = functools.reduce(DataFrame.union, [_search(docs, own, k) for own in parts])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
