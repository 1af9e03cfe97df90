"""Packing documents into fixed-length token sequences.

A document's tokens and a closing mark go together; only documents longer than a
sequence are cut. Pieces are placed by exact complements: the longest piece left
opens a sequence, and its gap is filled exactly by one, two or three pieces whose
lengths add up to it, as long as such pieces are left. Where no combination fits,
the longest piece that fits goes in and the search goes on with the smaller gap.

Only how many pieces there are of each length matters to the plan. That is at most
``capacity`` numbers, however many documents there are, and so is the plan itself:
each of its patterns uses up a length and is repeated as often as pieces allow.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.hashing import slices
from tripflow.storage import stored
from tripflow.llm.tokenizing import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document of (doc_id, text), a null text counting as empty.

    A document is its ids and ``end_id``. One longer than ``capacity`` is cut into
    pieces of that length, of which the first may be shorter. With ``keep_ids`` each
    piece also carries its ids.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], np.uint32(end_id)).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            counts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            shift = sizes[doc] - counts[doc] * capacity  # at most 0: how much shorter the first piece is
            start = np.maximum(piece * capacity + shift, 0)
            length = (piece + 1) * capacity + shift - start
            begin = offsets[doc] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                order = np.repeat(begin, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                columns.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), pa.array(ids[order].astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + (", ids array<int>" if keep_ids else ""))


def _filling(gap: int, left: np.ndarray, sums: np.ndarray) -> list[int]:
    """One, two or three lengths left that add up to ``gap``, the longest first; none if there are no such lengths."""

    def pair(total: int) -> list[int]:
        a = np.arange(total - 1, (total - 1) // 2, -1)
        found = a[(left[a] > 0) & (left[total - a] > (a * 2 == total))]
        return [int(found[0]), total - int(found[0])] if len(found) else []

    if left[gap]:
        return [gap]
    if gap > 1 and (two := pair(gap)):
        return two
    a = np.arange(gap - 2, 0, -1)
    for first in a[(left[a] > 0) & sums[gap - a]].tolist():
        left[first] -= 1
        two = pair(gap - first)
        left[first] += 1
        if two:
            return [first, *two]
    return []


def plan_patterns(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1``: patterns with their
    number of copies, each pattern being (length, how many) in order."""
    capacity, left = len(counts) - 1, counts.astype(np.int64)
    patterns, known, sums = [], None, np.zeros(0, bool)
    while left.any():
        present = (left > 0).astype(np.float32)
        if known is None or (present != known).any():
            spectrum = np.fft.rfft(present, 2 * capacity + 2)
            known, sums = present, np.fft.irfft(spectrum * spectrum)[: capacity + 1] > 0.5
        length = int(np.flatnonzero(left)[-1])
        used, gap, rest = Counter({length: 1}), capacity - length, left.copy()
        rest[length] -= 1
        while gap:
            fill = _filling(gap, rest, sums)
            if not fill:
                fits = np.flatnonzero(rest[: gap + 1])
                if not len(fits):
                    break
                fill = [int(fits[-1])]
            for n in fill:
                rest[n] -= 1
                used[n] += 1
                gap -= n
        copies = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= copies * k
        patterns.append((copies, list(used.items())))
    return patterns


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """For ranges of the pieces of one length, by length and first rank: repeats in a sequence, first sequence, offset."""
    taken, rows, sequence = Counter(), [], 0
    for copies, parts in patterns:
        offset = 0
        for length, repeats in parts:
            rows.append((length, taken[length], repeats, sequence, offset))
            taken[length] += copies * repeats
            offset += length * repeats
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces with ``length`` from 1 to ``capacity``.

    Pieces of one length are numbered by spreading them over about as many groups
    as a group has pieces, so that a very common length stays many small tasks.
    """
    counted = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in counted.items():
        counts[length] = n
    places = _places(plan_patterns(counts))

    @F.pandas_udf("long")
    def groups(length: pd.Series) -> pd.Series:
        return pd.Series(np.ceil(np.sqrt(counts[length])).astype(np.int64))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(), rank.to_numpy()
        order = places[:, 0] * (1 << 48) + places[:, 1]
        at = places[np.searchsorted(order, n * (1 << 48) + r, "right") - 1]
        k = r - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 3] + k // at[:, 2], "offset": at[:, 4] + k % at[:, 2] * n})

    def spread(*keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), groups("length"))

    grouped = pieces.withColumn("_group", spread("doc_id", "piece", "start", "ids_crc32"))  # not stored: pieces may carry their ids
    per_length = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(per_length), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_group"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """All documents cut into token pieces and packed; other columns of ``docs`` are left out."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids)), capacity)
