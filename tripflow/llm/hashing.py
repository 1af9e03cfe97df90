"""Words, shingles and fixed-length strings of whole Arrow text columns, hashed with numpy.

Texts are handled as UTF-8 bytes, many documents at a time. A null text counts
as empty. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts hold about ``limit`` bytes, or one longer text.

    Python workers live on after a task, so memory no longer used is given back after each batch. Runs are copies, as
    the last one would else hold its whole batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.take(pa.array(np.arange(at, to)))
            at = to
        del batch
        release_unused()


def release_unused() -> None:
    """Gives freed memory back to the system: Arrow's, and numpy's where the C library can (glibc keeps it otherwise)."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins (with the end of the last)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for k, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class ByteHashes:
    """Hashes of any stretches of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], dtype=np.uint64, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        n = max(len(self._sums) - length, 0)
        return mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word, in order. Words part at ASCII white space, or at the marked bytes of ``breaks``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:] & ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word that ends a text, right before a word that begins the next
    begins[joined] = True
    starts = np.flatnonzero(begins[:-1])
    stops = inside[:-1] & ~inside[1:]
    stops[joined] = True
    ends = np.flatnonzero(stops)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    return ByteHashes(_LOWER[data] if lower else data).between(starts, ends)


def shingles(hashes: np.ndarray, docs: np.ndarray, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of each run of ``size`` words; a shorter text with words gives one, of all its words."""
    counts = np.bincount(docs, minlength=n_docs)
    firsts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    total = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - firsts[docs]
    for k in range(size):
        part = hashes[k:] * np.uint64(2 * k + 3)
        here = place[: len(part)] + k < counts[docs[: len(part)]]
        total[: len(part)] += np.where(here, mixed(part + np.uint64(k)), np.uint64(0))
    keep = (place + size <= counts[docs]) | ((place == 0) & (counts[docs] < size))
    return mixed(total[keep]), docs[keep]
