"""A learned quality score of documents.

Boosted trees judge statistics of the whole text: what signs it is made of, how
long and how varied its words are, and how much of it repeats. Texts are measured
and scored in the tasks that read them; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.boosting import Forest, train
from tripflow.llm.hashing import shingles, slices, text_bytes, word_hashes, words

# Kinds of bytes whose shares are measured: capitals, small letters, digits, signs rare in prose,
# sentence marks, exclamation and question marks, other languages' letters, blanks, line ends.
_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b"#*$%&|<>{}[]=_~^\\@+/",
    b".,;:'\"()-",
    b"!?",
    bytes(range(128, 256)),
    b" \t",
    b"\n\r",
]
_MASKS = np.array([np.isin(np.arange(256), list(kind)) for kind in _KINDS])


def _repeated_share(hashes: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """The share of each document's hashes that repeat an earlier one."""
    order = np.lexsort((hashes, docs))
    again = (hashes[order][1:] == hashes[order][:-1]) & (docs[order][1:] == docs[order][:-1])
    return np.bincount(docs[order][1:][again], minlength=n) / np.maximum(np.bincount(docs, minlength=n), 1)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text; all 0 for an empty or null text."""
    data, offsets = text_bytes(column)
    n, sizes = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    starts, ends, docs = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.bincount(docs, minlength=n)
    length = (ends - starts).astype(float)
    some = np.maximum(counts, 1)
    mean = np.bincount(docs, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(docs, length**2, n) / some - mean**2, 0))
    columns = []
    for mask in _MASKS:
        so_far = np.concatenate([[0], np.cumsum(mask[data], dtype=np.int64)])
        columns.append((so_far[offsets[1:]] - so_far[offsets[:-1]]) / sizes)
    columns += [np.log1p(counts), mean, spread, _repeated_share(hashes, docs, n)]
    columns += [_repeated_share(*shingles(hashes, docs, n, size), n) for size in (3, 8)]
    return np.stack(columns, 1)


def quality_forest(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Forest:
    """Trees trained on at most ``max_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either are not used,
    and an id counts once, however often its document or label is repeated. More rows would change the forest little; the bound keeps
    training small on any corpus.
    """
    picked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    width = len(_KINDS) + 6

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = text_statistics(batch.column("text"))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), width).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), flat, batch.column("quality").cast(pa.int32())], ["doc_id", "row", "quality"])

    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(picked), "doc_id")
    measured = labelled.mapInArrow(measure, "doc_id long, row array<double>, quality int")
    found = measured.groupBy("doc_id").agg(F.min(F.struct("row", "quality")).alias("one")).select("one.*").toPandas()
    rows = np.array(found["row"].tolist(), float).reshape(-1, width)
    order = np.lexsort(rows.T)  # the same forest in whatever order the rows arrive
    return train(rows[order], found["quality"].to_numpy(float)[order])


def with_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1; a column of that name is replaced."""
    docs = docs.drop("quality_score")
    schema = docs.selectExpr("*", "CAST(0 AS DOUBLE) AS quality_score").schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("quality_score", pa.array(forest.probability(text_statistics(batch.column("text")))))

    return docs.mapInArrow(score, schema)


def id_fold(folds: int = 3, column: str = "doc_id"):
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
