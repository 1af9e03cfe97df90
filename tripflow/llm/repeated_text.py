"""Removing passages that already stand in an earlier document.

Any string of 50 bytes that also starts in a document with a smaller id is removed.
Strings are judged on the input and never cross documents.

Every such string holds an anchor: of its 31 runs of 20 bytes, the one with the
smallest hash. Equal strings have equal anchors, so the corpus falls apart into small
collections: the stretches of text around one anchor. Stretches that are equal as a
whole are settled by their smallest document. The others form a multi-document index
that is built column by column: each round inserts the next symbol of every stretch,
and updates their order and the common prefix of neighbours. Where neighbours have 50
symbols in common, the string that ends in this column is the same, and the smallest
document keeps it.

Shuffle files take the place of the sequential files of a single machine. Where so
many different stretches share an anchor that one task shouldn't hold them, their
strings are grouped by content instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.hashing import ByteHashes, slices, text_bytes
from tripflow.storage import stored

LENGTH = 50
ANCHOR = 20
PLACES = LENGTH - ANCHOR + 1  # of the anchor in a string
FRAME = PLACES - 1 + LENGTH  # bytes that strings with one anchor can cover
ALL = (1 << PLACES) - 1
WIDE = 4000  # different stretches around one anchor that a task orders at most
SLICE = 1_000_000
RUN = 50_000  # stretches that a task compares at once, or all around one anchor


class Stretches:
    """The stretches of some texts: maximal runs of strings with the same anchor, in order."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data) - LENGTH + 1
        if n <= 0:
            self.doc = self.first = self.last = self.anchor_at = np.zeros(0, np.int64)
            self.anchor = self.key = np.zeros(0, np.int64)
            return
        hashes = ByteHashes(self.data)
        grams = hashes.windows(ANCHOR)
        least = (grams & np.uint64(0xFFFFFFFFF0000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= PLACES:
            least = np.minimum(least[: len(least) - width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[PLACES - width : PLACES - width + n])
        at = (least & np.uint64(0xFFFFFFF)).astype(np.int64)
        inside = np.ones(n + LENGTH, bool)
        for k in self.offsets[1:-1].tolist():  # strings that would run into the next text
            inside[max(k - LENGTH + 1, 0) : k] = False
        inside = inside[:n]
        begins = inside.copy()
        begins[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= (at[1:] != at[:-1]) | ~inside[1:]
        self.first, self.last = np.flatnonzero(begins), np.flatnonzero(ends)
        self.doc = np.searchsorted(self.offsets, self.first, "right") - 1
        self.anchor_at = at[self.first]
        self.anchor = grams[self.anchor_at].astype(np.int64)
        self.key = (hashes.between(self.first, self.last + LENGTH) + np.uint64(0x2545F4914F6CDD1D) * (self.anchor_at - self.first).astype(np.uint64)).astype(np.int64)

    def frame_start(self) -> np.ndarray:
        """Where the frame of each stretch begins, in which all stretches with its anchor are aligned."""
        return self.anchor_at - (PLACES - 1)

    def marked(self, lists: pa.Array, field: str) -> tuple[np.ndarray, np.ndarray]:
        """Stretches whose key is in their text's list of structs, and the value of ``field`` there."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        entries = lists.flatten()
        rows = np.repeat(np.arange(len(lists)), np.where(np.asarray(lists.is_valid()), sizes, 0))
        if not len(entries) or not len(self.key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        spread = np.uint64(0x9E3779B97F4A7C15)
        listed = entries.field("key").to_numpy().view(np.uint64) ^ (rows.astype(np.uint64) * spread)
        own = self.key.view(np.uint64) ^ (self.doc.astype(np.uint64) * spread)
        order = np.argsort(listed, kind="stable")
        listed, values = listed[order], entries.field(field).to_numpy()[order]
        at = np.minimum(np.searchsorted(listed, own), len(listed) - 1)
        found = np.flatnonzero(listed[at] == own)
        return found, values[at[found]]


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct stretches of each text. Of equal ones in a run of texts, only the smallest document's is of use to
    others, so ``apart`` is null; the others get their document there, which keeps them out of the anchor's group."""
    for batch in slices(batches, limit=SLICE):
        s = Stretches(batch.column("text"))
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[s.doc]
        order = np.lexsort((docs, s.key, s.anchor))
        anchor, key, docs = s.anchor[order], s.key[order], docs[order]
        equal = np.zeros(len(order), bool)
        equal[1:] = (anchor[1:] == anchor[:-1]) & (key[1:] == key[:-1])
        new = ~equal
        new[1:] |= docs[1:] != docs[:-1]
        apart = pa.array(docs[new], pa.int64(), mask=~equal[new])
        yield pa.RecordBatch.from_arrays([pa.array(anchor[new]), apart, pa.array(key[new]), pa.array(docs[new], pa.int64())], ["anchor", "apart", "key", "doc_id"])


def _frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the listed stretches, each in a frame with its anchor at the same place."""
    for batch in slices(batches, limit=SLICE):
        s = Stretches(batch.column("text"))
        rows, anchors = s.marked(batch.column("listed"), "anchor")
        _, once = np.unique(np.stack([s.doc[rows], s.key[rows]]), axis=1, return_index=True) if len(rows) else (None, np.zeros(0, np.int64))
        rows, anchors = rows[once], anchors[once]
        lead, size = s.first[rows] - s.frame_start()[rows], s.last[rows] + LENGTH - s.first[rows]
        padded = np.concatenate([s.data, np.zeros(FRAME, np.uint8)])
        text = np.zeros((len(rows), FRAME), np.uint8)
        columns = np.arange(FRAME)
        filled = (columns >= lead[:, None]) & (columns < (lead + size)[:, None])
        text[filled] = padded[(s.frame_start()[rows][:, None] + columns)[filled]]
        names = ["anchor", "key", "doc_id", "lead", "size", "frame"]
        frames = pa.FixedSizeBinaryArray.from_buffers(pa.binary(FRAME), len(rows), [None, pa.py_buffer(text.tobytes())]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(s.key[rows]), batch.column("doc_id").take(pa.array(s.doc[rows])), pa.array(lead.astype(np.int32)), pa.array(size.astype(np.int32)), frames], names)


def repeated_strings(groups: np.ndarray, docs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """For aligned rows of ``symbols`` (0: no text), in order of ``groups``, which strings of LENGTH symbols also stand at
    the same place in a row of the same group with a smaller document. Bit s is the string that begins in column s.

    Each round adds one column. ``order`` sorts the rows of each group by their text up to it, read backwards, and
    ``common`` has how many symbols each row shares there with the row before.
    """
    n = len(groups)
    found, order, common = np.zeros(n, np.int64), np.arange(n), np.zeros(n + 1, np.int32)
    for column in range(symbols.shape[1]):
        next_symbols = symbols[order, column]
        moved = np.argsort(groups * 256 + next_symbols, kind="stable")  # groups stay together, so only rows within them move
        same = np.zeros(n, bool)
        same[1:] = (groups[moved][1:] == groups[moved][:-1]) & (next_symbols[moved][1:] == next_symbols[moved][:-1]) & (next_symbols[moved][1:] > 0)
        at = np.flatnonzero(same)
        shared = np.zeros(n + 1, np.int32)
        if len(at):
            between = np.stack([moved[at - 1] + 1, moved[at] + 1], 1).ravel()
            shared[at] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], shared
        if column >= LENGTH - 1:
            starts = np.flatnonzero(common[:n] < LENGTH)
            smallest = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, n)))
            later = order[docs[order] > smallest]
            found[later] |= 1 << (column - LENGTH + 1)
    return found


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come in order of ``anchor``, in runs of about RUN that hold all rows of their anchors."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= RUN:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                yield table.slice(0, last)
            held, n = table.slice(last).to_batches(), n - last
    if n:
        yield pa.Table.from_batches(held)


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the stretches around each anchor; they come in order of ``anchor``."""
    for run in _whole_groups(batches):
        table = run.combine_chunks()
        anchors = table.column("anchor").to_numpy()
        groups = np.concatenate([[0], np.cumsum(anchors[1:] != anchors[:-1])])
        lead, size = (table.column(c).to_numpy().astype(np.int64) for c in ("lead", "size"))
        text = np.frombuffer(b"".join(table.column("frame").to_pylist()), np.uint8).reshape(-1, FRAME)
        columns = np.arange(FRAME)
        symbols = np.where((columns >= lead[:, None]) & (columns < (lead + size)[:, None]), text + 1, 0).astype(np.uint8)
        found = repeated_strings(groups, table.column("doc_id").to_numpy(), symbols)
        rows = table.select(["doc_id", "key"]).append_column("strings", pa.array(found))
        yield from rows.filter(pa.array(found != 0)).to_batches()


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=SLICE):
        s = Stretches(batch.column("text"))
        rows, strings = s.marked(batch.column("listed"), "strings")
        change = np.zeros(len(s.data) + 1, np.int32)
        for k in range(PLACES):
            begin = s.frame_start()[rows] + k
            has = ((strings >> k) & 1 == 1) & (begin >= s.first[rows]) & (begin <= s.last[rows])
            np.add.at(change, begin[has], 1)
            np.add.at(change, begin[has] + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        edges = removed.copy()
        edges[1:] &= ~removed[:-1]
        starts = s.offsets[:-1][s.offsets[:-1] < len(s.data)]
        edges[starts] = removed[starts]
        total, spans = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[s.offsets] for x in (removed, edges))
        kept = [s.data[a:b][~removed[a:b]].tobytes() for a, b in zip(s.offsets[:-1].tolist(), s.offsets[1:].tolist(), strict=True)]
        columns = [pa.array(np.diff(s.offsets)), pa.array(np.diff(total)), pa.array(np.diff(spans)), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` in place of its text.

    Columns of these names are replaced, all others stay. ``kept`` has the remaining bytes in one piece, ``n_spans`` how many runs were removed. A null text is empty.
    Rows that share an id count as one document and don't remove from each other; a row without an id stays whole.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).drop("n_bytes", "n_removed", "n_spans", "kept")
    others, texts = [name for name in docs.columns if name != "text"], docs.select("doc_id", "text")
    anchors = texts.where("doc_id IS NOT NULL").mapInArrow(_anchors, "anchor long, apart long, key long, doc_id long")
    around, equal = Window.partitionBy("anchor", "apart"), Window.partitionBy("anchor", "apart", "key")
    shared = anchors.repartition("anchor", "apart").withColumns({"smallest": F.min("doc_id").over(equal), "low": F.min("key").over(around), "high": F.max("key").over(around)})
    shared = shared.withColumn("settled", F.expr("apart IS NOT NULL OR doc_id > smallest"))
    shared = stored(shared.where("settled OR low < high").select("anchor", "key", "doc_id", "settled"))
    settled = shared.where("settled").select("doc_id", "key", F.lit(ALL).cast("long").alias("strings"))
    opened = shared.where("NOT settled")

    listed = opened.groupBy("doc_id").agg(F.collect_set(F.struct("key", "anchor")).alias("listed"))
    wanted = texts.join(listed, "doc_id")
    frames = stored(wanted.select("doc_id", "text", "listed").mapInArrow(_frames, "anchor long, key long, doc_id long, lead int, size int, frame binary"))
    wide = stored(frames.groupBy("anchor").count().where(F.col("count") > WIDE).select("anchor"))
    compared = frames.join(wide, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, "doc_id long, key long, strings long")

    place = F.explode(F.sequence("lead", F.col("lead") + F.col("size") - LENGTH))
    strings = frames.join(wide, "anchor").select("doc_id", "key", "frame", place.alias("place"))
    strings = strings.select("doc_id", "key", "place", F.unhex(F.md5(F.substring("frame", F.col("place") + 1, F.lit(LENGTH)))).alias("string"))
    smallest = stored(strings.groupBy("string").agg(F.min("doc_id").alias("smallest")))
    later = strings.join(smallest, "string").where("doc_id > smallest")
    later = later.groupBy("doc_id", "key").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("strings"))

    verdicts = settled.union(compared).union(later).groupBy("doc_id").agg(F.collect_set(F.struct("key", "strings")).alias("listed"))
    listed = verdicts.withColumnRenamed("doc_id", "_id")
    judged = docs.join(listed, docs["doc_id"] == listed["_id"], "left").select(F.struct(*others).alias("row"), "text", "listed")
    kind = judged.schema["row"].dataType.simpleString()
    cleaned = judged.mapInArrow(_cleaned, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.select(*(F.col("row")[name].alias(name) for name in others), "n_bytes", "n_removed", "n_spans", "kept")


def kept_text() -> Column:
    """``kept`` as text; characters of which only a part is left are dropped."""
    return F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))


def removal_digest(cleaned: DataFrame) -> DataFrame:
    """The figures of each document and the SHA-256 of what is left of it."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
