"""Mixing the sources of a corpus to target weights.

Each source is cut into blocks of documents by a hash of their ids. A source that
must give more words than it has gives all its blocks once or twice and a part of
them once more; a source that must give fewer gives a part. The drawn blocks are
dealt to output shards by a splitting tree: at each node the blocks are halved, and
a multivariate hypergeometric draw says how many of each source go left. So each
shard is a fair sample of the mix, and no block is dealt twice in one round.

Only sums by source and block are gathered, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 250_000_000  # about 1.5 GB of text


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares the sum of ``sizes`` by weight. No target passes ``most`` times its size; what is
    left over is shared again by weight."""
    targets, open_sources, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_sources:
        total = sum(weights[k] for k in open_sources)
        over = [k for k in open_sources if left * weights[k] / total > most * sizes[k]]
        if not over:
            for k in open_sources:
                targets[k] = left * weights[k] / total
            break
        for k in over:
            targets[k] = most * sizes[k]
        left -= sum(targets[k] for k in over)
        open_sources = [k for k in open_sources if k not in set(over)]
    return targets


def split_blocks(counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's ``counts`` drawn blocks each shard gets, as an array of (shard, source)."""
    quotas = np.zeros((shards, len(counts)), np.int64)

    def deal(node: int, first: int, last: int, here: np.ndarray) -> None:
        if last - first == 1:
            quotas[first] = here
            return
        middle = (first + last) // 2
        part = int(here.sum()) * (middle - first) // (last - first)
        left = np.random.default_rng([seed, node]).multivariate_hypergeometric(here, part, method="marginals")
        deal(2 * node + 1, first, middle, left)
        deal(2 * node + 2, middle, last, here - left)

    deal(0, 0, shards, counts.astype(np.int64))
    return quotas


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, shards: int | None = None, blocks: int = 16_384, max_sources: int = 10_000, seed: int = 17) -> DataFrame:
    """Adds to each document how often the mix takes it, and where.

    Sources in code-point order (a null source last) get ``weights``, repeating, and share
    the words of the whole corpus; none gives more than ``most`` times its words, and no
    document is taken more often than ``most`` rounded up. Added columns: ``size`` (words; 0
    for a null text), ``source_size``, ``target`` (words of its source in the mix), ``copies``
    and ``shards`` (the output shard of each copy, an empty list if it isn't taken). Columns of
    these names are replaced. There is one of ``shards`` for each SHARD_WORDS words unless given,
    and at least 64.

    Sources are expected to be a short list, as weights are; more than ``max_sources`` raise an
    error. Documents of one source with the same id stay together. A rerun gives the same mix.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "copies", "shards")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn("_block", block)
    sums = stored(sized.groupBy("source", "_block").agg(F.sum("size").alias("words")))
    totals = sums.groupBy("source").agg(F.sum("words").alias("words")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    totals = sorted(totals, key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = capped_targets([r.words for r in totals], [weights[k % len(weights)] for k in range(len(totals))], most)
    plan = pd.DataFrame({"source": [r.source for r in totals], "source_size": [r.words for r in totals], "target": targets, "number": range(len(totals))})
    planned = spark.createDataFrame(plan.astype({"source": object}).where(plan.notna(), None), "source string, source_size long, target double, number long")

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        """Takes a source's blocks in random order: whole rounds, then each block that still fits."""
        rows = rows.sort_values("_block")
        rows = rows.iloc[np.random.default_rng([seed, int(rows["number"].iloc[0])]).permutation(len(rows))]
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        rounds = min(int(target // total), int(most)) if total else 1
        left, taken = target - rounds * total, []
        for words in rows["words"]:
            fits = rounds < most and 0 < words <= left
            taken.append(rounds + fits)
            left -= words * fits
        smallest = rows["words"].to_numpy() / 2 <= left  # one more block, if that comes nearer to the target
        rest = np.flatnonzero(smallest & (np.array(taken) == rounds) & (rows["words"].to_numpy() > 0)) if rounds < most else []
        if len(rest):
            taken[rest[np.argmin(np.abs(rows["words"].to_numpy()[rest] - left))]] += 1
        return rows.assign(copies=taken)[["number", "_block", "copies"]]

    by_source = sums.join(F.broadcast(planned), sums["source"].eqNullSafe(planned["source"])).select("number", "_block", "words", "source_size", "target")
    drawn = stored(by_source.groupBy("number").applyInPandas(draw, "number long, _block int, copies int"))
    counts = np.zeros(len(totals), np.int64)
    for r in drawn.groupBy("number").agg(F.sum("copies").alias("n")).collect():  # one row a source
        counts[r.number] = r.n
    ends = split_blocks(counts, shards or max(64, sum(r.words for r in totals) // SHARD_WORDS), seed).cumsum(0)

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        """Gives a source's drawn blocks, in a new random order, to the shards by their quotas."""
        rows, number = rows.sort_values("_block"), int(rows["number"].iloc[0])
        which = np.repeat(np.arange(len(rows)), rows["copies"])
        order = np.random.default_rng([seed + 1, number]).permutation(len(which))
        shard = np.empty(len(which), np.int64)
        shard[order] = np.searchsorted(ends[:, number], np.arange(len(which)), "right")
        lists = np.split(shard, np.cumsum(rows["copies"])[:-1])
        return rows.assign(shards=[x.tolist() for x in lists])

    dealt = drawn.groupBy("number").applyInPandas(deal, "number long, _block int, copies int, shards array<int>")
    placed = dealt.join(F.broadcast(planned), "number").select(F.col("source").alias("_source"), F.col("_block").alias("_of"), "source_size", "target", "copies", "shards")
    same = sized["source"].eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of"))
    return sized.join(placed, same, "left").select(*docs.columns, "size", "source_size", "target", "copies", "shards")


def mixed_rows(mixture: DataFrame, seed: int = 17) -> DataFrame:
    """One row for each copy that the mix takes, by shard and shuffled within it; adds ``shard``."""
    rows = mixture.select("*", F.posexplode("shards").alias("_copy", "shard"))
    rows = rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "_copy"))
    return rows.drop("_copy", "size", "source_size", "target", "copies", "shards")


def words_taken(mixture: DataFrame) -> DataFrame:
    """For each document, the words that the mix takes of it beside the figures of its source, and the shards they go to."""
    return mixture.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")


