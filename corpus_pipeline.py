"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written before the
next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import mixing, near_duplicates, packing, quality_model, repeated_text
from tripflow.llm.queries import byte_tokenizer
from tripflow.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that trees trained on the labelled ones score 0.5 or higher."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    training = spark.read.parquet(f"{folder}/documents.parquet")
    scored = quality_model.with_quality(docs, quality_model.quality_forest(training, labels))
    return scored.where("quality_score >= 0.5").drop("quality_score")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, and of several the first stored.

    Rows are grouped by their texts alone, as ids may be missing or stand on several rows. Texts without
    words are in no group; of these, one stays for each id.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    wordless = F.col("n_shingles") == 0
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy(
        F.when(~wordless, F.col("component_id")).alias("group"), F.when(wordless, F.col("doc_id")).alias("id")
    ).agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; those with nothing left go."""
    cleaned = repeated_text.without_repeats(docs).where("n_removed < n_bytes OR n_bytes = 0")
    cleaned = cleaned.withColumn("text", repeated_text.kept_text()).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, once for each time it takes them, shuffled."""
    return mixing.mixed_rows(mixing.mix(docs)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces, ids included, with their place in sequences of 2048 tokens.

    Packing numbers its sequences by the lengths in them. Here the numbers are scattered, so sequences read in
    order of ``sequence_id`` mix lengths and sources as the stage before did.
    """
    placed = packing.packed_documents(docs, byte_tokenizer(), keep_ids=True)
    return placed.withColumn("sequence_id", F.xxhash64("sequence_id"))  # one to one for a single long


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
