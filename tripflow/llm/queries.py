"""The data-preparation jobs over a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import html_text, license_scan, mixing, near_duplicates, packing, quality_model, quality_rules, ranked_search, repeated_text, sharding, vector_index


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their sequence of at most 2048 tokens and place in it."""
    return packing.packed_documents(_table(spark, folder, "documents"), byte_tokenizer())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes of every document, beside its source's target."""
    return mixing.words_taken(mixing.mix(_table(spark, folder, "documents")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by trees that never saw the held-out third of the ids."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = quality_model.id_fold() == 1
    forest = quality_model.quality_forest(docs, labels.where(~held_out))
    scored = quality_model.with_quality(docs.select("doc_id", "text"), forest)
    predicted = (F.col("quality_score") >= 0.5).cast("int")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"), predicted.alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document's text and whether the rules keep it."""
    judged = quality_rules.with_verdict(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, folder, "pages")
    texts = html_text.with_main_text(pages.select("page_id", "url", "html"), html_text.page_forest(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of each one whose id is divisible by 20."""
    vectors = vector_index.usable_vectors(_table(spark, folder, "embeddings"))
    return vector_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicates_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its five-word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand in an earlier one."""
    return repeated_text.removal_digest(repeated_text.without_repeats(_table(spark, folder, "documents").select("doc_id", "text")))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none over 32 MB of text."""
    return sharding.with_shards(_table(spark, folder, "documents")).drop("text")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score best for each benchmark item by the words they share."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names: where the fixed phrases stand, all labels, and how strong the evidence is."""
    scanned = license_scan.with_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    fixed = F.filter("detections", lambda d: d["always"])
    kept = F.filter("detections", lambda d: d["kept"])
    starts = F.transform("fixed", lambda d: d["first_word"])
    return scanned.select("doc_id", "n_words", fixed.alias("fixed"), kept.alias("kept")).select(
        "doc_id",
        "n_words",
        F.size("fixed").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        license_scan.labels(F.col("fixed")).alias("base_labels"),
        license_scan.labels(F.col("kept")).alias("labels"),
        license_scan.evidence(F.col("kept")).alias("score"),
    )
