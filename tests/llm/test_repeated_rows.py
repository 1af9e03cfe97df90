"""Documents delivered a thousand times: every copy gets its result, and none is compared with the others."""

import pytest
from pyspark.sql import functions as F

from tripflow.llm import near_duplicates, quality_model, quality_rules, repeated_text

COPIES = 1000


@pytest.fixture(scope="module")
def docs(spark):
    """Two made-up documents that differ in one word, each many times under its id, and a third one."""
    words = [f"word{k}" for k in range(200)]
    texts = [(1, " ".join(words)), (2, " ".join([*words[:199], "other"])), (3, " ".join(f"more{k}" for k in range(90)))]
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES)))).drop("copy").repartition(8)


def test_groups(docs):
    found = near_duplicates.near_duplicate_groups(docs).groupBy("doc_id", "n_shingles", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(1, 196, 1, COPIES), (2, 196, 1, COPIES), (3, 86, 3, COPIES)]


def test_passages(docs):
    found = repeated_text.without_repeats(docs).groupBy("doc_id", "n_spans", F.col("n_removed") > 1000).count().collect()
    assert sorted(map(tuple, found)) == [(1, 0, False, COPIES), (2, 1, True, COPIES), (3, 0, False, COPIES)]


def test_training_takes_each_document_once(spark, docs, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_model, "train", lambda rows, labels: seen.append((len(rows), sorted(labels))))
    quality_model.quality_forest(docs, spark.createDataFrame([(1, 1), (2, 0), (2, 0), (9, 1)], "doc_id long, quality int"))
    assert seen == [(2, [0.0, 1.0])]


def test_rules_are_ordered_on_single_rows(docs):
    assert sorted(quality_rules.order_rules(docs)) == sorted(quality_rules.RULES)
