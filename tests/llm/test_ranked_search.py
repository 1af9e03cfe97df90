"""Ranked search against scoring every document for every item."""

import math
import random
import re

import pytest

from tripflow.llm.ranked_search import ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_by_scoring_all(docs, items, k):
    split = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(own) for _, own in split), sum(len(own) for _, own in split)
    holds = {}
    for _, own in split:
        for t in set(own):
            holds[t] = holds.get(t, 0) + 1
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, own in asked.items():
        scores = []
        for doc_id, has in split:
            score = 0
            for t in own & set(has):
                weight, times = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holds[t] + 1))), has.count(t)
                score += weight * (1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * len(has) * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        found += [(item, rank, None if doc_id == math.inf else doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with common and rare words, repeated rows, and null, empty, odd and long ones."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" if k % 5 else f"É{k}日" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    rows = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 90)))) for k in range(400)]
    rows += [rows[7]] * 12 + [(None, rows[9][1])] * 2 + [(900, None), (901, ""), (902, " .,"), (903, "w1 W1 w299 " * 5000), (904, "K k K")]
    return rows


def test_ranks_equal_scoring_all(spark, docs):
    rng = random.Random(4)
    items = [(k, " ".join(rng.choices(" ".join(text or "" for _, text in docs[:400]).split(), k=rng.randint(1, 40)))) for k in range(30)]
    items += [(50, docs[7][1]), (51, "W1"), (52, "nowhere"), (53, None), (54, ""), (55, "w1"), (55, "w250 w1"), (None, "w3 w4"), (56, "k")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(best_by_scoring_all(docs, items, 10), key=str)
    assert sorted(map(tuple, ranked_documents(table, asked).collect()), key=str) == expected
    assert sorted(map(tuple, ranked_documents(table, asked, max_terms=100).collect()), key=str) == expected


def test_many_blocks_keep_ties_in_order(spark, docs):
    """Blocks of a few documents, so that later ones start from earlier scores."""
    items = [(k, text) for k, text in docs[:40]]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
        found = ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(map(tuple, found), key=str) == sorted(best_by_scoring_all(docs, items, 3), key=str)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = rows.withColumnRenamed("doc_id", "item_id")
    assert ranked_documents(rows.limit(0), items).count() == 0
    assert ranked_documents(rows, items.limit(0)).count() == 0
    assert ranked_documents(rows, items).count() == 1
