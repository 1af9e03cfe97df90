"""License detection against a plain Python search, and on made-up notices."""

import re

import pytest
from pyspark.sql import functions as F

from tripflow.llm.license_rules import RULES
from tripflow.llm.license_scan import PHRASES, evidence, labels, with_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def notices():
    """Made-up notices with the labels that the rules add to those of the fixed phrases."""
    return {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "GNU Lesser General Public License v2.1 or later": "lgpl-2.1",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "CC BY, cc-by; (CC)BY": "",
        "Released under the MIT License. MIT License": "mit",
        "It is redistributed with GPLv2 and, mit dem Wort 'mit', nothing else": "gpl-2.0",
        "(c) ACME. ALL RIGHTS RESERVED, all rights\nreserved all rights": "",
        "é all rights reservedé All Rights RESERVED": "",
        "no such words": "",
        "": "",
        " .,;": "",
        "Kelvin gpl": "gpl",
    }


def test_labels_and_places(spark, notices):
    texts = [*notices, None, "word " * 3000 + "all rights reserved " * 3000, next(iter(notices))]
    table = spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)], "doc_id long, text string, kept string, n_words string").repartition(4)
    rows = {r.doc_id: r for r in with_licenses(table).withColumn("labels", labels(F.filter("detections", lambda d: d["kept"]))).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        fixed = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert rows[k].n_words == len(words)
        assert [(d.first_word, d.label) for d in rows[k].detections if d.always] == sorted(fixed)
        found = {label for _, label in fixed} | set(filter(None, notices.get(text, "").split(",")))
        assert rows[k].labels == ",".join(sorted(found)), text


def test_phrases_may_overlap_themselves(spark):
    table = spark.createDataFrame([(1, "a b a b a b c")], "doc_id long, text string")
    found = with_licenses(table, [], {"a b a": "aba", "b": "b"}).first().detections
    assert [(d.first_word, d.n_words, d.label) for d in found] == [(0, 3, "aba"), (1, 1, "b"), (2, 3, "aba"), (3, 1, "b"), (5, 1, "b")]


def test_stronger_evidence_covers_weaker(spark):
    rules = [("long", 1, "x", "x y z"), ("short", 3, "y", "y"), ("part", 1, "z", "z"), ("same", 1, "x", "x y z")]
    found = with_licenses(spark.createDataFrame([(1, "x y z z")], "doc_id long, text string"), rules, {})
    assert [(d.first_word, d.label, d.kept) for d in found.first().detections] == [(0, "long", True), (0, "same", False), (1, "short", True), (2, "part", False), (3, "part", True)]
    assert found.select(evidence(F.col("detections"))).first()[0] == 0.75


def test_every_rule_names_a_word_of_its_matches():
    for label, level, word, pattern in RULES:
        assert word in re.split(r"[^a-z0-9]+", pattern) and 1 <= level <= 4 and label


def test_an_empty_table(spark):
    assert with_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
