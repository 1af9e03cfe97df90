"""Hash trees against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tripflow.llm.manifest import folded_root, proof_digest, row_digest, with_proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root over ``leaves``, and each leaf's siblings from the bottom up."""
    nodes, siblings = [(leaf, [k]) for k, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [own for own, _ in run[:k] + run[k + 1 :]]
        nodes = [(sha("".join(own for own, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], siblings


def expected(rows):
    by_source = {}
    for doc_id, source, text in rows:
        by_source.setdefault(source, []).append(((doc_id is not None, doc_id or 0), digest(doc_id, source, text), doc_id))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: tree([leaf for _, leaf, _ in sorted(by_source[s])]) for s in names}
    root, above = tree([own[s][0] for s in names])
    found = []
    for s, upper in zip(names, above, strict=True):
        for (_, leaf, doc_id), lower in zip(sorted(by_source[s]), own[s][1], strict=True):
            found.append((doc_id, leaf, own[s][0], root, sha("".join(lower + upper))))
    return found


def leaves(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, source string, text string, path string").repartition(7)
    return table.select("doc_id", "source", row_digest(*(F.col(c) for c in ("doc_id", "source", "text"))).alias("leaf"), F.lit("kept").alias("rank"), "path")


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 4, 9, 10], [700, 81, 82, 243, 1, 27, 28], [1] * 90])
def test_proofs_equal_a_plain_tree(spark, sizes):
    """Made-up rows with null and odd sources, null texts, a row without an id and repeated rows."""
    rng = random.Random(len(sizes))
    names = [None, "", "é", "Z", "a", "-", "=", *(f"s{k}" for k in range(90))]
    rows = [(10 * k + i * 100_000, name, rng.choice([None, "", f"text {k}é"])) for i, (name, n) in enumerate(zip(names, sizes, strict=False)) for k in range(n)]
    if len(rows) > 100:
        rows += [rows[50]] * 300 + [(None, "a", "no id")]
    proven = with_proofs(leaves(spark, rows))
    found = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")), folded_root(F.sha2(F.lit("other"), 256), F.col("path")), "rank").collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected(rows), key=str)
    assert all(r[5] == r.root != r[6] and r.rank == "kept" for r in found)


def test_an_empty_table_has_no_leaves(spark):
    assert with_proofs(leaves(spark, [(1, "a", "b")]).limit(0)).count() == 0
