"""Rules that tell unusable documents, applied cheapest rejection first.

Counts of words, signs, repeated lines and repeated passages are taken from the
whole text. The other rules read the text too, so their order matters: each is
timed and counted on a sample, and those that reject the most documents for their
cost come first. A document that one rule rejects skips the rest. The order never
changes a verdict, only the work. Everything is built-in column functions.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# How many lines hold a word.
_LINES = r"regexp_count(text, '[^\\x20\\x09-\\x0D][^\\n]*')"

#: What is wrong with a text, as conditions on ``text`` and the counts.
RULES: dict[str, str] = {
    "many symbols": "100 * n_symbols > 25 * n_words",
    "repeated lines": f"n_dup_lines > 2 AND 100 * n_dup_lines > 30 * {_LINES}",
    "odd word lengths": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few words with letters": r"100 * regexp_count(text, '\\p{L}[^\\x20\\x09-\\x0D]*') < 70 * n_words",
    "shouting": "100 * regexp_count(text, '!!') > 30 * n_words",
    "cut-off lines": rf"100 * regexp_count(text, '(\\.\\.\\.|\\u2026)[\\x20\\t\\r]*(\\n|$)') > 30 * {_LINES}",
}


def with_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts of each text; all are 0 for a null or empty one. Columns of their names are replaced.

    ``n_repeat_words`` counts the words inside runs of eight words that stand twice or more
    in the text; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    docs = docs.drop(*COUNTS)
    text, kept = F.coalesce("text", F.lit("")), docs.columns
    split = docs.select(
        *kept,
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK)).alias("_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        *kept,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_runs"),
    )
    for length in (1, 2, 4):  # hashes of runs twice as long, from each run and the one right after it
        after = F.slice("_runs", length + 1, F.greatest(F.size("_runs"), F.lit(1)))
        counted = counted.withColumn("_runs", F.zip_with("_runs", after, lambda a, b: F.xxhash64(a, b)))
    counted = counted.withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_runs") - (WINDOW - 1), F.lit(0))))
    numbered = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    sorted_runs = counted.withColumn("_runs", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), numbered).otherwise(none))
    earlier, later = F.slice("_runs", 1, F.size("_runs") - 1), F.slice("_runs", 2, F.size("_runs") - 1)
    equal = F.zip_with(earlier, later, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    places = F.when(F.size("_runs") > 1, F.sort_array(F.array_distinct(F.flatten(equal)))).otherwise(F.array().cast("array<int>"))
    placed = sorted_runs.withColumn("_runs", places)
    covered = F.zip_with("_runs", F.slice("_runs", 2, F.greatest(F.size("_runs"), F.lit(1))), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    return placed.withColumn("n_repeat_words", total).select(*kept, *COUNTS)


def base_failed() -> Column:
    """Too short, or over 30% of the words in repeated passages."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def order_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 1000) -> list[str]:
    """The names of ``rules`` by rejections for each second of work on the first ``sample_rows`` documents by a hash.

    The time that a job takes without any rule doesn't count.
    """
    picked = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = stored(with_counts(docs.join(F.broadcast(picked), "doc_id", "left_semi").dropDuplicates(["doc_id"])))

    def rejections(rule: str) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.where(rule).count(), time.perf_counter() - began

    idle = min(rejections("length(text) < 0")[1] for _ in range(2))
    found = {name: rejections(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][0] / max(found[name][1] - idle, 1e-3))


def with_verdict(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Adds the counts of each text, ``base_failed``, and ``kept``, which is false as soon as a rule rejects."""
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for name in order_rules(docs, rules):
        verdict = verdict.when(F.expr(rules[name]), F.lit(False))
    return with_counts(docs).withColumn("base_failed", base_failed()).withColumn("kept", verdict.otherwise(F.lit(True)))
