"""Which licenses a text names or quotes, found by several hundred ordered rules.

Every rule has a word that all its matches hold, so a text is searched only for the rules whose word it has;
most texts have none. What is found is a stretch of words. A stretch that lies within one of equal or stronger
evidence says nothing of its own and is set aside: "GNU General Public License, version 3" is not also an
unversioned one. Everything is built-in column functions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.license_rules import RULES, Rule
from tripflow.storage import stored

LEVELS = 4

#: Phrases that are always reported, under these labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _by_word(rules: Sequence[Rule], phrases: Mapping[str, str]) -> dict[str, list[dict]]:
    """The rules and phrases under their words, each with where its matches begin and what they are."""
    fixed = [(label, 2, max(phrase.split(), key=len), re.escape(phrase).replace(r"\ ", " "), True) for phrase, label in phrases.items()]
    by_word: dict[str, list[dict]] = {}
    for number, (label, level, word, pattern, *always) in enumerate([*fixed, *rules]):
        rule = {"rule": number, "label": label, "level": level, "always": bool(always), "cut": f"(?i)(?= (?:{pattern}) )", "whole": f"(?i)^ (?:{pattern})(?= |$)"}
        by_word.setdefault(word, []).append(rule)
    return by_word


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _stretches(rule: Column) -> Column:
    """The text cut before each match of a rule: how many words each part has, and how many of them match."""

    def measured(parts: Column) -> Column:
        def part(own: Column, k: Column) -> Column:
            whole = F.regexp_substr(F.concat(own, F.coalesce(F.get(parts, k + 1), F.lit(""))), rule["whole"])  # a match may run into the next one
            named = [rule[c].alias(c) for c in ("rule", "label", "level", "always")]
            return F.struct(*named, k.alias("part"), _spaces(own).alias("words"), _spaces(F.coalesce(whole, F.lit(""))).alias("matched"))

        return F.when((F.size(parts) > 1) | F.regexp_like(F.col("_text"), rule["whole"]), F.transform(parts, part))

    return F.transform(F.array(F.split(F.col("_text"), rule["cut"])), measured)[0]  # splits once for all parts


def with_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Replaces ``text`` by ``n_words`` and ``detections`` (label, level, always, first_word, n_words, kept), in order.

    Words are runs of digits, of letters without regard to the case of A to Z, and of all characters beyond ASCII.
    ``first_word`` counts from 0. ``kept`` is false where another detection covers a stretch with equal or stronger
    evidence; those of ``phrases`` (``always``) are found wherever their words stand and are always kept. A null or
    empty text has no words and no detections. Each of several repeated rows has its own.
    """
    by_word = _by_word(rules, phrases)
    own = [c for c in docs.columns if c not in ("text", "n_words", "detections")]
    clean = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _BETWEEN, " "))
    split = docs.select(*own, clean.alias("_text")).select(*own, F.concat(F.lit(" "), "_text", F.lit(" ")).alias("_text"), F.split(F.lower("_text"), " ").alias("_words"))
    gates = F.array_intersect("_words", F.split(F.lit(" ".join(by_word)), " "))
    table = F.from_json(F.lit(json.dumps(by_word)), "map<string,array<struct<rule:int,label:string,level:int,always:boolean,cut:string,whole:string>>>")
    wanted = F.flatten(F.transform("_gates", lambda word: table[word]))
    gated = split.select(*own, "_text", F.when(F.col("_text") == "  ", 0).otherwise(F.size("_words")).cast("long").alias("n_words"), gates.alias("_gates"))
    found = F.when(F.size("_gates") > 0, F.flatten(F.array_compact(F.transform(wanted, _stretches))))
    scanned = stored(gated.select(*own, "n_words", found.alias("_parts"), F.monotonically_increasing_id().alias("_row")))

    parts = scanned.select("_row", F.inline("_parts"))
    before = F.sum("words").over(Window.partitionBy("_row", "rule").orderBy("part")) - F.col("words")
    matches = parts.withColumn("first_word", before).where("matched > 0").withColumn("end", F.col("first_word") + F.col("matched"))
    earlier = Window.partitionBy("_row").orderBy("first_word", F.desc("end"), F.desc("level"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*(F.max(F.when((F.col("level") >= level) & ~F.col("always"), F.col("end"))).over(earlier) for level in range(1, LEVELS + 1)))
    covered = F.coalesce(F.element_at(reach, F.col("level")) >= F.col("end"), F.lit(False))
    kept = matches.withColumn("kept", F.col("always") | ~covered)
    detection = F.struct("first_word", F.col("matched").cast("long").alias("n_words"), "label", "level", "always", "kept")
    grouped = kept.groupBy("_row").agg(F.sort_array(F.collect_list(detection)).alias("detections"))
    none = F.array().cast(grouped.schema["detections"].dataType)
    return scanned.drop("_parts").join(grouped, "_row", "left").drop("_row").withColumn("detections", F.coalesce("detections", none))


def labels(detections: Column) -> Column:
    """The distinct labels of some detections, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def evidence(detections: Column) -> Column:
    """From 0 for no detection to 1 for the wording of a license."""
    return F.coalesce(F.array_max(F.transform(detections, lambda d: d["level"])) / F.lit(float(LEVELS)), F.lit(0.0))
