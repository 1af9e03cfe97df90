"""Chat turns with tool calls as linked, ordered and checked JSON lines.

Calls and results are joined by identifier. Each event gets a place in its conversation
where nothing stands before what it builds on: a call comes after the call whose result
it uses, and a result right after its call, even if the log has them out of order.
Arguments are checked against the tools' schemas. All of this is built-in functions, and
no conversation is gathered in one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.storage import stored

CALLS = "array<struct<id:string,name:string,arguments:string,after:string>>"
# How the types of JSON Schema show in Spark's names of variant types.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*", "null": "VOID"}


def argument_problems(schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with the variant ``args`` of the tool ``name``, in order: a list of texts.

    ``schemas`` maps each tool to a JSON Schema with ``properties`` (each with ``type`` and perhaps ``enum``),
    ``required`` and ``additionalProperties``.
    """
    result = None
    for tool, schema in schemas.items():
        known, checks = schema.get("properties", {}), []
        for field, rule in known.items():
            value = F.try_variant_get("args", f"$[{json.dumps(field)}]", "variant")
            kind = F.schema_of_variant(value)
            if field in schema.get("required", ()):
                checks.append(F.when(value.isNull(), f"missing {field}"))
            if "type" in rule:
                checks.append(F.when(value.isNotNull() & ~kind.rlike(f"^({_TYPES[rule['type']]})$"), f"{field} is not {rule['type']}"))
            if "enum" in rule:
                allowed = [json.dumps(x, ensure_ascii=False) for x in rule["enum"]]
                checks.append(F.when(value.isNotNull() & ~F.to_json(value).isin(allowed), f"{field} has no allowed value"))
        if schema.get("additionalProperties") is False:
            names = F.map_keys(F.try_variant_get("args", "$", "map<string,variant>"))
            extra = F.array_sort(F.array_except(names, F.array(*map(F.lit, known)).cast("array<string>")))
            checks.append(F.when(F.size(extra) > 0, F.concat(F.lit("unknown "), F.array_join(extra, ", "))))
        found = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
        result = (F if result is None else result).when(F.col("name") == tool, found)
    unknown = F.array(F.lit("unknown tool"))
    checked = unknown if result is None else result.otherwise(unknown)
    return F.when(F.coalesce(F.schema_of_variant("args").startswith("OBJECT"), F.lit(False)), checked).otherwise(F.array(F.lit("arguments are no JSON object")))


def call_places(calls: DataFrame) -> DataFrame:
    """Adds (place, step) to calls (conv_id, id, turn, after) with unique ids: sorted by these, each call follows the one
    it comes ``after``. ``circular`` marks calls that wait for themselves; they keep their turn.

    Each round doubles how far back a call sees, so a chain of n calls takes log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("id").alias("after"))
    linked = calls.join(known.withColumn("_known", F.lit(True)), ["conv_id", "after"], "left")
    up = F.when(F.col("_known"), F.col("after"))
    state = stored(linked.select("conv_id", "id", "turn", up.alias("up"), F.col("turn").alias("place"), F.when(up.isNotNull(), 1).otherwise(0).cast("long").alias("step")))
    rounds = math.ceil(math.log2(state.count() + 1)) + 1
    for _ in range(rounds):
        if state.where("up IS NOT NULL").isEmpty():
            break
        above = state.select("conv_id", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("place").alias("_place"), F.col("step").alias("_step"))
        joined = state.join(above, ["conv_id", "up"], "left")
        further = F.when(F.col("up").isNotNull(), F.least(F.col("step") + F.col("_step"), F.lit(1 << 40)))
        state = stored(joined.select("conv_id", "id", "turn", F.col("_up").alias("up"), F.greatest("place", "_place").alias("place"), F.coalesce(further, "step").alias("step")))
    circular = F.col("up").isNotNull()
    return state.select("conv_id", "id", F.when(circular, F.col("turn")).otherwise(F.col("place")).alias("place"), F.when(circular, F.lit(0)).otherwise(F.col("step")).alias("step"), circular.alias("circular"))


def linked_events(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each message, call and result: (conv_id, place, step, part, turn, event, call_id, problems, json).

    ``messages`` has conv_id, turn, role, text, ``calls`` (a JSON array of objects with id, name, arguments and, where a
    call uses the result of another, its id as after) and ``call_id`` (of the call that the message answers). Sorted by
    place, step, turn, call_id and part, a conversation is in a valid order.

    ``json`` is canonical: keys in order, no blanks, null fields left out; arguments that are no JSON stay a string.
    ``problems`` names wrong arguments, calls without a result, answers without a call, circular calls and repeated ids
    (the earliest call keeps the id, the others are only reported). Calls without an id are reported too. Turns that are
    null come first.
    """
    rows = messages.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text", "calls", "call_id")
    call = F.posexplode(F.from_json("calls", CALLS)).alias("number", "call")
    each = rows.select("conv_id", "turn", call).select("conv_id", "turn", "number", "call.*")
    each = stored(each.withColumn("_row", F.xxhash64("turn", "number", "name", "arguments")))
    first = each.where("id IS NOT NULL").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "number", "_row", "after")).alias("_first"))
    first = stored(first.select("conv_id", "id", "_first.*"))
    places = stored(call_places(first))

    answers = rows.where("call_id IS NOT NULL")
    answered = answers.select("conv_id", F.col("call_id").alias("id")).distinct().withColumn("answered", F.lit(True))
    owners = first.select("conv_id", "id", F.col("turn").alias("_turn"), F.col("number").alias("_number"), F.col("_row").alias("_owner")).join(places, ["conv_id", "id"]).join(answered, ["conv_id", "id"], "left")
    joined = each.join(owners, ["conv_id", "id"], "left").withColumn("args", F.try_parse_json("arguments"))
    own = F.coalesce((F.col("turn") == F.col("_turn")) & (F.col("number") == F.col("_number")) & (F.col("_row") == F.col("_owner")), F.lit(False))
    notes = F.array(
        F.when(F.col("id").isNull(), "no id").when(~own, "repeated id"),
        F.when(own & F.col("circular"), "circular"),
        F.when(own & F.col("answered").isNull(), "no result"),
    )
    problems = F.concat(F.filter(notes, lambda x: x.isNotNull()), argument_problems(schemas))
    text = F.concat_ws(
        "",
        F.lit('{"arguments":'), F.coalesce(F.to_json("args"), _quoted("arguments"), F.lit("null")),
        F.concat(F.lit(',"id":'), _quoted("id")), F.concat(F.lit(',"name":'), _quoted("name")), F.lit("}"),
    )
    calls = joined.select(
        "conv_id", F.when(own, F.col("place")).otherwise(F.col("turn")).alias("place"), F.when(own, F.col("step")).otherwise(F.lit(0)).alias("step"),
        F.lit(1).alias("part"), "turn", F.lit("call").alias("event"), F.col("id").alias("call_id"), problems.alias("problems"), text.alias("json"),
    )
    known = places.select("conv_id", F.col("id").alias("call_id"), F.col("place").alias("_place"), F.col("step").alias("_step"))
    said = rows.join(known, ["conv_id", "call_id"], "left")
    orphan = F.col("call_id").isNotNull() & F.col("_place").isNull()
    content = F.to_json(F.struct(F.col("call_id"), F.col("text").alias("content"), F.col("role")))
    said = said.select(
        "conv_id", F.coalesce("_place", "turn").alias("place"), F.coalesce(F.col("_step"), F.lit(-1)).cast("long").alias("step"),
        F.when(F.col("_place").isNotNull(), 2).otherwise(0).alias("part"), "turn", F.when(F.col("call_id").isNotNull(), "result").otherwise("message").alias("event"),
        "call_id", F.when(orphan, F.array(F.lit("no call"))).otherwise(F.array().cast("array<string>")).alias("problems"), content.alias("json"),
    )
    return said.unionByName(calls)


def _quoted(column: str) -> Column:
    """A text as a JSON string."""
    return F.to_json(F.struct(F.array(F.col(column)).alias("a"))).substr(F.lit(7), F.length(F.to_json(F.struct(F.array(F.col(column)).alias("a")))) - 8)
