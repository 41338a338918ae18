"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls and results are joined by conversation and identifier. A call may name the call whose
result it builds on (``after``); ``step`` is its place in the topological order, so that a
conversation sorted by ``step`` and ``turn`` shows no call before what it depends on. Steps come
from pointer doubling: a chain of n calls takes about log2(n) rounds, and a conversation's
calls are never gathered in one task. Arguments are checked against the tool's schema.

Only DataFrame functions are used. A call without an identifier or a result has a null
``result``. Of calls or results with the same identifier the first turn counts. ``after`` naming
no known call is ignored; calls on a cycle, and those that build on them, have a null ``step``. Arguments that aren't one
JSON object, null ones included, or that name a parameter twice are invalid and written as null. Texts may have any
length, other columns are ignored whatever their names, and empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.session import checkpointed

KEYS = ["conv_id", "call_id"]


def steps(calls: DataFrame) -> DataFrame:
    """``step`` of every call: how many calls it depends on, one after the other; null on a cycle."""
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = checkpointed(
        calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left")
        .select(*KEYS, F.when(F.col("known"), F.col("after")).alias("up"),
                F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step")))
    total, reach = state.count(), 1
    while reach <= total and not state.where("up IS NOT NULL").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        state = checkpointed(state.join(above, ["conv_id", "up"], "left")
                             .select(*KEYS, F.col("next").alias("up"),
                                     (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
        reach *= 2
    return state.select(*KEYS, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def json_type(value: Column) -> Column:
    """The JSON schema type of a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.rlike("^(BIGINT|DECIMAL[(][0-9]+,0[)])$"), "integer")     # 1.0 is a whole number.when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array").otherwise("null"))


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object. Spark's reader ignores what follows a value, so it must fill an array and a member."""
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})) == 1
    corrupt = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, corrupt string",
                          {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"})["corrupt"]
    return F.coalesce(alone & corrupt.isNull() & text.rlike(r"^\s*\{"), F.lit(False))


def _first(rows: DataFrame, *values: str) -> DataFrame:
    return (rows.groupBy(*KEYS).agg(F.min(F.struct("turn", *values)).alias("v")).select(*KEYS, "v.*"))


def link(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its step, its errors and the exchange as canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (text), after. ``results``: conv_id, turn,
    call_id, content. ``schemas``: name, parameter, type (of JSON schema), required.
    In canonical JSON keys are sorted at every depth and there is no white space.
    """
    columns = ["name", "arguments", "after"]
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    unnamed = calls.where("conv_id IS NULL OR call_id IS NULL").select(*KEYS, "turn", *columns)
    first = checkpointed(_first(named, *columns))
    answers = _first(results.where("call_id IS NOT NULL"), "content").drop("turn").withColumnRenamed("content", "result")
    placed = steps(first)
    above = placed.select("conv_id", F.col("call_id").alias("after"), F.col("step").alias("below"), F.lit(True).alias("known"))
    after = F.when(F.col("known"), F.col("below") + 1).otherwise(0)
    rows = (first.join(placed, KEYS, "left").join(answers, KEYS, "left")
            .unionByName(unnamed.join(above, ["conv_id", "after"], "left").withColumns(
                {"step": after.cast("long"), "result": F.lit(None).cast("string")}).drop("below", "known")))
    rules = schemas.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("rules"))
    value = F.try_parse_json("arguments")                # null where a key is repeated
    whole = is_json_object(F.col("arguments"))
    is_object = whole & value.isNotNull()
    types = F.transform_values(F.from_json("arguments", "map<string,variant>"), lambda _, v: json_type(v))
    rows = (rows.join(rules, "name", "left").withColumn("value", F.when(is_object, value))
            .withColumns({"types": F.when(is_object, types), "whole": whole}))
    wrong = F.filter("rules", lambda r: F.when(
        F.array_contains(F.map_keys("types"), r["parameter"]),
        (F.col("types")[r["parameter"]] != r["type"]) & ~((r["type"] == "number") & (F.col("types")[r["parameter"]] == "integer")))
        .otherwise(r["required"]))
    unknown = F.array_except(F.map_keys("types"), F.transform("rules", lambda r: r["parameter"]))
    errors = (F.when(~F.col("whole"), F.array(F.lit("arguments: not an object")))
              .when(F.col("value").isNull(), F.array(F.lit("arguments: repeated key")))
              .when(F.col("rules").isNull(), F.array(F.lit("name: unknown tool")))
              .otherwise(F.array_sort(F.concat(
                  F.transform(wrong, lambda r: F.concat(r["parameter"], F.lit(": missing or not "), r["type"])),
                  F.transform(unknown, lambda k: F.concat(k, F.lit(": unknown")))))))
    exchange = F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name", "result")
    return rows.select(*KEYS, "turn", "step", errors.alias("errors"), (F.size(errors) == 0).alias("valid"),
                       F.to_json(exchange, {"ignoreNullFields": "false"}).alias("exchange"))
