"""Link the tool calls of conversations with their results and serialise them as canonical JSON.

Calls and results meet in a hash join on conversation and call id.  A call may
name others whose results it uses; its ``step`` is one more than the highest of
theirs, so reading a conversation by (step, turn, call_id) sees every result
before its use.  Chains of calls that each wait for one other are halved in every
round, so a chain of n calls takes about log2(n) rounds; where calls wait for
several others, each level may take a round, which reads only calls still open.

Tools are described by JSON Schema, of which ``type``, ``enum``, ``properties``,
``required``, ``additionalProperties`` (true or false; here false if left out, as a
name the tool doesn't know is a mistake) and ``items`` are understood.  JSON is
written without spaces, with sorted keys, and with every number in its shortest form,
so that 1e2, 100.0 and 100 are all written 100.

Defined results, in ``status``: 'ok'; 'no result'; 'no call' for a result whose
call is missing; 'circular' for calls that wait for each other or for a missing
call; 'bad arguments' if they aren't a JSON object that fits the schema, or if the
tool is unknown.  The first that applies is given, in the order 'no call',
'circular', 'bad arguments', 'no result', 'ok'.  Of calls or results that repeat an
id, the earliest turn counts.  Rows without a conversation or call id link to
nothing and are left out.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import discard, materialize, run_dir

#: How Spark names the types of JSON values.
TYPES = {
    "integer": "^(BIGINT|DOUBLE|DECIMAL.*)$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "string": "^STRING$", "boolean": "^BOOLEAN$",
    "array": "^ARRAY<", "object": "^OBJECT<", "null": "^VOID$",
}
UNDERSTOOD = {"type", "enum", "properties", "required", "additionalProperties", "items"}
#: These describe a value and refuse none.
REMARKS = {"title", "description", "default", "examples"}
KEY = ["conv_id", "call_id"]
#: Strings, numbers and what stands between them in a JSON text.
PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
NUMBER = r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
#: Waits in a circle double their length each round; past this they stop growing.
LONGEST = 1 << 40


def canonical_numbers(text: Column) -> Column:
    """A JSON text with each number in the form that JavaScript gives it, all its digits kept."""

    def parts(piece):
        whole, fraction, power = (F.regexp_extract(piece, NUMBER, k) for k in (1, 2, 3))
        digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
        point = F.length(digits) - F.length(fraction) + F.coalesce(power.try_cast("int"), F.lit(0))
        return F.struct(piece.alias("piece"), piece.rlike(NUMBER).alias("number"), F.rtrim(digits, F.lit("0")).alias("digits"),
                        point.alias("point"), F.when(piece.startswith("-"), "-").otherwise("").alias("sign"))

    def written(part):
        digits, point = part["digits"], part["point"]
        size, one = F.length(digits), F.lit(1)
        power = F.concat(F.when(point > 0, "e+").otherwise("e"), (point - 1).cast("string"))
        return (
            F.when(~part["number"], part["piece"]).when(size == 0, "0")
            .otherwise(F.concat(
                part["sign"],
                F.when(point.between(size, 21), F.rpad(digits, point, "0"))
                .when(point.between(1, 21), F.concat(F.substring(digits, one, point), F.lit("."), F.substring(digits, point + 1, size)))
                .when(point.between(-5, 0), F.concat(F.lit("0."), F.lpad(digits, size - point, "0")))
                .when(size == 1, F.concat(digits, power))
                .otherwise(F.concat(F.substring(digits, one, one), F.lit("."), F.substring(digits, one + 1, size), power)),
            ))
        )

    pieces = F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))
    return F.array_join(F.transform(F.transform(pieces, parts), written), "")


def fits(value: Column, schema: Mapping) -> Column:
    """Whether a JSON value, as a variant, suits a schema."""
    if unknown := set(schema) - UNDERSTOOD - REMARKS:
        raise ValueError(f"schema keywords that aren't understood: {sorted(unknown)}")
    checks = [F.lit(True)]
    if "type" in schema:
        names = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        kind = F.schema_of_variant(value)
        # 1.0 is a whole number too.
        whole = F.coalesce(F.try_variant_get(value, "$", "double") % 1 == 0, F.lit(False))
        checks.append(reduce(or_, (kind.rlike(TYPES[n]) & (whole if n == "integer" else F.lit(True)) for n in names)))
    if "enum" in schema:
        allowed = [F.to_json(F.parse_json(F.lit(json.dumps(v)))) for v in schema["enum"]]
        checks.append(canonical_numbers(F.to_json(value)).isin(*map(canonical_numbers, allowed)))
    if "items" in schema:
        checks.append(F.forall(F.try_variant_get(value, "$", "array<variant>"), lambda item: fits(item, schema["items"])))
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        members, known = F.try_variant_get(value, "$", "map<string,variant>"), schema.get("properties", {})
        if not schema.get("additionalProperties", False):
            names = F.array(*map(F.lit, known)).cast("array<string>")
            checks.append(F.size(F.array_except(F.map_keys(members), names)) <= 0)
        checks += [F.map_contains_key(members, name) for name in schema.get("required", [])]
        for name, inner in known.items():
            checks.append(~F.map_contains_key(members, name) | fits(F.try_element_at(members, F.lit(name)), inner))
    # What concerns arrays or objects alone is null for other values, and doesn't refuse them.
    return reduce(and_, (F.coalesce(c, F.lit(True)) for c in checks))


def fits_schema(tool: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """Whether a JSON text of arguments suits its tool; ``schemas`` maps tools to the schemas of their arguments."""
    value = F.try_parse_json(arguments)
    out = F.when(tool.isNull() | ~F.coalesce(F.schema_of_variant(value).rlike(TYPES["object"]), F.lit(False)), False)
    for name, schema in schemas.items():
        out = out.when(tool == name, fits(value, {"additionalProperties": False, **schema}))
    return out.otherwise(False)


def _earliest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per call id: the one of the earliest turn, ties broken by content."""
    first = F.min(F.struct(F.col("turn").isNull().alias("none"), "turn", *columns)).alias("first")
    return rows.dropna(subset=KEY).groupBy(*KEY).agg(first).select(*KEY, "first.turn", *[f"first.{c}" for c in columns])


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) for every call of (conv_id, call_id, after) that isn't part of a circle.

    ``waits`` holds what bounds each open call's step from below: ``least`` alone, or
    ``least`` more than the step of the call it ``needs``.  Each round settles the calls
    that need nothing any more, and replaces a needed call that itself needs only one
    other by that one.  A missing call is replaced by a call's wait for itself.
    """
    spark = calls.sparkSession
    folder = run_dir(spark, "call-steps")
    there = calls.select("conv_id", F.col("call_id").alias("needs"), F.lit(True).alias("there"))
    needed = calls.select(*KEY, F.explode(F.array_distinct("after")).alias("needs")).join(there, ["conv_id", "needs"], "left")
    waits = materialize(
        calls.select(*KEY, F.lit(None).cast("string").alias("needs"), F.lit(0).cast("long").alias("least"))
        .unionByName(needed.select(*KEY, F.when(F.col("there"), F.col("needs")).otherwise(F.col("call_id")).alias("needs"),
                                   F.lit(1).cast("long").alias("least"))), "call-waits")

    def bound(needs, least):
        return F.struct(needs.alias("needs"), F.least(least, F.lit(LONGEST)).alias("least"))

    free = F.col("needs").isNull()
    while True:
        state = materialize(
            waits.groupBy(*KEY).agg(F.max(F.when(free, F.col("least"))).alias("floor"), F.min("needs").alias("next"),
                                    F.max("needs").alias("last"), F.max(F.when(~free, F.col("least"))).alias("gap")), "call-state")
        settled = state.where("next IS NULL").select(*KEY, F.col("floor").alias("step"))
        settled.write.mode("append").parquet(folder)
        if settled.isEmpty():
            discard(waits, state)
            return spark.read.schema(settled.schema).parquet(folder)
        # What a needed call stands for: a number, or a number and one other call.
        after_next = settled.select("conv_id", F.col("call_id").alias("next"), "step")
        stands_for = state.where("next IS NULL OR next = last").join(after_next, ["conv_id", "next"], "left").select(
            "conv_id", F.col("call_id").alias("needs"), F.greatest("floor", F.col("gap") + F.col("step")).alias("floor"),
            F.when(F.col("step").isNull(), F.col("next")).alias("next"), "gap")
        least, nothing = F.col("least"), F.lit(None).cast("string")
        number = bound(nothing, least + F.col("floor"))
        bounds = (
            F.when(F.col("floor").isNull(), F.array(bound(F.col("needs"), least)))
            .when(F.col("next").isNull(), F.array(number))
            .otherwise(F.array(number, bound(F.col("next"), least + F.col("gap"))))
        )
        still = waits.join(settled, KEY, "left_anti").join(stands_for, ["conv_id", "needs"], "left")
        shorter = materialize(
            still.select(*KEY, F.inline(bounds)).groupBy(*KEY, "needs").agg(F.max("least").alias("least")), "call-waits")
        discard(waits, state)
        waits = shorter


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, and per result without one.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), after (ids of
    calls it needs).  ``results``: conv_id, turn, call_id, content.
    """
    calls = materialize(_earliest(calls, ["tool", "arguments", "after"]), "calls")
    results = _earliest(results, ["content"]).withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    linked = calls.withColumn("called", F.lit(True)).join(call_steps(calls), KEY, "left").join(results, KEY, "full")
    valid = fits_schema(F.col("tool"), F.col("arguments"), schemas)
    status = (
        F.when(F.col("called").isNull(), "no call").when(F.col("step").isNull(), "circular")
        .when(~valid, "bad arguments").when(F.col("answered").isNull(), "no result").otherwise("ok")
    )
    message = F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"),
        F.col("tool").alias("name"), F.col("content").alias("result"),
    )
    return linked.select("conv_id", "call_id", "turn", "result_turn", "step", status.alias("status"), canonical_numbers(F.to_json(message)).alias("message"))
