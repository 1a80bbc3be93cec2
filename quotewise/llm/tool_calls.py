"""Link the tool calls of chats to their results and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import stored

_CALLS = "array<struct<id: string, name: string, arguments: string>>"


def extract_calls(messages: DataFrame) -> DataFrame:
    """One row per tool call: (conv_id, call_id, turn, place, name, arguments).

    Calls are listed in the JSON text of ``tool_calls``. Of calls that share an id within a conversation the
    first counts. Calls without an id get none from any result and are kept.
    """
    calls = messages.select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", _CALLS)).alias("place", "call"))
    flat = calls.select("conv_id", F.col("call.id").alias("call_id"), "turn", "place", "call.name", "call.arguments")
    value = F.struct("turn", "place", "name", "arguments")
    first = (
        flat.where("call_id is not null")
        .groupBy("conv_id", "call_id")
        .agg(F.min(value).alias("v"))
        .select("conv_id", "call_id", "v.*")
    )
    return first.unionByName(flat.where("call_id is null"))


def call_order(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step, depth) of all calls with an id, so that each follows the calls it refers to.

    A call refers to another's result by an argument with the text ``$`` and that call's id. ``step`` is the
    latest turn among the call and all it builds on, ``depth`` the length of the chain behind it; ordered by
    both, calls come after what they need. Calls that need each other in a circle have no step.
    """
    named = calls.where("call_id is not null")
    references = (
        named.select(
            "conv_id", "call_id", F.explode(F.map_values(F.from_json("arguments", "map<string,string>"))).alias("value")
        )
        .where(F.col("value").startswith("$"))
        .select("conv_id", "call_id", F.expr("substring(value, 2)").alias("needs"))
        .distinct()
    )
    known = named.select("conv_id", F.col("call_id").alias("needs"))
    references = stored(references.join(known, ["conv_id", "needs"]), "call-references")
    counts = references.groupBy("conv_id", "call_id").agg(F.count("*").alias("n_needs"))
    rows = stored(
        named.select("conv_id", "call_id", "turn")
        .join(counts, ["conv_id", "call_id"], "left")
        .withColumn("n_needs", F.coalesce("n_needs", F.lit(0))),
        "calls",
    )
    placed = rows.where("n_needs = 0").select(
        "conv_id", "call_id", F.col("turn").alias("step"), F.lit(0).alias("depth")
    )
    waiting = rows.where("n_needs > 0")
    while not waiting.isEmpty():
        before = placed.withColumnRenamed("call_id", "needs")
        ready = stored(
            references.join(before, ["conv_id", "needs"])
            .groupBy("conv_id", "call_id")
            .agg(F.count("*").alias("met"), F.max("step").alias("step"), (F.max("depth") + 1).alias("depth"))
            .join(waiting, ["conv_id", "call_id"])
            .where("met = n_needs")
            .select("conv_id", "call_id", F.greatest("turn", "step").alias("step"), "depth"),
            "ordered-calls",
        )
        if ready.isEmpty():
            break
        placed = placed.union(ready)
        waiting = waiting.join(ready, ["conv_id", "call_id"], "left_anti")
    return placed


def _faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as texts; an empty array if nothing is."""
    # Types of JSON schemas, and what Spark calls the values they allow.
    kinds = F.expr(
        "map('string', array('STRING'), 'integer', array('BIGINT'), 'number', array('BIGINT', 'DECIMAL', 'DOUBLE'),"
        " 'boolean', array('BOOLEAN'), 'object', array('OBJECT'), 'array', array('ARRAY'))"
    )

    def given(p: Column) -> Column:
        return F.array_contains(F.map_keys(arguments), p["parameter"])

    def fits(p: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(F.element_at(arguments, p["parameter"])), "^[A-Z]+", 0)
        return F.coalesce(F.array_contains(F.element_at(kinds, p["type"]), kind), F.lit(True))

    missing = F.filter(parameters, lambda p: p["required"] & ~given(p))
    wrong = F.filter(parameters, lambda p: given(p) & ~fits(p))
    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["parameter"]))
    return F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing argument "), p["parameter"])),
        F.transform(wrong, lambda p: F.concat(F.lit("wrong type of argument "), p["parameter"])),
        F.transform(unknown, lambda name: F.concat(F.lit("unknown argument "), name)),
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Join the tool calls of chats with their results, check them and write each as canonical JSON.

    ``messages`` has conv_id, turn, text, tool_calls (JSON list of calls with id, name and arguments) and
    tool_call_id (in results: the call they answer). ``tools`` has tool, parameter, type (as in JSON
    schemas; other types allow anything) and required; a tool without parameters has one row with a null.

    Returns one row per call, and one per result without a call: (conv_id, call_id, turn, step, depth, name,
    result_turn, faults, json). Ordered by step, depth, turn and call_id within a conversation, calls come
    after all they refer to. ``faults`` lists unknown tools, arguments that break the schema, missing results,
    and so on; an empty list means the call can be used. ``json`` has sorted keys and no spaces.

    Of calls or results that share an id in a conversation the first counts. Null and malformed lists have no
    calls. A null conv_id joins with nothing. No other columns are read.
    """
    calls = stored(extract_calls(messages.where("tool_calls is not null")), "tool-calls")
    results = (
        messages.where("tool_call_id is not null")
        .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
        .agg(F.min(F.struct(F.col("turn").alias("result_turn"), F.col("text").alias("result"))).alias("r"))
        .select("conv_id", "call_id", "r.*")
    )
    schemas = tools.groupBy(F.col("tool").alias("name")).agg(
        F.sort_array(
            F.collect_set(
                F.when(
                    F.col("parameter").isNotNull(),
                    F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")),
                )
            )
        ).alias("parameters")
    )
    linked = (
        calls.withColumn("called", F.lit(True))
        .join(results, ["conv_id", "call_id"], "full")
        .join(call_order(calls), ["conv_id", "call_id"], "left")
        .join(schemas, "name", "left")
        .withColumn("values", F.from_json("arguments", "map<string,variant>"))
    )
    checks = (
        (F.col("called").isNull(), "result without a call"),
        (F.col("called") & F.col("call_id").isNull(), "call without an id"),
        (F.col("called") & F.col("result_turn").isNull(), "no result"),
        (F.col("result_turn") < F.col("turn"), "result before the call"),
        (F.col("called") & F.col("call_id").isNotNull() & F.col("step").isNull(), "calls need each other"),
        (F.col("called") & F.col("parameters").isNull(), "unknown tool"),
        (F.col("called") & F.col("values").isNull(), "arguments are no object"),
    )
    faults = F.concat(
        F.array_compact(F.array(*(F.when(found, F.lit(text)) for found, text in checks))),
        F.coalesce(_faults(F.col("values"), F.col("parameters")), F.array().cast("array<string>")),
    )
    canonical = F.to_json(
        F.struct(
            F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("result")
        )
    )
    return linked.select(
        "conv_id",
        "call_id",
        "turn",
        F.coalesce("step", "turn", "result_turn").alias("step"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "name",
        "result_turn",
        faults.alias("faults"),
        canonical.alias("json"),
    )
