"""Tool calls of chat logs: linked with their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import stored

KEY = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)`` of ``calls(conv_id, call_id, needs)``: a topological order.

    Calls that need no other call of their conversation have step 0, others one
    more than the latest call they need.  Calls in or behind a cycle have none.
    Each round settles the calls that wait for nothing, so there are as many
    rounds as the longest chain of needs has calls.
    """
    known = calls.select(*KEY)
    waits = stored(calls.select(*KEY, F.explode("needs").alias("needed")).join(
        known.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi").distinct(), "waits")
    open_calls, settled, step = stored(waits.select(*KEY).distinct(), "open-calls"), None, 0
    ready = known.join(open_calls, KEY, "left_anti")
    while True:
        found = ready.withColumn("step", F.lit(step))
        settled = found if settled is None else settled.unionByName(found)
        blocked = waits.join(open_calls.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi")
        still_open = stored(open_calls.join(blocked, KEY, "left_semi"), "open-calls")
        ready = stored(open_calls.join(still_open, KEY, "left_anti"), "ready-calls")
        if ready.isEmpty():
            return settled.unionByName(open_calls.withColumn("step", F.lit(None).cast("int")))
        open_calls, step = still_open, step + 1


def argument_problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments: an array of short texts, empty if nothing is.

    ``arguments`` is a map from names to variants, ``schema`` a map from names to
    ``struct(type, required)``; both may be null.
    """
    given = F.transform(F.map_entries(arguments), lambda a: F.struct(
        a["key"].alias("name"), F.lower(F.regexp_extract(F.schema_of_variant(a["value"]), r"^\w+", 0)).alias("type")))
    kind = lambda t: (F.when(t == "bigint", "integer").when(t.isin("decimal", "double", "float"), "number").otherwise(t))
    wanted = lambda a: F.element_at(schema, a["name"])["type"]
    unknown = F.filter(given, lambda a: ~F.map_contains_key(schema, a["name"]))
    wrong = F.filter(given, lambda a: F.map_contains_key(schema, a["name"]) & (kind(a["type"]) != wanted(a))
                     & ~((kind(a["type"]) == "integer") & (wanted(a) == "number")))
    missing = F.filter(F.map_entries(schema), lambda s: s["value"]["required"] & ~F.map_contains_key(arguments, s["key"]))
    return (F.when(schema.isNull(), F.array(F.lit("unknown tool")))
            .when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(
                F.transform(unknown, lambda a: F.concat(F.lit("unknown argument "), a["name"])),
                F.transform(wrong, lambda a: F.concat(F.lit("wrong type of "), a["name"])),
                F.transform(missing, lambda s: F.concat(F.lit("missing argument "), s["key"]))))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, and per result without a call.

    ``calls(conv_id, turn, call_id, tool, arguments, needs)`` with the arguments
    as JSON and the ids of calls whose results are used; ``results(conv_id, turn,
    call_id, content)``; ``schemas(tool, argument, type, required)`` with JSON
    type names.  Returns conv_id, call_id, step (see ``call_steps``), status
    (``linked``, ``no result``, ``no call``), problems, and json: the call and
    its result with sorted keys and no spare white space.

    Of calls or results that repeat an id within a conversation, the earliest
    counts.  Rows without a conversation or call id can't be linked and are left
    out.  Other columns are ignored.
    """
    named = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    first = lambda df, *columns: (df.where(named).groupBy(*KEY).agg(F.min(F.struct("turn", *columns)).alias("x"))
                                  .select(*KEY, *[f"x.{c}" for c in columns]))
    calls = stored(first(calls, "tool", "arguments", "needs"), "tool-calls")
    tools = schemas.groupBy("tool").agg(F.map_from_entries(F.collect_set(
        F.struct("argument", F.struct("type", "required")))).alias("schema"))
    linked = (calls.withColumn("called", F.lit(True)).join(call_steps(calls), KEY)
              .join(tools, "tool", "left")
              .join(first(results, "content").withColumn("answered", F.lit(True)).hint("shuffle_hash"), KEY, "full"))
    parsed = F.try_parse_json("arguments")
    as_map = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed.cast("map<string, variant>"))
    status = F.when(F.col("called").isNull(), "no call").when(F.col("answered").isNull(), "no result").otherwise("linked")
    # Variants keep their keys sorted, so writing one out gives one form for equal values.
    text = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                              F.col("content").alias("result")))
    return linked.select(
        *KEY, "step", status.alias("status"),
        F.when(F.col("called").isNull(), F.array().cast("array<string>")).otherwise(argument_problems(as_map, F.col("schema"))).alias("problems"),
        text.alias("json"))
