"""Formatting conversations with tool calls: link, order, validate and serialise.

A call and its result arrive as separate rows. They are joined on the conversation and the
call's identifier, so it does not matter where in the log a result was written. A call may
use the result of another one by naming it in its arguments as ``{"$result": "<call id>"}``;
such calls are put after the calls they need. Arguments are checked against the tool's JSON
schema, and every message is written as canonical JSON: sorted keys, no spaces.

The output has one row per message rather than one per conversation, so a conversation of
any length never has to fit into one task.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import cut_lineage, shared_root

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def is_reference(value) -> bool:
    return isinstance(value, dict) and set(value) == {"$result"} and isinstance(value["$result"], str)


def references(value) -> list[str]:
    """Identifiers of all calls whose results ``value`` uses."""
    if is_reference(value):
        return [value["$result"]]
    parts = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return [r for part in parts for r in references(part)]


def fits(value, schema) -> bool:
    """Whether ``value`` meets a JSON schema (type, enum, required, properties, items, additionalProperties).

    A reference to another call's result fits everywhere: its value is not known yet.
    """
    if schema is False:
        return False
    if is_reference(value) or not isinstance(schema, dict):
        return True
    kinds = schema.get("type", [])
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if kinds and not any(
            number and (k == "number" or isinstance(value, int) or value.is_integer()) if k in ("number", "integer")
            else isinstance(value, TYPES.get(k, ())) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known, rest = schema.get("properties", {}), schema.get("additionalProperties", True)
        return all(k in value for k in schema.get("required", [])) and all(
            fits(v, known.get(k, rest)) for k, v in value.items())
    return not isinstance(value, list) or all(fits(v, schema.get("items", True)) for v in value)


def check_arguments(arguments: pd.Series, schema: pd.Series) -> pd.DataFrame:
    """Canonical arguments, the calls they refer to, and what is wrong with them, if anything.

    Arguments that are not JSON stay as they are, and so do those nested too deeply or with longer
    numbers than Python reads. NaN and infinite numbers are no JSON.
    """
    def no_number(name):
        raise ValueError(name)

    def check(text, rules):
        try:
            value = json.loads(text, parse_constant=no_number)
            written = canonical(value)
            written.encode("utf-8")
            needs = sorted(set(references(value)))
        except (TypeError, ValueError, RecursionError):
            return text, [], "arguments are not JSON"
        if rules is None:
            return written, needs, "unknown tool"
        try:
            wrong = not isinstance(value, dict) or not fits(value, json.loads(rules))
        except (AttributeError, TypeError, ValueError, RecursionError):
            return written, needs, "the tool's schema cannot be read"
        return written, needs, "arguments do not fit the schema" if wrong else None

    return pd.DataFrame([check(a, s) for a, s in zip(arguments, schema)], columns=["arguments", "needs", "problem"])


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for calls that need no other, else one more than all they need.

    Each round places the calls whose needs are all placed. Calls that wait for each other
    in a circle, or for a call that does not exist, are never placed and are absent.
    """
    keys = ["conv_id", "call_id"]
    placed = cut_lineage(calls.where(F.size("needs") == 0).select(*keys, F.lit(0).alias("level")))
    waiting = cut_lineage(calls.where(F.size("needs") > 0).select(*keys, "needs"))
    while True:
        needs = waiting.select(*keys, F.size("needs").alias("n"), F.explode("needs").alias("need"))
        known = placed.select("conv_id", F.col("call_id").alias("need"), "level")
        ready = cut_lineage(needs.join(known, ["conv_id", "need"]).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("met"), F.max("n").alias("n"), (F.max("level") + 1).alias("level"))
            .where("met = n").select(*keys, "level"))
        if not ready.take(1):
            return placed
        placed = placed.union(ready)
        waiting = cut_lineage(waiting.join(ready.select(*keys), keys, "left_anti"))


def with_nearest_call(asks: DataFrame, calls: DataFrame) -> DataFrame:
    """``asks`` with ``found`` of the last call at or before ``at`` with their conversation and identifier.

    If there is none before, the first one after counts; without any, ``found`` is NULL.
    """
    every = Window.partitionBy("conv_id", "call_id")
    both = calls.select("conv_id", "call_id", "at", "found", F.lit(True).alias("is_call")).unionByName(
        asks.withColumn("is_call", F.lit(False)), allowMissingColumns=True)
    first = F.min(F.when(F.col("is_call"), F.struct("at", "found"))).over(every)["found"]
    return (both.withColumn("found", F.coalesce(F.last("found", ignorenulls=True).over(every.orderBy("at")), first))
            .where("not is_call").drop("is_call", "at"))


def moment(turn: Column, step: Column, seen: Column) -> Column:
    """A sortable place in a conversation; rows without a turn come first."""
    return F.struct(turn.cast("long").alias("turn"), step.alias("step"), seen.alias("seen"))


def resolved_needs(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``needs`` as ``dependency_levels`` takes them, with each call known by its ``seen``.

    A reference means the last call of that identifier up to the same turn. A call that names
    its own identifier means one of an earlier turn.
    """
    turn, seen = F.col("turn"), F.col("seen")
    asks = calls.select("conv_id", "turn", "seen", F.col("call_id").alias("own"), F.explode("needs").alias("call_id"))
    asks = asks.select("conv_id", "call_id", seen.alias("asker"), moment(
        turn, F.when(F.col("own") == F.col("call_id"), 0).otherwise(2), F.lit(0).cast("long")).alias("at"))
    met = with_nearest_call(asks, calls.withColumns({"at": moment(turn, F.lit(1), seen), "found": seen}))
    needs = met.groupBy("asker").agg(F.collect_list(F.coalesce("found", F.lit(-1))).alias("found"))
    return calls.select("conv_id", "seen").join(needs, F.col("seen") == F.col("asker"), "left").select(
        "conv_id", F.col("seen").alias("call_id"),
        F.coalesce(F.array_distinct("found"), F.array().cast("array<long>")).alias("needs"))


def format_conversations(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """All messages of all conversations as canonical JSON, in an order that can be replayed.

    ``messages``: ``conv_id, turn, role, text``; ``calls``: ``conv_id, turn, call_id, name,
    arguments``; ``results``: ``conv_id, call_id, content`` and, if known, ``turn``; ``tools``:
    ``name, schema``. Other columns are ignored. Returns ``conv_id, turn, level, call_id, part,
    message, problem``; sorted by the first five, a turn's own text comes first (level -1), then
    each call (part 0) followed by its result (part 1). Further calls with the same identifier
    in the same turn have parts 2 and 3, and so on.

    Nothing is dropped: a call with unfit arguments, an unknown tool, no result, or needs that
    cannot be met keeps its row, with the ``problem`` named, and so does a result without a call.
    Where a conversation uses an identifier again, a result belongs to the last such call up to
    its turn. Results of one turn, or without a ``turn`` column, go to the calls in order of
    appearance. Equal rows of a call are one call logged repeatedly: all stay and share its result.
    Rows without a conversation or identifier cannot be linked and are reported as such. NULL
    text is written as an empty string.
    """
    shared_root(messages.sparkSession)
    keys = ["conv_id", "call_id"]
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    tools = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    said = ["conv_id", "turn", "call_id", "name", "arguments"]
    seen = F.monotonically_increasing_id().alias("seen")
    rows = calls.select(*said, seen)
    once = rows.where(linked).groupBy(*said).agg(F.min("seen").alias("seen"), F.count(F.lit(1)).cast("int").alias("copies"))
    checked = once.unionByName(rows.where(~linked).withColumn("copies", F.lit(1))).join(tools, "name", "left").withColumn(
        "c", F.pandas_udf(check_arguments, "arguments string, needs array<string>, problem string")("arguments", "schema"))
    checked = cut_lineage(checked.select("conv_id", "turn", "call_id", "name", "seen", "copies", "c.*"))
    known = checked.where(linked)

    # The k-th result goes to the k-th call: of a turn if results have one, else of the conversation.
    by_turn = "turn" in results.columns
    answers = cut_lineage(results.select(*keys, F.coalesce("content", F.lit("")).alias("content"), seen,
                                         (F.col("turn") if by_turn else F.lit(None)).cast("long").alias("result_turn")))
    given = answers.where(linked)
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)) if by_turn else F.lit(0).cast("long")
    numbered = known.withColumn("place", place)
    if by_turn:
        late = F.coalesce("result_turn", F.lit((1 << 63) - 1))
        given = with_nearest_call(given.withColumn("at", moment(late, F.lit(2), F.lit(0).cast("long"))), numbered.withColumns(
            {"at": moment(F.col("turn"), F.lit(1), F.col("seen")), "found": F.col("place")})).withColumnRenamed("found", "place")
    else:
        given = given.withColumn("place", place)
    same = Window.partitionBy(*keys, "place")
    numbered = numbered.withColumns({
        "nth": F.row_number().over(same.orderBy("turn", "seen")),
        "again": F.row_number().over(Window.partitionBy(*keys, "turn").orderBy("seen")) - 1})
    given = given.withColumn("nth", F.row_number().over(same.orderBy("seen"))).drop("seen")
    levels = dependency_levels(resolved_needs(known)).select(F.col("call_id").alias("seen"), "level")
    problem = (F.when(F.col("copies").isNull(), "no call").when(F.col("problem").isNotNull(), F.col("problem"))
               .when(F.col("level").isNull(), "needs cannot be met").when(F.col("content").isNull(), "no result"))
    joined = (numbered.join(levels, "seen", "left").join(given, [*keys, "place", "nth"], "full")
              .withColumn("problem", problem)
              .unionByName(checked.where(~linked).withColumn("problem", F.lit("no identifier")), allowMissingColumns=True)
              .unionByName(answers.where(~linked).drop("seen").withColumn("problem", F.lit("no identifier")), allowMissingColumns=True)
              .withColumns({"level": F.coalesce("level", F.lit(1 << 30)), "again": F.coalesce("again", F.lit(0)),
                            "turn": F.coalesce("turn", F.col("result_turn").cast(calls.schema["turn"].dataType))}))

    @F.pandas_udf("string")
    def write(role: pd.Series, text: pd.Series, call: pd.Series, name: pd.Series) -> pd.Series:
        def one(r, t, c, n):
            if r == "call":
                function = {"arguments": t or "", "name": n or ""}
                return canonical({"role": "assistant", "tool_calls": [{"function": function, "id": c or "", "type": "function"}]})
            return canonical({"role": r or "", "content": t or ""} | ({"tool_call_id": c or ""} if r == "tool" else {}))

        return pd.Series([one(*x) for x in zip(role, text, call, name)], dtype=object)

    none = F.lit(None).cast("string")
    plain = messages.select("conv_id", "turn", F.lit(-1).alias("level"), none.alias("call_id"), F.lit(0).alias("part"),
                            "role", "text", none.alias("name"), none.alias("problem"))
    parts = [rows.select("conv_id", "turn", "level", "call_id", (2 * F.col("again") + k).alias("part"), F.lit(role).alias("role"),
                         F.col(text).alias("text"), "name", "problem") for rows, k, role, text in
             ((joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), 0, "call", "arguments"),
              (joined.where("content is not null"), 1, "tool", "content"))]
    every = plain.unionByName(parts[0]).unionByName(parts[1])
    return every.select("conv_id", "turn", "level", "call_id", "part",
                        write("role", "text", "call_id", "name").alias("message"), "problem")
