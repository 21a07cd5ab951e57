"""Link the tool calls of conversations to their results and write them as JSON.

Calls and results meet on conversation and call id. A call may build on an
earlier one; its depth counts the calls it builds on, directly or not, so
sorting a conversation by depth, turn and id puts every call after what it
needs. Depths are found by pointer jumping, in a number of passes that grows
with the logarithm of the longest chain.

Every call gives one row, also when its id repeats or its result is missing;
results without a call give a row too. Of several results for one id the first
counts. A call that builds on an unknown id starts a chain; calls that build on
each other in a circle have no depth.
"""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def _is(value: Any, kind: str) -> bool:
    if kind in ("integer", "number"):
        whole = isinstance(value, int) or isinstance(value, float) and value.is_integer()
        return not isinstance(value, bool) and (whole or kind == "number" and isinstance(value, float))
    return isinstance(value, _TYPES[kind])


def problem(value: Any, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Knows type, enum, required, properties, additionalProperties and items.
    """
    if "type" in schema and not _is(value, schema["type"]):
        return f"{at} is not of type {schema['type']}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [k for k in schema.get("required", ()) if k not in value]:
            return f"{at} lacks {missing[0]}"
        if schema.get("additionalProperties") is False and (extra := sorted(value.keys() - known.keys())):
            return f"{at} has unknown {extra[0]}"
        return next((p for k in sorted(value.keys() & known.keys()) if (p := problem(value[k], known[k], f"{at}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := problem(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _exchange(row: Any, schemas: dict[str, dict]) -> tuple[str, str | None]:
    call = None
    fault = None
    if row.called:
        try:
            arguments = json.loads(row.arguments or "", parse_constant=lambda x: json.loads(""))
            fault = problem(arguments, schemas[row.name]) if row.name in schemas else "unknown tool"
        except (ValueError, RecursionError):
            arguments, fault = row.arguments, "arguments are not JSON"
        call = {"id": row.call_id, "name": row.name, "arguments": arguments}
    result = {"id": row.call_id, "content": row.content} if row.answered else None
    return canonical({"call": call, "result": result}), fault


def _depths(calls: DataFrame) -> DataFrame:
    """Depth of every call id (conv_id, call_id); null inside and behind circles."""
    ids = stored(calls.groupBy("conv_id", "call_id").agg(F.min_by("after", "turn").alias("after")), "call-ids")
    known = ids.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("step"))
    jumps = stored(ids.join(known, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("step") == 1, F.col("after")).alias("to"),
        F.coalesce("step", F.lit(0)).cast("long").alias("depth")), "jumps")
    for _ in range(ids.count().bit_length()):
        if jumps.where("to is not null").isEmpty():
            break
        onward = jumps.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("beyond"),
                              F.col("depth").alias("more"))
        jumps = stored(jumps.join(onward, ["conv_id", "to"], "left").select(
            "conv_id", "call_id", F.col("beyond").alias("to"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "jumps")
    return jumps.select("conv_id", "call_id", F.when(F.col("to").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join ``calls`` (conv_id, call_id, turn, name, arguments, after) with ``results``
    (conv_id, call_id, turn, content).

    ``schemas`` has a JSON schema for each tool name. Returns conv_id, depth,
    turn, call_id, status (linked, no result, no call, extra result), fault (why
    the arguments are invalid, else null) and json, the exchange in canonical
    form. A call is linked to its earliest result; each later one has a row of
    its own. Results that agree in turn and content are one.
    """
    keys = ["conv_id", "call_id"]
    earliest = results.groupBy(*keys).agg(F.min(F.struct("turn", "content")).alias("first"))
    first = earliest.select(*keys, F.col("first.turn").alias("result_turn"), "first.content",
                            F.lit(True).alias("answered"))
    of = earliest.select(F.col("conv_id").alias("of_conv"), F.col("call_id").alias("of_call"), "first")
    later = results.select(*keys, "turn", "content").distinct().join(
        of, F.col("conv_id").eqNullSafe(F.col("of_conv")) & F.col("call_id").eqNullSafe(F.col("of_call"))).where(
        ~F.struct("turn", "content").eqNullSafe(F.col("first"))).select(
        *keys, F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"), F.lit(True).alias("extra"))
    exchanges = calls.select(*keys, "turn", "name", "arguments", F.lit(True).alias("called")).join(
        first, keys, "full").unionByName(later, allowMissingColumns=True)
    linked = exchanges.join(_depths(calls), keys, "left").na.fill(False, ["called", "answered", "extra"])

    @F.pandas_udf("json string, fault string")
    def exchange(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_exchange(r, schemas) for r in rows.astype(object).where(rows.notna(), None).itertuples()],
                            columns=["json", "fault"])

    status = F.when(F.col("extra"), "extra result").when(~F.col("called"), "no call").when(~F.col("answered"), "no result").otherwise("linked")
    told = linked.withColumn("told", exchange(F.struct("call_id", "name", "arguments", "content", "called", "answered")))
    return told.select("conv_id", "depth", F.coalesce("turn", "result_turn").alias("turn"), "call_id",
                       status.alias("status"), "told.fault", "told.json")
