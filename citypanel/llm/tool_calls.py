"""Tool calls of conversations, linked to their results and written as chat messages.

Calls and results are joined by conversation and call id. A call may build on an earlier one, its
parent; the order of calls is topological: by depth below the first call, then by turn. Depths are
found by pointer jumping, which doubles the distance to the known ancestor in every round, so a chain
of thousands of calls takes a dozen joins and a conversation is never gathered in one task.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypanel.llm.storage import stored

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
          "null": type(None)}


def canonical_json(value) -> str:
    """JSON with sorted keys, no blanks and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def argument_problem(arguments, schema: dict | None) -> str | None:
    """The first way in which parsed arguments break an object schema, or null.

    Of JSON Schema, ``properties`` with ``type`` and ``enum``, ``required`` and ``additionalProperties``
    are used.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    for name in schema.get("required", ()):
        if name not in arguments:
            return f"missing {name}"
    known = schema.get("properties", {})
    for name in sorted(arguments):
        value, rule = arguments[name], known.get(name)
        if rule is None:
            if schema.get("additionalProperties") is False:
                return f"unexpected {name}"
            continue
        kinds = rule.get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
                             for kind in kinds):
            return f"{name} is not {' or '.join(kinds)}"
        if "enum" in rule and value not in rule["enum"]:
            return f"{name} is not allowed"
    return None


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth``: 0 for a call without a known parent, null for calls in a cycle."""
    known = calls.filter("conv_id is not null and call_id is not null")
    ids = known.groupBy("conv_id", "call_id").agg(F.min("parent_id").alias("parent_id"))
    parents = ids.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("_known"))
    above = F.when(F.col("_known"), F.col("parent_id"))
    state = stored(ids.join(parents, ["conv_id", "parent_id"], "left").select(
        "conv_id", "call_id", above.alias("up"), above.isNotNull().cast("long").alias("depth")), "depths")
    reach, size = 1, ids.count()
    while reach <= size and not state.filter("up is not null").isEmpty():
        higher = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        state = stored(state.join(higher, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("_up").alias("up"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")), "depths")
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id, depth, turn, call_id, linked, problem, call, result``.

    ``calls`` has ``conv_id, turn, call_id, parent_id, name, arguments`` (JSON text), ``results`` has
    ``conv_id, turn, call_id, content``; other columns are not read. ``call`` and ``result`` are chat
    messages in canonical JSON, in order by ``depth, turn, call_id`` within a conversation. The earliest
    result of an id counts; a call without one has a null ``result`` and is not ``linked``. ``problem``
    says how the arguments break the tool's schema. Calls in a cycle have a null depth; so have those
    with a null id, which link to nothing. Repeated calls are repeated rows. Results without a call follow as rows
    of their own with a null ``call`` and depth. Arguments nested too deeply to be read count as text.
    """
    first = (results.filter("call_id is not null").groupBy("conv_id", "call_id")
             .agg(F.min(F.struct("turn", "content")).alias("answer")))
    asked = calls.select("conv_id", "turn", "call_id", "parent_id", "name", "arguments")
    both = asked.join(first, ["conv_id", "call_id"], "left").join(call_depths(asked), ["conv_id", "call_id"], "left")

    @F.pandas_udf("problem string, call string")
    def message(call_id: pd.Series, name: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for call, tool, text in zip(call_id, name, arguments):
            try:
                parsed = json.loads(text or "")
                problem, written = argument_problem(parsed, schemas.get(tool)), canonical_json(parsed)
            except ValueError:
                problem, written = "arguments are not JSON", text
            except RecursionError:
                problem, written = "arguments are nested too deeply", text
            function = {"name": tool, "arguments": written}
            rows.append((problem, canonical_json({"role": "assistant", "tool_calls": [
                {"id": call, "type": "function", "function": function}]})))
        return pd.DataFrame(rows, columns=["problem", "call"])

    @F.pandas_udf("string")
    def reply(call_id: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series([canonical_json({"role": "tool", "tool_call_id": call, "content": text or ""})
                          for call, text in zip(call_id, content)], dtype=object)

    linked = F.col("answer").isNotNull()
    found = both.withColumn("said", message("call_id", "name", "arguments")).select(
        "conv_id", "depth", "turn", "call_id", linked.alias("linked"), "said.problem", "said.call",
        F.when(linked, reply("call_id", "answer.content")).alias("result"))
    alone = results.join(asked.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti").select(
        "conv_id", "turn", "call_id", F.lit(False).alias("linked"), F.lit("no call for this result").alias("problem"),
        reply("call_id", "content").alias("result"))
    return found.unionByName(alone, allowMissingColumns=True)
