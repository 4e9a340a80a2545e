"""Linking tool calls to their results in chat data.

Calls and results are hash-joined by conversation and call id. Calls that use the results of others
are ordered after them: in every round, calls that wait for none that is still unplaced take the
next step, so no conversation is ever gathered in one place, however long it is. Arguments are
checked against the tool's schema and everything is written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored

TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}
KEY = ["conv_id", "call_id"]


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks, the same text for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _finite(text: str) -> float:
    """A number as JSON knows it; those too large for a float are none."""
    number = float(text)
    if number in (float("inf"), float("-inf")) or number != number:
        raise ValueError(text)
    return number


def parsed(text: str | None) -> object:
    """The value of a JSON text, an empty object for null or nothing; ValueError if there is none.

    Half a surrogate pair cannot be written as text again, so it is no value either.
    """
    try:
        value = json.loads(text or "{}", parse_float=_finite, parse_constant=_finite)
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def _is(value: object, kind: str) -> bool:
    """Whether a value is of a schema type; types that JSON schemas do not have fit all."""
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    return isinstance(value, TYPES.get(kind, object))


def fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks its schema (type, enum, properties, required, items)."""
    kind = schema.get("type")
    kinds = kind if isinstance(kind, list) else [kind]
    if kind is not None and not any(_is(value, own) for own in kinds):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the values allowed"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if found := fault(value[name], known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        return next((x for i, item in enumerate(value) if (x := fault(item, schema.get("items", {}), f"{at}[{i}]"))), None)
    return None


def _ordered(calls: DataFrame) -> DataFrame:
    """``step`` of every call: one more than the last of those it needs, null if they need each other."""
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    waits = calls.select(*KEY, F.explode("needs").alias("need")).distinct().join(known, ["conv_id", "need"], "left_semi")
    waits, left, placed, step = stored(waits, "waits"), calls.select(*KEY), None, 0
    while True:
        ready = stored(left.join(waits, KEY, "left_anti").withColumn("step", F.lit(step)), "ready")
        if ready.isEmpty():
            rest = left.withColumn("step", F.lit(None).cast("int"))
            return rest if placed is None else placed.union(rest)
        placed = ready if placed is None else placed.union(ready)
        left = left.join(ready, KEY, "left_anti")
        waits = stored(waits.join(ready.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"), "waits")
        step += 1


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        status, messages = [], []
        for row in batch.select(["tool", "arguments", "call_id", "schema", "result", "answered", "step"]).to_pylist():
            try:
                arguments = parsed(row["arguments"])
                problem = None if row["schema"] is None else fault(arguments, json.loads(row["schema"]))
            except ValueError:
                arguments, problem = row["arguments"], "arguments: not JSON"
            status.append("unknown_tool" if row["schema"] is None else "cycle" if row["step"] is None else
                          "invalid_arguments" if problem else "ok" if row["answered"] else "no_result")
            messages.append(canonical({"id": row["call_id"], "name": row["tool"], "arguments": arguments,
                                       "result": row["result"], "error": problem}))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("conv_id", "turn", "call_id", "step")), pa.array(status, pa.string()),
                                          pa.array(messages, pa.string())], ["conv_id", "turn", "call_id", "step", "status", "message"])
    return


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``call_id``, ``step``, ``status`` and ``message`` (JSON) of every call.

    ``calls`` holds ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text) and
    ``needs`` (ids of calls whose results it uses); ``results`` holds ``conv_id``, ``turn``, ``call_id``
    and ``content``; ``schemas`` holds ``tool`` and ``schema`` (JSON text). Sorted by step, then turn,
    a conversation's calls come after all they need. The status is ``ok``, ``unknown_tool``, ``cycle``
    (calls that need each other, or follow such), ``invalid_arguments`` or ``no_result``, whichever comes
    first. Of calls, results or schemas that repeat an id the earliest counts. Calls without a
    conversation or id are left out, as are results that no call asked for; needs that name no call of
    the conversation are ignored. Null arguments are an empty object. Other columns are ignored.
    """
    calls = calls.filter("conv_id is not null and call_id is not null").groupBy(*KEY).agg(
        F.min(F.struct("turn", "tool", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))).alias("c"))
    calls = stored(calls.select(*KEY, "c.*"), "calls")
    answers = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("r")).select(
        *KEY, F.col("r.content").alias("result"), F.lit(True).alias("answered"))
    known = schemas.groupBy("tool").agg(F.min("schema").alias("schema"))
    linked = calls.join(answers, KEY, "left").join(_ordered(calls), KEY).join(known, "tool", "left")
    kinds = {name: calls.schema[name].dataType.simpleString() for name in ("conv_id", "turn", "call_id")}
    return linked.drop("needs").mapInArrow(
        _messages, ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", step int, status string, message string")
