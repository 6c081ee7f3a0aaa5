"""Conversations with tool calls as canonical JSON messages in a valid order.

Calls and results are linked by their identifier within a conversation.  A call may use the result of another
call by naming it, ``{"$result": "<id>"}``, anywhere in its arguments.  Messages are put in topological order:
a result follows its call, and a call follows every call that it depends on; otherwise the order of turns and
calls holds.  Arguments are checked against the JSON schema of their tool.  Each message becomes one line of
JSON with sorted keys and no spare white space, so equal messages are equal bytes.

Input columns: ``conv_id, turn, role, text, tool_calls array<struct<id,name,arguments>>, tool_call_id``.
Messages are never gathered by conversation, so one of any length does no harm.

``status`` tells how each message fared: ``message``; for calls ``answered``, ``unanswered``, or ``cyclic``
if the call depends on itself; for results ``result``, or ``orphan`` if no call has the identifier.  Of calls
or results that repeat an identifier the first by turn is linked, and the others are ``repeated``.  ``valid``
is NULL for anything but calls; it is false for arguments that are no JSON object, break the schema, or
belong to an unknown tool.  Arguments that are not JSON, are nested deeper than ``DEEPEST`` or cannot be
written in UTF-8 count as plain text.  A tool whose schema is not a JSON object with known types accepts nothing.  NULL texts are written as JSON null, NULL identifiers link to nothing, and an empty
table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.session import new_work_dir

_TYPES = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}
#: Objects and lists within each other in arguments and schemas, at most.
DEEPEST = 100
_CHECKED = "`references` array<string>, valid boolean, message string"


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _depth_fits(text: str) -> bool:
    """Whether no more than ``DEEPEST`` brackets are open at once, counting those in strings too."""
    depth = 0
    for bracket in re.findall(r"[\[{\]}]", text):
        depth += 1 if bracket in "[{" else -1
        if depth > DEEPEST:
            return False
    return True


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(text: str | None) -> object:
    """The value of a JSON text, or ``ValueError``; stricter than Python, which also reads NaN and lone surrogates."""
    if not _depth_fits(text or ""):
        raise ValueError("nested too deeply")
    value = json.loads(text or "", parse_constant=_no_number)
    canonical(value).encode()  # UnicodeEncodeError is a ValueError
    return value


def _accepts(schema: str | None, arguments: object) -> bool:
    """Whether a tool's schema is sound and the arguments meet it."""
    try:
        return isinstance(arguments, dict) and fits(arguments, parse(schema))
    except (ValueError, TypeError, AttributeError, KeyError):
        return False


def _has_type(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        whole = isinstance(value, int) or isinstance(value, float) and value.is_integer()
        return not isinstance(value, bool) and (whole if kind == "integer" else isinstance(value, (int, float)))
    return isinstance(value, _TYPES[kind])


def fits(value: object, schema: dict) -> bool:
    """Whether a JSON value meets a schema: type, enum, limits, items, properties and required ones.

    A reference to another call's result stands for a value not known yet and always fits.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return True
    kinds = schema.get("type")
    if kinds is not None and not any(_has_type(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return False
    if isinstance(value, list):
        return all(fits(v, schema.get("items", {})) for v in value)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (all(name in value for name in schema.get("required", []))
                and (schema.get("additionalProperties", True) is not False or value.keys() <= known.keys())
                and all(fits(v, known.get(name, {})) for name, v in value.items()))
    return True


def references(value: object) -> list[str]:
    """Identifiers of the calls whose results a value uses."""
    if isinstance(value, dict):
        if value.keys() == {"$result"}:
            return [str(value["$result"])]
        return [r for v in value.values() for r in references(v)]
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def _write_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check and serialise calls; the last three columns are the id, arguments and schema, before them the name."""
    for batch in batches:
        used, valid, messages = [], [], []
        for name, call_id, text, schema in zip(*(c.to_pylist() for c in batch.columns[-4:]), strict=True):
            try:
                arguments = parse(text)
            except ValueError:
                arguments = text
            used.append(references(arguments))
            valid.append(_accepts(schema, arguments))
            messages.append(canonical({"role": "assistant", "tool_call": {"id": call_id, "name": name, "arguments": arguments}}))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-4], batch.column(batch.num_columns - 3), pa.array(used, pa.list_(pa.string())),
             pa.array(valid, pa.bool_()), pa.array(messages, pa.string())],
            names=["conv_id", "turn", "place", "call_id", "references", "valid", "message"])


def _write_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        messages = [canonical({"role": role, "content": text} | ({"tool_call_id": call_id} if role == "tool" else {}))
                    for role, text, call_id in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 2, 4)), pa.array(messages, pa.string())],
                                         names=["conv_id", "turn", "role", "call_id", "message"])


def _ranked_calls(calls: DataFrame, path: str) -> DataFrame:
    """Place calls behind those that they depend on: ``conv_id, call_id, at (turn, depth), cyclic``.

    A call's place is the latest turn among itself and its dependencies, and one level below the deepest of
    them at that turn.  Levels settle one by one; calls that never settle depend on themselves.
    """
    spark = calls.sparkSession
    calls.select("conv_id", "call_id", "turn", F.explode("references").alias("needs")).distinct().write.parquet(f"{path}/needs")
    needs = spark.read.parquet(f"{path}/needs")
    known = calls.select("conv_id", F.col("call_id").alias("needs"))
    needs = needs.join(known, ["conv_id", "needs"])  # a name that no call has binds nothing
    waiting = needs.groupBy("conv_id", "call_id").agg(F.count(F.lit(1)).alias("open"))
    (calls.join(waiting, ["conv_id", "call_id"], "left_anti")
     .select("conv_id", "call_id", F.struct("turn", F.lit(0).alias("depth")).alias("at")).write.parquet(f"{path}/level-0"))
    placed = spark.read.parquet(f"{path}/level-0")
    level = 0
    while True:
        level += 1
        met = (needs.join(placed.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"])
               .groupBy("conv_id", "call_id").agg(F.count(F.lit(1)).alias("met"), F.max("at").alias("after"), F.max("turn").alias("turn")))
        (met.join(waiting, ["conv_id", "call_id"]).where(F.col("met") == F.col("open"))
         .join(placed, ["conv_id", "call_id"], "left_anti")
         .select("conv_id", "call_id", F.when(F.col("turn") > F.col("after.turn"), F.struct("turn", F.lit(0).alias("depth")))
                 .otherwise(F.struct(F.col("after.turn").alias("turn"), (F.col("after.depth") + 1).alias("depth"))).alias("at"))
         .write.parquet(f"{path}/level-{level}"))
        fresh = spark.read.parquet(f"{path}/level-{level}")
        if fresh.isEmpty():
            break
        placed = placed.unionByName(fresh)
    return calls.select("conv_id", "call_id", "turn").join(placed, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", F.coalesce("at", F.struct("turn", F.lit(0).alias("depth"))).alias("at"), F.col("at").isNull().alias("cyclic"))


def format_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """All messages and calls as JSON, with the order they belong in.

    ``tools`` has ``name`` and ``parameters``, a JSON schema.  Returns ``conv_id, turn, position, call_id,
    status, valid, message``; within a conversation, sort by ``position``.
    """
    spark = messages.sparkSession
    path = new_work_dir(spark, "chat")
    schemas = tools.where("name is not null").groupBy("name").agg(F.max("parameters").alias("schema"))
    said = messages.select("conv_id", F.col("turn").cast("int").alias("turn"), "role", "text", "tool_call_id", "tool_calls")

    keys = ", ".join(f"{c} {dict(said.dtypes)[c]}" for c in ("conv_id", "turn"))
    opened = said.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    (opened.select("conv_id", "turn", "place", F.col("call.name").alias("name"), F.col("call.id").alias("call_id"), F.col("call.arguments").alias("arguments"))
     .join(schemas, "name", "left").select("conv_id", "turn", "place", "name", "call_id", "arguments", "schema")
     .mapInArrow(_write_calls, f"{keys}, place int, call_id string, {_CHECKED}").write.parquet(f"{path}/calls"))
    calls = spark.read.parquet(f"{path}/calls")
    # A message that only carries calls says nothing itself.
    spoken = said.where("text is not null or tool_calls is null or size(tool_calls) = 0")
    (spoken.select("conv_id", "turn", "role", "text", F.col("tool_call_id").alias("call_id"))
     .mapInArrow(_write_messages, f"{keys}, role string, call_id string, message string").write.parquet(f"{path}/messages"))
    written = spark.read.parquet(f"{path}/messages")

    # One call and one result for each identifier, found by aggregates that combine before the shuffle.
    named = ["conv_id", "call_id"]
    first_calls = (calls.where("call_id is not null").groupBy(named).agg(F.min(F.struct("turn", "place", "message", "references")).alias("first"))
                   .select(*named, "first.*"))
    first_calls.write.parquet(f"{path}/first-calls")
    first_calls = spark.read.parquet(f"{path}/first-calls")
    answers = (written.where("role = 'tool' and call_id is not null").groupBy(named)
               .agg(F.min(F.struct("turn", "message")).alias("answer")))
    links = (_ranked_calls(first_calls, path).join(first_calls.select(*named, "turn", "place", F.col("message").alias("first_message")), named)
             .join(answers, named, "left").withColumnsRenamed({"turn": "call_turn", "place": "call_place"}))
    links.write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    def position(turn, depth, place, kind):
        return F.struct(turn.cast("int").alias("turn"), depth.cast("int").alias("depth"), place.cast("int").alias("place"), F.lit(kind).alias("kind"))

    is_first = (F.col("turn").eqNullSafe(F.col("call_turn"))) & (F.col("place") == F.col("call_place")) & (F.col("message") == F.col("first_message"))
    placed_calls = calls.join(links, named, "left").select(
        "conv_id", "turn", F.when(is_first, position(F.col("at.turn"), F.col("at.depth"), F.col("place"), 1))
        .otherwise(position(F.col("turn"), F.lit(0), F.col("place"), 1)).alias("position"), "call_id",
        F.when(F.col("first_message").isNull(), "unanswered").when(~is_first, "repeated").when(F.col("cyclic"), "cyclic")
        .when(F.col("answer").isNull(), "unanswered").otherwise("answered").alias("status"), "valid", "message")
    none = F.lit(None).cast("boolean").alias("valid")
    answer = (F.col("turn").eqNullSafe(F.col("answer.turn"))) & (F.col("message") == F.col("answer.message"))
    results = written.where("role = 'tool'").join(links, named, "left").select(
        "conv_id", "turn", F.when(answer, position(F.col("at.turn"), F.col("at.depth"), F.col("call_place"), 2))
        .otherwise(position(F.greatest("turn", "at.turn"), F.coalesce("at.depth", F.lit(0)), F.coalesce("call_place", F.lit(0)), 3)).alias("position"), "call_id",
        F.when(F.col("first_message").isNull(), "orphan").when(answer, "result").otherwise("repeated").alias("status"), none, "message")
    plain = written.where("role is null or role <> 'tool'").select(
        "conv_id", "turn", position(F.col("turn"), F.lit(0), F.lit(-1), 0).alias("position"), F.lit(None).cast("string").alias("call_id"),
        F.lit("message").alias("status"), none, "message")
    return plain.unionByName(placed_calls).unionByName(results)
