"""Chats with tool calls as canonical JSON lines in an order that respects what each message needs.

Results are joined to their calls by conversation and call id.  A call may wait
for another call's result; its place in the chat is then after that result, even if
it arrived earlier.  Arguments are checked against the tool's parameters.  Every message
becomes one line of JSON with sorted keys and no blanks, so a conversation of any
length never has to fit one task.  All of it is column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

KEY = ["conv_id", "call_id"]


def _places(calls: DataFrame) -> DataFrame:
    """For each call: ``ready``, the turn by which all it waits for is there; ``depth`` in its chain; ``circular``.

    Each round doubles how far every call looks up its chain.  Calls that still look
    up after as many rounds as the number of calls allows wait for themselves.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("exists"))
    chain = materialize(
        calls.select(*KEY, "turn", F.col("waits_for").alias("up"), F.greatest("turn", "answered").alias("done"))
        .join(known, ["conv_id", "up"], "left")
        .select(*KEY, "turn", F.when(F.col("exists"), F.col("up")).alias("up"), "done", F.lit(None).cast("long").alias("before"),
                F.when(F.col("exists"), 1).otherwise(0).alias("depth"))
    )
    for _ in range(chain.count().bit_length()):
        if not chain.where("up is not null").limit(1).count():
            break
        above = chain.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("done").alias("d"), F.col("depth").alias("more"))
        chain = materialize(chain.join(above, ["conv_id", "up"], "left").select(
            *KEY, "turn", F.col("next").alias("up"), F.greatest("done", "d").alias("done"), F.greatest("before", "d").alias("before"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
    return chain.select(*KEY, F.greatest("turn", "before").alias("ready"), "depth", F.col("up").isNotNull().alias("circular"))


def _kind(value: Column) -> Column:
    """JSON type of a variant."""
    name = F.schema_of_variant(value)
    return (
        F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean").when(name == "BIGINT", "integer").when(name == "VOID", "null").otherwise("number")
    )


def _faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments: not an object, missing, unknown or of another type."""
    given = F.map_keys(arguments)
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["name"]))
    unknown = F.filter(given, lambda k: ~F.exists(parameters, lambda p: p["name"] == k))

    def wrong(p: Column) -> Column:
        kind = _kind(F.element_at(arguments, p["name"]))
        return F.array_contains(given, p["name"]) & (kind != p["type"]) & ~((kind == "integer") & (p["type"] == "number"))

    def said(what: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.concat(F.lit(what), n))

    def names(found: Column) -> Column:
        return F.transform(found, lambda p: p["name"])

    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("not an object")))
        .otherwise(F.array_sort(F.concat(said("missing ", names(missing)), said("unknown ", unknown), said("type of ", names(F.filter(parameters, wrong))))))
    )


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: conv_id, turn, place (sort by it within a conversation), call_id, faults, json.

    ``messages``: conv_id, turn, role, text, call_id, name, arguments (JSON), waits_for.  A row
    with a name is a call, any other with a call_id a result.  ``tools``: name, parameters
    (array of name, type, required).  Of calls that repeat an id in a conversation the first
    counts for results.  A result without a call and a call without a result say so in
    ``faults``, as does a circle of waiting calls, which then keep their own turns.
    Null texts and ids are left out of the JSON.  Arguments that are not valid JSON stand there
    as a string, as they were sent.
    """
    fields = ["conv_id", "turn", "role", "text", "call_id", "name", "arguments", "waits_for"]
    messages = messages.select(*fields)
    linked = messages.where("call_id is not null and conv_id is not null")
    answers = linked.where("name is null").groupBy(*KEY).agg(F.min("turn").alias("answered"))
    first = linked.where("name is not null").groupBy(*KEY).agg(
        F.min(F.struct(F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "waits_for")).alias("call"))
    calls = first.join(answers.hint("shuffle_hash"), KEY, "left").select(*KEY, "call.turn", "call.waits_for", "answered")
    places = calls.join(_places(calls), KEY).select(*KEY, "answered", "ready", "depth", "circular")
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))

    is_call = F.col("name").isNotNull()
    is_result = F.col("name").isNull() & F.col("call_id").isNotNull()
    parsed = F.from_json("arguments", "map<string,variant>")
    none = F.array().cast("array<string>")
    link = (
        F.when(is_call & F.col("answered").isNull(), F.array(F.lit("no result")))
        .when(is_result & F.col("depth").isNull(), F.array(F.lit("no call"))).otherwise(none)
    )
    circle = F.when(F.col("circular"), F.array(F.lit("circular"))).otherwise(none)
    turn = F.coalesce("turn", F.lit(0)).cast("long")
    ready = F.when(F.col("circular"), turn).otherwise(F.greatest(turn, "ready"))
    place = F.struct(
        ready.alias("turn"), F.when(F.col("circular"), 0).otherwise(F.coalesce("depth", F.lit(0))).alias("depth"),
        is_result.cast("int").alias("result"), turn.alias("arrived"))
    # A variant of a string holds what could not be parsed as it was sent.
    given = F.coalesce(
        F.try_parse_json("arguments"), F.when(F.col("arguments").isNotNull(), F.to_variant_object(F.array("arguments")).cast("array<variant>")[0]))
    line = F.to_json(F.struct(
        given.alias("arguments"), F.col("text").alias("content"), F.col("call_id").alias("id"), "name", "role"))
    return (
        messages.join(places, KEY, "left").join(known, "name", "left")
        .select("conv_id", "turn", place.alias("place"), "call_id",
                F.concat(link, circle, F.when(is_call, _faults(parsed, F.col("parameters"))).otherwise(none)).alias("faults"), line.alias("json"))
    )
