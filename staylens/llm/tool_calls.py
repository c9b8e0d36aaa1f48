"""Linking the tool calls of conversations with their results.

Calls and results meet by conversation and call id in a hash join.  A call may
name the call whose result it builds on; its ``level`` is the number of such
steps before it, so ordering a conversation by ``level, turn, call_id`` puts
every call after all it depends on, and each result stands with its call.
Levels come from pointer jumping: every round doubles the distance a call
looks back, so a chain of a thousand calls takes ten joins.

Arguments are checked against the tool's declared parameters and written as
canonical JSON: keys in order at every depth, no white space.

Defined results: of several rows with one call id the one of the earliest turn
counts (then by name and arguments), and likewise for results; calls without
a conversation or an id, and results without a call, are left out; a null,
broken or non-object argument text is the error ``arguments``; an unknown tool
is the error ``tool``; a call that builds on an absent call is at level 0 with
the error ``after``; calls in or behind a circle have a null level and the
error ``circle``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import stored

_KEY = ["conv_id", "call_id"]


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level, after_known`` of the calls that name a call
    before them (``after_id``); all others are at level 0."""
    known = calls.select("conv_id", F.col("call_id").alias("after_id"), F.lit(True).alias("after_known"))
    linked = calls.where("after_id is not null").select(*_KEY, "after_id").join(known, ["conv_id", "after_id"], "left")
    # back: the call up to which the level is counted, null once that is a start.
    state = stored(
        linked.select(
            *_KEY,
            F.when(F.col("after_known"), F.col("after_id")).alias("back"),
            F.when(F.col("after_known"), 1).otherwise(0).alias("level"),
            F.coalesce("after_known", F.lit(False)).alias("after_known"),
        )
    )
    waiting, before = state.where("back is not null").count(), None
    while waiting and waiting != before:
        ahead = state.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("level").alias("more"))
        moved = (
            state.where("back is not null")
            .join(ahead, ["conv_id", "back"], "left")
            .select(*_KEY, F.col("further").alias("back"), F.expr("level + coalesce(more, 0) as level"), "after_known")
        )
        state = stored(moved.unionByName(state.where("back is null")))
        before, waiting = waiting, state.where("back is not null").count()
    # A round in which no call reaches a start leaves only circles.
    return state.select(*_KEY, F.when(F.col("back").isNull(), F.col("level")).alias("level"), "after_known")


def _json_kind(value: str) -> str:
    """SQL for the JSON type of a variant."""
    kind = f"schema_of_variant({value})"
    return (
        f"case when {kind} = 'STRING' then 'string' when {kind} = 'BOOLEAN' then 'boolean' when {kind} = 'VOID' then 'null' "
        f"when {kind} like 'ARRAY%' then 'array' when {kind} like 'OBJECT%' then 'object' "
        f"when {kind} rlike '^(BIGINT|DECIMAL.[0-9]+,0.)$' then 'integer' else 'number' end"
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, call_id, level, turn, name, answered,
    errors`` (sorted) and ``record``, the canonical JSON of the call with its result.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON text) and
    ``after_id``; ``results`` has ``conv_id, call_id, turn, content``; ``tools``
    one row per parameter, ``name, parameter, type`` (a JSON type) and
    ``required``, or one row with a null parameter for a tool without any.
    """
    own = ["turn", "name", "arguments", "after_id"]
    keyed = calls.where("conv_id is not null and call_id is not null")
    once = keyed.groupBy(*_KEY).agg(F.min(F.struct(*own)).alias("c"))
    once = stored(once.select(*_KEY, *[F.col(f"c.{x}").alias(x) for x in own]))
    answers = results.groupBy(*_KEY).agg(F.min(F.struct("turn", "content")).alias("r"), F.lit(True).alias("answered"))
    declared = tools.where("name is not null").groupBy("name").agg(
        F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))).alias("declared")
    )
    parsed = once.withColumn("json", F.expr("try_parse_json(arguments)"))
    parsed = parsed.withColumn("given", F.expr("try_cast(json as map<string, variant>)"))
    joined = parsed.join(declared, "name", "left").join(answers, _KEY, "left").join(levels(once), _KEY, "left")
    fits = f"(p.type = {_json_kind('given[p.parameter]')} or p.type = 'number' and {_json_kind('given[p.parameter]')} = 'integer')"
    errors = F.expr(
        f"""array_sort(concat(
            if(given is null, array('arguments'), array()),
            if(declared is null, array('tool'), array()),
            if(not after_known, array('after'), array()),
            if(after_known and level is null, array('circle'), array()),
            if(given is null or declared is null, array(), concat(
                transform(filter(declared, p -> p.required and not map_contains_key(given, p.parameter)),
                          p -> concat('missing ', p.parameter)),
                transform(filter(declared, p -> map_contains_key(given, p.parameter) and not {fits}),
                          p -> concat('type ', p.parameter)),
                transform(filter(map_keys(given), k -> not exists(declared, p -> p.parameter = k)),
                          k -> concat('unknown ', k))))))"""
    )
    record = F.struct(
        F.col("json").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("r.content").alias("result")
    )
    return joined.select(
        *_KEY,
        F.when(F.col("after_known").isNull(), 0).otherwise(F.col("level")).alias("level"),
        "turn",
        "name",
        F.coalesce("answered", F.lit(False)).alias("answered"),
        errors.alias("errors"),
        F.to_json(record).alias("record"),
    )
