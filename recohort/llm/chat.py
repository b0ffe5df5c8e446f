"""Formatting conversations with tool calls as canonical JSON, with built-in functions only.

A logged message has a ``conv_id``, a ``turn``, a ``role`` and a ``text``, and may have

* ``tool_calls``: a JSON array of calls, each with an ``id``, the tool's ``name``, its ``arguments``
  as an object or as JSON text, and in ``depends_on`` the ids of the calls whose results it needs;
* ``tool_call_id``: the id of the call whose result its text is.

Calls and results are hash-joined by conversation and id. A message's calls are put in topological
order, and each result moves to right after its call, wherever it was logged. Canonical JSON has
sorted keys at every depth and no white space, so equal conversations give equal bytes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.llm.tool_schemas import Schema, call_violations, flag_violation
from recohort.operators.joins import splittable_join, union_by_name
from recohort.sources.scratch import stage

ROLES = ("system", "user", "assistant", "tool")

_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_CALL_KEY = ["chat", "id"]
_MAX_TURN = 2**63 - 1


def _to_json_object(**fields: Column | str) -> Column:
    named = [part for name in sorted(fields) for part in (F.lit(name), fields[name])]
    return F.to_json(F.named_struct(*named), {"ignoreNullFields": "true"})


def _normalize_messages(turns: DataFrame) -> DataFrame:
    """Messages by ``chat`` and ``place``, which are never null and leave no ties but repeats."""
    optional = [
        (F.col(name) if name in turns.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in ("tool_calls", "tool_call_id")
    ]
    content = F.coalesce("text", F.lit("")).alias("content")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn")
    message = F.xxhash64("role", "content", "tool_calls", "tool_call_id").alias(
        "message"
    )
    calls = F.from_json("tool_calls", _TOOL_CALLS_SCHEMA)
    problems = F.concat(
        flag_violation(F.isnull("turn"), "missing_turn"),
        flag_violation(F.isnull("role") | ~F.col("role").isin(*ROLES), "unknown_role"),
        flag_violation(F.isnotnull("tool_calls") & F.isnull(calls), "malformed_calls"),
    )
    return turns.select("conv_id", "turn", "role", content, *optional).select(
        F.struct("conv_id").alias("chat"),
        F.struct(turn, message).alias("place"),
        "role",
        "content",
        calls.alias("calls"),
        F.col("tool_call_id").alias("id"),
        (F.isnotnull("tool_call_id") | F.col("role").eqNullSafe("tool")).alias(
            "is_result"
        ),
        problems.alias("problems"),
    )


def _topological_sort(calls: Column) -> Column:
    """Kahn's algorithm: the calls ``placed`` layer by layer, and those ``waiting`` on a cycle."""

    def place_layer(state: Column, _: Column) -> Column:
        def blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~blocked(call))
        placed = F.concat(state["placed"], ready)
        waiting = F.filter(state["waiting"], blocked)
        return F.struct(placed.alias("placed"), waiting.alias("waiting"))

    start = F.struct(F.slice(calls, 1, 0).alias("placed"), calls.alias("waiting"))
    return F.aggregate(calls, start, place_layer)


def _explode_tool_calls(messages: DataFrame) -> DataFrame:
    """One row per call. Its ``step`` leaves room after the message's text and for its result."""
    ordered = messages.select(
        "chat", "place", _topological_sort(F.col("calls")).alias("order")
    )
    each = F.posexplode(F.concat("order.placed", "order.waiting")).alias(
        "index", "call"
    )
    calls = ordered.select(
        "chat", "place", F.size("order.placed").alias("placed"), each
    )
    step = 2 * F.col("index") + 1
    cyclic = F.col("index") >= F.col("placed")
    return calls.select(
        "chat", "place", step.alias("step"), cyclic.alias("cyclic"), "call.*"
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Per id, its first ``call`` and the place of its first result as ``answer``."""
    named = calls.filter(F.isnotnull("id")).groupBy(*_CALL_KEY)
    first_calls = named.agg(F.min(F.struct("place", "step", "name")).alias("call"))
    first_results = results.groupBy(*_CALL_KEY).agg(F.min("place").alias("answer"))
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _select_entries(
    rows: DataFrame, json: Column, *problems: Column | str
) -> DataFrame:
    found = F.concat(*problems).alias("problems")
    return rows.select("chat", "place", "step", json.alias("json"), found)


def _text_entries(messages: DataFrame) -> DataFrame:
    only_calls = (F.col("content") == "") & (F.array_size("calls") > 0)
    json = F.when(only_calls, None).otherwise(
        _to_json_object(role="role", content="content")
    )
    return _select_entries(messages.withColumn("step", F.lit(0)), json, "problems")


def _call_entries(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    linked = splittable_join(calls, links, _CALL_KEY, "left")
    parsed = linked.withColumn(
        "parsed", F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    )
    arguments = F.coalesce("parsed", F.col("arguments").cast("variant")).alias(
        "arguments"
    )
    is_first = (F.col("place") == F.col("call.place")) & (
        F.col("step") == F.col("call.step")
    )
    return _select_entries(
        parsed,
        _to_json_object(
            role=F.lit("assistant"),
            tool_calls=F.array(F.struct(arguments, "id", "name")),
        ),
        flag_violation(F.col("cyclic"), "cyclic_dependency"),
        flag_violation(~is_first, "reused_call_id"),
        flag_violation(F.isnull("answer"), "unanswered_call"),
        call_violations(F.col("name"), F.col("parsed"), tools),
    )


def _result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    answers = F.col("place").eqNullSafe(F.col("answer"))
    moved = splittable_join(results, links, _CALL_KEY, "left").withColumns(
        {
            "answers": answers,
            "place": F.when(answers, F.col("call.place")).otherwise(F.col("place")),
            "step": F.when(answers, F.col("call.step") + 1).otherwise(0),
        }
    )
    return _select_entries(
        moved,
        _to_json_object(
            role=F.lit("tool"), content="content", name="call.name", tool_call_id="id"
        ),
        "problems",
        flag_violation(F.isnull("call"), "orphan_result"),
        flag_violation(F.isnotnull("call") & ~F.col("answers"), "repeated_result"),
    )


def _dependency_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    needs = calls.select("chat", "place", F.explode("depends_on").alias("id"))
    unmet = splittable_join(needs, links, _CALL_KEY, "left").withColumn(
        "step", F.lit(0)
    )
    unmet = unmet.filter(F.isnull("call") | (F.col("call.place") > F.col("place")))
    return _select_entries(unmet, F.lit(None), F.array(F.lit("unmet_dependency")))


def _assign_parts_and_shards(
    entries: DataFrame, messages: DataFrame, part_turns: int
) -> DataFrame:
    """Add the ``part`` and ``shard`` that keep every group of entries small and in order."""
    block = F.expr(f"place.turn div {part_turns:d}")
    sizes = messages.groupBy("chat", block.alias("block")).count()
    crowded = stage(sizes.filter(F.col("count") > 2 * part_turns), "crowded_turns")
    sized = splittable_join(
        entries.withColumn("block", block), crowded, ["chat", "block"], "left"
    )
    part = F.struct(
        "block", F.when(F.isnotnull("count"), F.col("place.turn")).alias("turn")
    )
    shard = F.floor(
        (F.col("place.message") / 2.0**64 + 0.5) * F.col("count") / part_turns
    )
    return sized.withColumns({"part": part, "shard": F.coalesce(shard, F.lit(0))})


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], part_turns: int = 1000
) -> DataFrame:
    """One row per conversation, with its messages as canonical ``json``.

    ``tools`` has the JSON Schema of each tool's arguments. The other columns are ``conv_id``,
    ``first_turn``, ``shard``, ``n_messages``, ``n_calls``, the sorted ``problems``, and whether
    there are none as ``valid``. A message with a problem is kept where it was logged.

    So that no row is unbounded, a conversation starts a new row every ``part_turns`` turns, and a
    turn number that very many messages share is cut into shards. Its rows read in the order of
    ``first_turn`` and ``shard``.

    A null text is empty, null turns come last, and null ids form one conversation. Messages of one
    turn follow a hash of their content, and a repeated row counts once. Other columns are ignored.
    """
    messages = _normalize_messages(turns)
    results = messages.filter("is_result")
    calls = stage(_explode_tool_calls(messages), "tool_calls")
    links = stage(_links(calls, results), "tool_links")
    entries = union_by_name(
        [
            _text_entries(messages.filter("not is_result")),
            _call_entries(calls, links, tools),
            _result_entries(results, links),
            _dependency_entries(calls, links),
        ]
    )
    in_order = F.sort_array(
        F.collect_set(F.struct("place", "step", "json", "problems"))
    )
    parts = _assign_parts_and_shards(entries, messages, part_turns).groupBy(
        "chat", "part", "shard"
    )

    texts = F.array_compact("entries.json")
    problems = F.sort_array(F.array_distinct(F.flatten("entries.problems")))
    return parts.agg(in_order.alias("entries")).select(
        "chat.conv_id",
        F.nullif(F.col("entries")[0]["place"]["turn"], F.lit(_MAX_TURN)).alias(
            "first_turn"
        ),
        "shard",
        F.size(texts).alias("n_messages"),
        F.size(F.filter("entries.step", lambda step: step % 2 == 1)).alias("n_calls"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        F.concat(F.lit('{"messages":['), F.array_join(texts, ","), F.lit("]}")).alias(
            "json"
        ),
    )
