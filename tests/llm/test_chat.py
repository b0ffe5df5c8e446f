"""Test tool call linking, ordering, validation and serialisation. All chat turns are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from recohort.llm.chat import format_conversations
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_dataframe, physical_plan

TURN_SCHEMA = "conv_id string, turn long, role string, text string, tool_calls string, tool_call_id string"
STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": {"type": "string"},
}
TOOLS = {
    "ping": {},
    "route": {
        "type": "object",
        "properties": {
            "stops": {"type": "array", "items": STOP_SCHEMA},
            "seats": {"type": "integer", "minimum": 1, "maximum": 9},
            "mode": {"enum": ["rail", "road", None]},
            "note": {"type": ["string", "null"]},
        },
        "required": ["stops"],
        "additionalProperties": False,
    },
}

ARGUMENT_CASES = {
    '{"stops": [{"city": "A"}], "seats": 2.0, "mode": null, "note": null}': [],
    "{}": ["missing_argument:route.stops"],
    "[]": ["wrong_type:route"],
    '{"stops": null}': ["wrong_type:route.stops"],
    '{"stops": [{}]}': ["missing_argument:route.stops[].city"],
    '{"stops": [{"city": 1}]}': ["wrong_type:route.stops[].*"],
    '{"stops": [], "seats": "2"}': ["wrong_type:route.seats"],
    '{"stops": [], "seats": 9.5}': [
        "out_of_range:route.seats",
        "wrong_type:route.seats",
    ],
    '{"stops": [], "mode": "air"}': ["not_allowed:route.mode"],
    '{"stops": [], "pets": 1}': ["unexpected_argument:route"],
    '{"stops": [': ["malformed_arguments"],
}


def message_turn(turn: int | None, role: str | None, text: str | None) -> tuple:
    return turn, role, text, None, None


def call(
    call_id: str, *depends_on: str, name: str = "ping", arguments: object = None
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def tool_call_turn(turn: int, *calls: dict, text: str | None = None) -> tuple:
    return turn, "assistant", text, json.dumps(calls), None


def answer(turn: int, call_id: str | None, text: str = "ok") -> tuple:
    return turn, "tool", text, None, call_id


def random_call_graph() -> list[dict]:
    rng = Random(1)
    calls = [
        call(f"c{n}", *[f"c{m}" for m in range(n) if rng.random() < 0.15])
        for n in range(30)
    ]
    return rng.sample(calls, len(calls))


INVALID_CONVERSATIONS = {
    "cyclic_dependency": [
        tool_call_turn(0, call("a", "b"), call("b", "a")),
        answer(1, "a"),
        answer(2, "b"),
    ],
    "unmet_dependency": [tool_call_turn(0, call("a", "nowhere")), answer(1, "a")],
    "unanswered_call": [tool_call_turn(0, call("a"))],
    "orphan_result": [answer(0, "a"), answer(1, None)],
    "repeated_result": [tool_call_turn(0, call("a")), answer(1, "a"), answer(2, "a")],
    "reused_call_id": [
        tool_call_turn(0, call("a")),
        answer(1, "a"),
        tool_call_turn(2, call("a")),
    ],
    "unknown_tool": [tool_call_turn(0, call("a", name="other")), answer(1, "a")],
    "malformed_calls": [(0, "assistant", "", "[{", None)],
    "unknown_role": [message_turn(0, None, None), message_turn(1, "narrator", "x")],
    "missing_turn": [
        message_turn(None, "user", "last"),
        message_turn(5, "user", "first"),
    ],
}
CONVERSATIONS = {
    **INVALID_CONVERSATIONS,
    **{
        text: [
            tool_call_turn(0, call("a", name="route", arguments=text)),
            answer(1, "a"),
        ]
        for text in ARGUMENT_CASES
    },
    "worked": [
        message_turn(4, "assistant", "Done."),
        answer(0, "b", "second"),
        message_turn(1, "user", 'Plan "é"\n'),
        message_turn(1, "user", 'Plan "é"\n'),
        tool_call_turn(
            2,
            call("b", "a"),
            call("a", name="route", arguments={"stops": [], "seats": 1}),
            text="Wait.",
        ),
        answer(3, "a", "first"),
    ],
    "graph": [
        tool_call_turn(0, *random_call_graph()),
        *[answer(1, f"c{n}") for n in range(30)],
    ],
    "long": [message_turn(turn, "user", str(turn)) for turn in range(120)],
    "crowded": [
        message_turn(0, "user", "first"),
        *[message_turn(1, "user", str(n)) for n in range(400)],
        message_turn(2, "user", "last"),
    ],
    None: [message_turn(0, "user", "x" * 1_000_000), message_turn(1, "assistant", "")],
}


@pytest.fixture(scope="module")
def formatted(spark) -> dict[str | None, list]:
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in CONVERSATIONS.items()
        for turn in conv_turns
    ]
    result_df = format_conversations(
        with_conflicting_columns(make_dataframe(spark, turns, TURN_SCHEMA)),
        TOOLS,
        part_turns=50,
    )
    assert "Python" not in physical_plan(result_df)
    rows = sorted(
        result_df.collect(),
        key=lambda row: (row.first_turn is None, row.first_turn, row.shard),
    )
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def messages(parts: list) -> list[dict]:
    return [message for part in parts for message in json.loads(part.json)["messages"]]


def test_formats_example_conversation(formatted):
    (row,) = formatted["worked"]
    route_call = {"id": "a", "name": "route", "arguments": {"seats": 1, "stops": []}}
    assert (row.n_messages, row.n_calls, row.problems, row.valid) == (7, 2, [], True)
    assert messages([row]) == [
        {"role": "user", "content": 'Plan "é"\n'},
        {"role": "assistant", "content": "Wait."},
        {"role": "assistant", "tool_calls": [route_call]},
        {"role": "tool", "content": "first", "name": "route", "tool_call_id": "a"},
        {
            "role": "assistant",
            "tool_calls": [{"id": "b", "name": "ping", "arguments": {}}],
        },
        {"role": "tool", "content": "second", "name": "ping", "tool_call_id": "b"},
        {"role": "assistant", "content": "Done."},
    ]


def test_all_json_is_canonical(formatted):
    for row in (row for parts in formatted.values() for row in parts):
        json_options = {
            "sort_keys": True,
            "separators": (",", ":"),
            "ensure_ascii": False,
        }
        assert row.json == json.dumps(json.loads(row.json), **json_options)


def test_calls_are_ordered_after_their_dependencies(formatted):
    actual = messages(formatted["graph"])
    order = [message["tool_calls"][0]["id"] for message in actual[::2]]
    assert (
        order == [message["tool_call_id"] for message in actual[1::2]]
        and len(order) == 30
    )
    for tool_call in random_call_graph():
        assert all(
            order.index(dependency) < order.index(tool_call["id"])
            for dependency in tool_call["depends_on"]
        )


@pytest.mark.parametrize("arguments", ARGUMENT_CASES)
def test_validates_arguments_against_schema(formatted, arguments):
    (row,) = formatted[arguments]
    assert (row.problems, row.valid) == (
        ARGUMENT_CASES[arguments],
        not ARGUMENT_CASES[arguments],
    )


@pytest.mark.parametrize("fault", INVALID_CONVERSATIONS)
def test_reports_validation_error_without_dropping_messages(formatted, fault):
    assert [problem for part in formatted[fault] for problem in part.problems] == [
        fault
    ]
    assert len(messages(formatted[fault])) >= len(INVALID_CONVERSATIONS[fault])


def test_splits_long_conversations_and_preserves_order(formatted):
    assert [part.n_messages for part in formatted["long"]] == [50, 50, 20]
    assert [message["content"] for message in messages(formatted["long"])] == list(
        map(str, range(120))
    )
    first, *tied, last = (
        message["content"] for message in messages(formatted["crowded"])
    )
    assert (first, sorted(map(int, tied)), last) == ("first", list(range(400)), "last")
    assert max(part.n_messages for part in formatted["crowded"]) < 100


def test_null_ids_form_one_conversation_without_truncation(formatted):
    assert [len(message["content"]) for message in messages(formatted[None])] == [
        1_000_000,
        0,
    ]


def test_accepts_empty_input_without_tool_columns_and_rejects_unsupported_schema(spark):
    turns_df = make_dataframe(spark, [], TURN_SCHEMA).drop("tool_calls", "tool_call_id")
    assert format_conversations(turns_df, {}).collect() == []
    with pytest.raises(ValueError, match="oneOf"):
        format_conversations(turns_df, {"ping": {"oneOf": []}})
