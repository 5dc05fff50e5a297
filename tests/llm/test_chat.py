"""All chat turns and tools in this file are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from raintide.llm import chat
from raintide.llm.tool_calls import (
    canonical_json,
    conforms_to_schema,
    parse_message,
    check_schema_supported,
)
from tests.llm.corpus import table, collect_tuples

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 2,
        },
        "unit": {"enum": ["m", 1]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"add": ADD_TOOL_SCHEMA, "any": {"type": "object"}}


def build_tool_calls_json(**dependencies: str) -> str:
    return json.dumps(
        [
            {"id": k, "name": "any", "depends_on": list(v)}
            for k, v in dependencies.items()
        ]
    )


def result(call_id: str, content: object = "ok") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def test_validates_arguments_against_schema():
    assert conforms_to_schema({"terms": [0, 2], "unit": 1}, ADD_TOOL_SCHEMA)
    invalid_args = [
        {},
        [],
        {"terms": [-1]},
        {"terms": [1.5]},
        {"terms": [True]},
        {"terms": [1, 2, 3]},
    ]
    invalid_args += [
        {"terms": [], "unit": True},
        {"terms": [], "other": 1},
        {"terms": None},
    ]
    assert not any(
        conforms_to_schema(arguments, ADD_TOOL_SCHEMA) for arguments in invalid_args
    )
    with pytest.raises(ValueError, match="prefixItems"):
        check_schema_supported({"items": {"prefixItems": []}})


def test_enforces_schema_composition_and_recursive_refs():
    child_schema = {"anyOf": [{"$ref": "#/$defs/Node"}, {"type": "null"}]}
    node_schema = {
        "type": "object",
        "properties": {"kind": {"const": "node"}, "next": child_schema},
    }
    schema = {"$ref": "#/$defs/Node", "$defs": {"Node": node_schema}}
    check_schema_supported(schema)
    assert conforms_to_schema({"kind": "node", "next": {"next": None}}, schema)
    assert not any(
        conforms_to_schema(v, schema)
        for v in [None, {"next": 1}, {"next": {"kind": "leaf"}}]
    )

    bounds = [{"minimum": 2}, {"maximum": 4}]
    assert [conforms_to_schema(n, {"oneOf": bounds}) for n in (1, 3, 5)] == [
        True,
        False,
        True,
    ]
    assert [conforms_to_schema(n, {"allOf": bounds}) for n in (1, 3, 5)] == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "schema",
    [
        {"type": "str"},
        {"$ref": "#/$defs/Gone"},
        {"$defs": {"A": {"anyOf": [{"if": {}}]}}},
    ],
)
def test_rejects_invalid_schema_before_any_task_runs(schema):
    with pytest.raises(ValueError):
        check_schema_supported(schema)


def test_integral_number_matches_float_enum_value():
    tool_schemas = {"speed": {"properties": {"factor": {"enum": [0.5, 1.0]}}}}
    call = '{"id": "a", "name": "speed", "arguments": {"factor": 1.0}}'
    assert [
        event.problems for event in parse_message("tool_call", call, tool_schemas)
    ] == [[]]


def test_equivalent_calls_have_same_canonical_json():
    plain_call = '{"name": "add", "id": "\\u00e9", "arguments": {"unit": "m", "terms": [1.0, 2e0]}}'
    double_encoded_call = json.dumps(
        [{"id": "é", "name": "add", "arguments": '{"terms":[1,2], "unit":"m"}'}]
    )
    (event,) = parse_message("tool_call", plain_call, TOOL_SCHEMAS)
    assert (
        parse_message("tool_call", double_encoded_call, TOOL_SCHEMAS) == [event]
        and not event.problems
    )
    assert event.json == (
        '{"arguments":{"terms":[1,2],"unit":"m"},"depends_on":[],"id":"é","name":"add",'
        '"role":"tool_call"}'
    )


def test_sorts_calls_topologically_with_cycles_last():
    events = parse_message(
        "tool_call",
        build_tool_calls_json(a="bc", x="y", b="c", y="x", c="z", d=""),
        TOOL_SCHEMAS,
    )
    assert [event.call_id for event in events] == list("cbadxy")
    assert [event.problems for event in events] == [[]] * 4 + [["dependency_cycle"]] * 2
    assert events[0].needs == ("z",)


@pytest.mark.parametrize("role", ["tool_call", "tool"])
def test_malformed_tool_messages_fall_back_to_plain_messages(role):
    malformed_texts = [
        None,
        "",
        "{",
        "[]",
        "[1]",
        "[" * 10**5,
        result("a", float("nan")),
        result("\ud800"),
    ]
    for text in malformed_texts:
        (event,) = parse_message(role, text, TOOL_SCHEMAS)
        assert (event.kind, event.problems) == ("message", ["malformed"])


def test_orders_results_after_calls_and_flags_problems(spark):
    rows = [
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, 1, "tool_call", build_tool_calls_json(b="a", a="")),
        (1, 2, "tool", result("b")),
        (1, 3, "tool", result("a")),
        (1, 4, "tool", result("a", "again")),
        (1, 5, "tool_call", build_tool_calls_json(c="b", d="e", a="")),
        (1, 6, "tool_call", '{"id": "e", "name": "add"}'),
        (1, None, None, "x" * 2**21),
        (2, 0, "tool", result("a")),
        (None, 1, "tool_call", '{"id": "a", "name": "gone"}'),
        (None, 0, "tool", result("a")),
    ]
    input_df = table(spark, rows[::-1], MESSAGES_SCHEMA).withColumns(
        {"events": F.lit(1), "kind": F.lit(2)}
    )
    events_df = chat.link_tool_calls(input_df, TOOL_SCHEMAS).orderBy(
        "conv_id", "position"
    )
    assert collect_tuples(
        events_df, "conv_id", "position", "kind", "call_id", "problems"
    ) == [
        (None, 0, "call", "a", ["unknown_tool"]),
        (None, 1, "result", "a", []),
        (1, 0, "message", None, []),
        (1, 1, "call", "a", []),
        (1, 2, "result", "a", []),
        (1, 3, "call", "b", []),
        (1, 4, "result", "b", []),
        (1, 5, "result", "a", ["duplicate_result"]),
        (1, 6, "call", "c", ["unanswered_call"]),
        (1, 7, "call", "d", ["unanswered_call", "unknown_dependency"]),
        (1, 8, "call", "a", ["duplicate_call"]),
        (1, 9, "call", "e", ["invalid_arguments", "unanswered_call"]),
        (1, 10, "message", None, ["missing_role"]),
        (2, 0, "result", "a", ["orphan_result"]),
    ]


def test_splits_long_conversation_into_bounded_parts_without_data_loss(spark):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(500)]
    events_df = chat.link_tool_calls(
        table(spark, rows[::-1], MESSAGES_SCHEMA), TOOL_SCHEMAS
    )
    parts = [
        row.transcript
        for row in chat.build_transcripts(events_df, 999).orderBy("part").collect()
    ]
    assert all(
        len(part) < 1100 and part == canonical_json(json.loads(part)) for part in parts
    )
    assert [m["content"] for part in parts for m in json.loads(part)] == [
        row[3] for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.build_transcripts(
            chat.link_tool_calls(table(spark, [], MESSAGES_SCHEMA), TOOL_SCHEMAS)
        ).count()
        == 0
    )
