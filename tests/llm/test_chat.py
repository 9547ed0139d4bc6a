"""Tests for chat formatting and tool call linking. All test data is synthetic."""

import json
import random
from functools import cache

import pytest
from pyspark.sql.functions import col, explode, lit, parse_json

from remitscope.llm.chat import format_conversations, link_tool_calls
from remitscope.llm.tool_schemas import matches_schema
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, with_conflicting_columns

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CALLS_SCHEMA = (
    "conv_id bigint, turn bigint, call_id string, name string, arguments string, "
    "depends_on array<string>"
)
VALID_CALL = ("add", '{"x": 1}')


def run_link_tool_calls(spark, calls, results):
    calls = with_conflicting_columns(
        spark.createDataFrame(calls, CALLS_SCHEMA), "content level call"
    )
    results = spark.createDataFrame(
        results, "conv_id bigint, call_id string, content string"
    )
    return link_tool_calls(
        calls, with_conflicting_columns(results, "turn name result"), TOOLS
    )


def test_validates_values_against_json_schema(spark):
    cases = [
        ({"type": "integer"}, ["1", "-2.0", "1e3"], ["1.5", '"1"', "true", "null"]),
        ({"type": ["string", "null"]}, ['"a"', "null"], ["0", "[]", "{}", "false"]),
        (
            {"enum": ["a", 1, {"b": None}]},
            ['"a"', "1.0", '{ "b": null}'],
            ['"1"', "true", "null"],
        ),
        ({"minimum": 1, "maximum": 2}, ["1", "2", '"9"'], ["0.9", "3"]),
        ({"maxLength": 2, "pattern": "^é"}, ['"éé"', "123"], ['"ééé"', '"a"']),
        (
            {"items": {"type": "boolean"}, "minItems": 1},
            ["[true]", "{}"],
            ["[]", "[true, null]"],
        ),
        (
            {"properties": {"a.b": TOOLS["add"]}, "additionalProperties": False},
            ["{}", '{"a.b": {"x": 1, "y": 2}}'],
            ['{"a.b": {}}', '{"a.b": null}', '{"a.b": {"x": null}}', '{"c": 1}'],
        ),
    ]
    for schema, valid, invalid in cases:
        values = spark.range(1).select(explode(lit(valid + invalid)).alias("text"))
        matched = values.filter(matches_schema(parse_json("text"), schema))
        assert [text for (text,) in matched.collect()] == valid
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(col("value"), {"oneOf": []})


def test_reports_validation_errors_without_dropping_calls(spark):
    calls = [
        *[(1, 1, "twice", *VALID_CALL, None)] * 2,
        (1, 1, "torn", *VALID_CALL, []),
        (1, 1, "torn", "add", '{"x": 2}', []),
        (1, 1, "alien", None, "{}", []),
        (1, 1, "cut", "add", '{"x":', []),
        (1, 1, "bare", "add", None, []),
        (1, 1, "typed", "add", '{"x": "1"}', []),
        (1, 1, "early", *VALID_CALL, ["late"]),
        (1, 2, "late", *VALID_CALL, ["twice"]),
        (1, 2, "loop", *VALID_CALL, ["loop"]),
        (1, 2, "behind", *VALID_CALL, ["loop", "late"]),
        (None, None, "foreign", *VALID_CALL, ["twice", None]),
    ]
    results = [(conv_id, call_id, "ok") for conv_id, _, call_id, *_ in calls]
    results += [(1, "typed", None), (2, "twice", "ok")]
    rows = run_link_tool_calls(
        spark, [*calls, (1, 1, None, *VALID_CALL, [])], results
    ).collect()
    assert {
        (row.conv_id, row.call_id[:7]): (row.level, *row.problems) for row in rows
    } == {
        (1, "twice"): (0,),
        (1, "torn"): (0, "conflicting_calls"),
        (1, "alien"): (0, "unknown_tool"),
        (1, "cut"): (0, "malformed_arguments"),
        (1, "bare"): (0, "malformed_arguments"),
        (1, "typed"): (0, "conflicting_results", "invalid_arguments"),
        (1, "early"): (0, "unmet_dependency"),
        (1, "late"): (0,),
        (1, "loop"): (None, "cyclic_dependency"),
        (1, "behind"): (None, "cyclic_dependency"),
        (None, "foreign"): (0, "unmet_dependency"),
        (1, "unnamed"): (0, "missing_id", "missing_result"),
        (2, "twice"): (None, "orphan_result"),
    }
    assert len(rows) == 13


def test_level_is_length_of_longest_dependency_path(spark):
    rng = random.Random(0)
    dependencies = {
        (conv_id, f"c{9 - n}"): [f"c{9 - k}" for k in range(n) if rng.random() < 0.4]
        for conv_id in range(20)
        for n in range(6)
    }

    @cache
    def get_level(conv_id, call_id):
        return max(
            (1 + get_level(conv_id, dep) for dep in dependencies[conv_id, call_id]),
            default=0,
        )

    linked = run_link_tool_calls(
        spark,
        [
            (conv, 0, call, *VALID_CALL, deps)
            for (conv, call), deps in dependencies.items()
        ],
        [],
    )
    expected = [(*call, get_level(*call)) for call in dependencies]
    assert sorted_rows(linked.select("conv_id", "call_id", "level")) == sorted_rows(
        expected
    )


def test_formats_conversation_as_canonical_json_in_dependency_order(spark):
    turns = [(1, 1, "assistant", 'It is "3".\n'), (1, 0, "user", "Zähle!")]
    calls = [
        (1, 1, "a", "add", "{oops", ["z"]),
        (1, 1, "z", "add", '{ "y": [null], "x": 1 }', []),
    ]
    linked = run_link_tool_calls(
        spark, calls, [(1, "a", None), (1, "z", "2"), (1, "b", "late")]
    )
    row = format_conversations(
        spark.createDataFrame(turns, TURNS_SCHEMA), linked
    ).first()

    def build_call_message(call_id, arguments):
        function = {"name": "add", "arguments": arguments}
        calls = [{"id": call_id, "type": "function", "function": function}]
        return {"role": "assistant", "tool_calls": calls}

    messages = [
        {"role": "user", "content": "Zähle!"},
        build_call_message("z", {"x": 1, "y": [None]}),
        {"role": "tool", "tool_call_id": "z", "content": "2"},
        build_call_message("a", "{oops"),
        {"role": "tool", "tool_call_id": "a", "content": None},
        {"role": "assistant", "content": 'It is "3".\n'},
        {"role": "tool", "tool_call_id": "b", "content": "late"},
    ]
    options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert row.chat == json.dumps({"messages": messages}, **options)
    assert row[:5] == (1, 0, 7, 3, ["malformed_arguments", "orphan_result"])


def test_splits_long_edge_case_conversation_into_parts(spark, shrink_limits):
    shrink_limits()
    turns = [
        (None, n // 2, None, EDGE_CASE_TEXTS[n // 2 % len(EDGE_CASE_TEXTS)])
        for n in range(120)
    ]
    turns.append((None, None, "user", "last"))
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns[::-1], TURNS_SCHEMA), "messages offset part"
    )
    parts = sorted(
        format_conversations(
            turns_df, run_link_tool_calls(spark, [], []), part_bytes=20_000
        ).collect()
    )
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part.chat)["messages"]
    ]
    assert len(parts) > 4 and contents == [text for *_, text in turns]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            spark.createDataFrame([], TURNS_SCHEMA), run_link_tool_calls(spark, [], [])
        ).count()
        == 0
    )
