"""Tests for JSON Schema validation. All schemas and values are synthetic."""

import pytest
from pyspark.sql.functions import lit, parse_json

from remitscope.llm.tool_schemas import matches_schema

POSITIVE_NUMBER_SCHEMA = {"type": "number", "exclusiveMinimum": 0}
BOX_SCHEMA = {
    "$defs": {
        "size": POSITIVE_NUMBER_SCHEMA,
        "sizes": {"items": {"$ref": "#/$defs/size"}},
    },
    "properties": {
        "weight": {"$ref": "#/$defs/size"},
        "edges": {"$ref": "#/$defs/sizes"},
    },
}

# Each case is (schema, JSON strings that pass validation, JSON strings that fail it).
CASES = [
    ({"anyOf": [{"type": "string"}, {"type": "null"}]}, ['"a"', "null"], ["1", "[]"]),
    (
        {"oneOf": [{"type": "integer"}, POSITIVE_NUMBER_SCHEMA]},
        ["-1", "0.5"],
        ["2", "-0.5"],
    ),
    (
        {"allOf": [POSITIVE_NUMBER_SCHEMA, {"exclusiveMaximum": 1}]},
        ["0.5"],
        ["0", "1", '"0.5"'],
    ),
    (
        {"properties": {"a": {"not": {"const": 1}}}},
        ["{}", "3", '{"a": "1"}'],
        ['{"a": 1.0}'],
    ),
    (
        {"uniqueItems": True},
        ['[1, "1"]', "[]", "1"],
        ['[{"a": 1, "b": 2}, {"b": 2, "a": 1}]'],
    ),
    (
        {"minProperties": 1, "maxProperties": 1},
        ['{"a": null}', "[]"],
        ["{}", '{"a": 1, "b": 2}'],
    ),
    (
        BOX_SCHEMA,
        ['{"weight": 1, "edges": [2, 3]}', "{}"],
        ['{"weight": null}', '{"edges": [2, 0]}'],
    ),
]


@pytest.mark.parametrize(("schema", "valid", "invalid"), CASES)
def test_combined_and_referenced_schemas(spark, schema, valid, invalid):
    json_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    results = dict(
        json_df.select("text", matches_schema(parse_json("text"), schema)).collect()
    )
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


@pytest.mark.parametrize(
    "target", ["#/$defs/tree", "#/$defs/none", "https://example.com/schema"]
)
def test_rejects_recursive_missing_and_remote_references(spark, target):
    schema = {"$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}}, "$ref": target}
    with pytest.raises(ValueError, match="schema reference"):
        matches_schema(parse_json(lit("[]")), schema)


def test_rejects_unsupported_keyword_in_nested_schema(spark):
    with pytest.raises(ValueError, match="patternProperties"):
        matches_schema(
            parse_json(lit("{}")), {"anyOf": [True, {"patternProperties": {}}]}
        )
