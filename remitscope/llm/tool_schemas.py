"""Validate JSON values against tool JSON schemas using built-in Spark functions."""

import json
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from operator import add, and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    to_json,
    transform,
    when,
)

Schema = Mapping[str, Any] | bool
_Check = Callable[[Column, Schema], Column]

# Patterns that identify each type by the first character of its compact JSON encoding.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "minimum",
    "maximum",
    "exclusiveMinimum",
    "exclusiveMaximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "minItems",
    "maxItems",
    "uniqueItems",
    "properties",
    "required",
    "additionalProperties",
    "minProperties",
    "maxProperties",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "$ref",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_DEFINITION_KEYWORDS = {"$defs", "definitions"}


def matches_schema(value: Column, schema: Schema) -> Column:
    """Return a boolean column that is true where the variant ``value`` conforms to ``schema``.

    ``$ref`` may point to any of the schema's top-level definitions. Other references, circular
    references and unsupported keywords raise ``ValueError``, so no constraint is silently skipped.
    """
    definitions = {
        f"#/{section}/{name}": subschema
        for section in (() if isinstance(schema, bool) else _DEFINITION_KEYWORDS)
        for name, subschema in schema.get(section, {}).items()
    }
    return _matches_schema(definitions, value, schema)


def _matches_schema(
    definitions: Mapping[str, Schema], value: Column, schema: Schema
) -> Column:
    if isinstance(schema, bool):
        return lit(schema)
    if (
        unknown := set(schema)
        - _VALIDATION_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - _DEFINITION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    matches = partial(_matches_schema, definitions)
    conditions = [
        *_keyword_conditions(value, schema, matches),
        *_combinator_conditions(value, schema, matches),
    ]
    if "$ref" in schema:
        unvisited = dict(definitions)
        if (target := unvisited.pop(schema["$ref"], None)) is None:
            raise ValueError(f"unknown or circular schema reference: {schema['$ref']}")
        conditions.append(_matches_schema(unvisited, value, target))
    # A condition is null when its keyword does not apply to the value's type; treat that as valid.
    return reduce(and_, (coalesce(cond, lit(True)) for cond in conditions), lit(True))


def _matches_enum(value: Column, choices: list[Any]) -> Column:
    return to_json(value).isin(
        [to_json(parse_json(lit(json.dumps(c)))) for c in choices]
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return coalesce(_cast_if_type(value, "number", "double") % 1 == 0, lit(False))
    return to_json(value).rlike(_TYPE_PREFIX_PATTERNS[json_type])


def _cast_if_type(value: Column, json_type: str, sql_type: str) -> Column:
    return when(_has_type(value, json_type), value.try_cast(sql_type))


def _combinator_conditions(
    value: Column, schema: Mapping[str, Any], matches: _Check
) -> Iterator[Column]:
    def count_matches(keyword: str) -> Column:
        if not schema[keyword]:
            raise ValueError(f"{keyword} needs at least one schema")
        return reduce(
            add,
            (matches(value, subschema).cast("int") for subschema in schema[keyword]),
            lit(0),
        )

    if "allOf" in schema:
        yield count_matches("allOf") == len(schema["allOf"])
    if "anyOf" in schema:
        yield count_matches("anyOf") > 0
    if "oneOf" in schema:
        yield count_matches("oneOf") == 1
    if "not" in schema:
        yield ~matches(value, schema["not"])


def _keyword_conditions(
    value: Column, schema: Mapping[str, Any], matches: _Check
) -> Iterator[Column]:
    number = _cast_if_type(value, "number", "double")
    text = _cast_if_type(value, "string", "string")
    items = _cast_if_type(value, "array", "array<variant>")
    members = _cast_if_type(value, "object", "map<string, variant>")
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield reduce(or_, (_has_type(value, json_type) for json_type in json_types))
    if "enum" in schema:
        yield _matches_enum(value, schema["enum"])
    if "const" in schema:
        yield _matches_enum(value, [schema["const"]])
    if "exclusiveMinimum" in schema:
        yield number > schema["exclusiveMinimum"]
    if "exclusiveMaximum" in schema:
        yield number < schema["exclusiveMaximum"]
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(text)),
        ("minItems", "maxItems", array_size(items)),
        ("minProperties", "maxProperties", array_size(map_keys(members))),
    ):
        if min_keyword in schema:
            yield actual >= schema[min_keyword]
        if max_keyword in schema:
            yield actual <= schema[max_keyword]
    if "pattern" in schema:
        yield text.rlike(schema["pattern"])
    if "items" in schema:
        yield forall(items, lambda item: matches(item, schema["items"]))
    if schema.get("uniqueItems"):
        json_items = transform(items, lambda item: to_json(item))
        yield array_size(array_distinct(json_items)) == array_size(items)
    for name in schema.get("required", ()):
        yield map_contains_key(members, name)
    declared = schema.get("properties", {})
    for name, subschema in declared.items():
        yield ~map_contains_key(members, name) | matches(members[name], subschema)
    if "additionalProperties" in schema:
        additional = map_values(
            map_filter(members, lambda name, _: ~name.isin(list(declared)))
        )
        yield forall(
            additional, lambda member: matches(member, schema["additionalProperties"])
        )
