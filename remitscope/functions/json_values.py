"""Strict JSON object parsing built on ``from_json``.

``from_json`` alone is too permissive for validation. It ignores text after the first value, parses
the string ``"NaN"`` as a number, and cannot distinguish ``12.5`` from ``"12.5"`` in a string field.
To work around this, every string and number is tagged with its type before parsing, and a sentinel
is appended that the parser only reaches if the document is exactly one value.

``parse_object`` returns these *tagged values*; read them with ``as_text``, ``as_type`` and
``json_type``. Most messages need no tagging, so ``parse_plain`` provides a fast path that parses
them directly against their schema.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

# Type tags that prefix parsed values. Booleans, arrays and objects are returned as JSON text.
_STRING_TAG = '"/'
_NUMBER_TAG = "/"

_STRING_BODY = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"

# "abc" becomes "\"/abc" and 12.5 becomes "\/12.5": JSON strings that start with the tags above.
_SCALAR = rf'(?s)(")({_STRING_BODY})"?|(?<=[\s:,\[])({_NUMBER})(?=\s*+[,\]}}])'
_TAG_REPLACEMENT = r'"\\$1/$2$3"'
_TAGGED_SCALAR = rf'"(?:\\("))?/({_STRING_BODY})"'
_UNTAG_REPLACEMENT = "$1$2$1"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only JSON whitespace."""
    return coalesce(~text.rlike(r"[^ \t\r\n]"), lit(True))


def parse_plain(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with an extra ``error`` field that is null on an exact parse.

    Returns null where ``from_json`` could silently misparse the input: if anything follows the
    first closing brace, or if a string field may contain a number or nested value, which would be
    reserialized. Fall back to ``parse_object`` for these records and for those with an error.
    """
    exclude_typed_keys = "".join(
        f'(?<!"{f.name}")' for f in schema if f.dataType != StringType()
    )
    may_reserialize = text.rlike(rf'"(?=\s*+:\s*+[^"tfn]){exclude_typed_keys}')
    brace_pos = octet_length(substring_index(text, "}", 1)) + 1
    ends_at_brace = is_blank(substr(text.cast("binary"), brace_pos + 1).cast("string"))
    schema_with_error = StructType([*schema, StructField("error", StringType())])
    return when(
        ends_at_brace & ~may_reserialize, from_json(text, schema_with_error, _OPTIONS)
    )


def _parse(text: Column, object_type: str) -> Column:
    """Parse ``text`` into a one-element array, or an empty one if it is not exactly one object."""
    tagged = regexp_replace(text, _SCALAR, _TAG_REPLACEMENT)
    document = from_json(
        concat(lit('{"items":['), tagged, lit(',{"end":true}]}')),
        f"items array<{object_type}>, error string",
        _OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        return parsed["error"].isNull() & get(parsed["items"], 1)["end"].isNotNull()

    return transform(
        F.filter(array(document), is_valid), lambda parsed: parsed["items"][0]
    )


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Return a generator expression that emits one row: the object parsed from ``text``, or null.

    Access its fields with ``get_member``. Using a generator ensures the text is parsed only once,
    regardless of how many filters and projections reference the result.
    """
    fields = "".join(f"`{_STRING_TAG}{key}`: string, " for key in keys)
    return explode_outer(_parse(text, f"struct<{fields}end: string>"))


def get_member(parsed: Column, key: str) -> Column:
    """Return the tagged value for ``key``, or null if it is absent or JSON null.

    For duplicate keys, the last value is returned.
    """
    return parsed[_STRING_TAG + key]


def parse_members(text: Column) -> Column:
    """Parse an object's top-level members into an array of tagged ``key``/``value`` structs.

    Duplicate keys are preserved, in input order.
    """
    return map_entries(get(_parse(text, "map<string, string>"), 0))


def _strip_tag(tag: str, value: Column) -> Column:
    return when(value.startswith(tag), substr(value, lit(len(tag) + 1)))


def as_text(value: Column) -> Column:
    """Return the contents of a tagged string, or the JSON text of any other value."""
    return coalesce(
        _strip_tag(_STRING_TAG, value),
        _strip_tag(_NUMBER_TAG, value),
        regexp_replace(value, _TAGGED_SCALAR, _UNTAG_REPLACEMENT),
    )


def as_type(value: Column, dtype: DataType) -> Column:
    """Cast a tagged value to a string, boolean or numeric type; return null on a type mismatch."""
    if dtype == StringType():
        return as_text(value)
    return (
        value if dtype == BooleanType() else _strip_tag(_NUMBER_TAG, value)
    ).try_cast(dtype)


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith(_NUMBER_TAG), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )
