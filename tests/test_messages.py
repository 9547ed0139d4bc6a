"""Test that JSON decoding matches Python's strict parser and that publishing is lossless.

The corrupted payloads are synthetic test data.
"""

import json
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from remitscope.functions.amounts import finite_or_null
from remitscope.operators.messages import decode_messages
from remitscope.plans.intake import messages
from remitscope.schema import JSON_KEYS, PAYMENT_FIELDS
from remitscope.sources import tables
from tests.support import awkward
from tests.support.compare import assert_same_rows, records

FRAGMENTS = [
    *(
        b'"',
        b"\\",
        b"{",
        b"}",
        b"[",
        b"]",
        b",",
        b":",
        b" ",
        b"\n",
        b"'",
        b"/",
        b"-",
        b"+",
        b".",
    ),
    *(
        b"0",
        b"7",
        b"e",
        b"E+2",
        b"null",
        b"true",
        b"NaN",
        b"Infinity",
        b"INF",
        b"\\u00e9",
        b"\xff",
    ),
    *(b'\\"', b"\\/", b"\x00", b"\x0b", b',{"end":true}]}', b'"amount":1,', b"/*c*/"),
    b"\xef\xbb\xbf",
]


class JsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_json_object(payload: bytes | None) -> dict | None:
    try:
        text = (payload or b"").decode(errors="replace")
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=JsonNumber,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    rng = random.Random(11)
    seed_payloads = [edge_case for edge_case in awkward.EDGE_CASE_PAYLOADS if edge_case]
    seed_payloads += [
        b'{"sender_id": 12345678.50, "timestamp": [1e2, -0, {"\\"": NaN}], "amount": -0.5e1}'
    ]
    fuzzed_payloads = []
    for _ in range(40_000):
        use_edge_case = rng.random() < 0.7
        payload = (
            rng.choice(seed_payloads)
            if use_edge_case
            else awkward.encode(awkward.payment(rng))
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(payload) + 1)
            fragment = rng.choice([*FRAGMENTS, b""])
            payload = payload[:index] + fragment + payload[index + rng.randrange(3) :]
        fuzzed_payloads.append(payload)
    return [
        *awkward.EDGE_CASE_PAYLOADS,
        b'{"memo": "' + b'\\"' * 200_000,
        *fuzzed_payloads,
    ]


@pytest.fixture(scope="module")
def topic(spark, payloads):
    table = pa.table({"msg_offset": range(len(payloads)), "payload": payloads})
    return spark.createDataFrame(table).repartition(8)


def test_fields_and_defects_match_strict_parser(topic, payloads):
    for row, payload in zip(
        records(decode_messages(topic), "msg_offset"), payloads, strict=True
    ):
        body = parse_json_object(payload)
        values = {name: (body or {}).get(key) for name, key in JSON_KEYS.items()}
        amount = values.pop("amount")
        label = values.pop("is_synthetic_fraud")
        if body is None:
            defect = "malformed" if (payload or b"").strip(b" \t\r\n") else "empty"
        else:
            has_valid_types = isinstance(amount, JsonNumber | None) and isinstance(
                label, bool | None
            )
            defect = None if has_valid_types else "wrong_type"
        assert row["defect"] == defect, payload

        is_valid_amount = isinstance(amount, JsonNumber) and math.isfinite(
            float(amount)
        )
        assert row["amount"] == (float(amount) if is_valid_amount else None), payload
        assert row["is_synthetic_fraud"] == (
            label if isinstance(label, bool) else None
        ), payload
        for name, value in values.items():
            if isinstance(value, str | None):
                assert row[name] == (
                    value and value.encode(errors="replace").decode()
                ), payload
            else:
                assert parse_json_object(f'{{"value": {row[name]}}}'.encode()) == {
                    "value": value
                }, payload


def test_field_profile_matches_strict_parser(topic, payloads):
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (key, type_names.get(type(value), "null"))
        for payload in payloads
        for key, value in (parse_json_object(payload) or {}).items()
    )
    profile = messages.profile_fields(topic).collect()
    assert {
        (row.field_name, row.json_type): row.messages for row in profile
    } == expected


def test_published_payments_round_trip(spark, awkward_dir):
    published_df = messages.publish_payments(spark, awkward_dir)
    source_df = (
        tables.payments(spark, awkward_dir)
        .withColumn("amount", finite_or_null())
        .drop("batch_id")
    )
    assert_same_rows(published_df.drop("payload"), source_df, exact=True)
    for row in published_df.collect():
        fields = list(json.loads(row.payload).items())
        assert fields == [(JSON_KEYS[name], row[name]) for name in PAYMENT_FIELDS]


def test_empty_table_publishes_no_messages(spark, empty_dir):
    assert messages.publish_payments(spark, empty_dir).collect() == []
