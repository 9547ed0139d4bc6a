"""Test timestamp and formatting functions against Python. Malformed timestamps are synthetic."""

import random
import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.functions import array, struct, unix_micros

from remitscope.functions.formats import to_exact_cents, format_money
from remitscope.functions.times import iso_text, parse_instant, utc_date
from tests.support.compare import records

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
)
SAMPLE_TIMESTAMPS = [
    "2024-02-29T23:59:59.999999+18:00",
    "1969-12-31T00:10:00Z",
    "1000-10-10T10:00:00.5-05:30",
]


def reference_parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = (
            datetime.fromisoformat(text)
            if re.fullmatch(TIMESTAMP_PATTERN, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return parsed if parsed and abs(parsed.utcoffset()) <= timedelta(hours=18) else None


def test_timestamps_are_parsed_strictly_and_formatted_in_utc(spark):
    rng, texts = random.Random(4), []
    for _ in range(30_000):
        text = rng.choice(SAMPLE_TIMESTAMPS)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            replacement = rng.choice([*"0123456789" * 3, *" TZz:+-.\n٣", ""])
            text = text[:index] + replacement + text[index + rng.choice([0, 1, 1, 1]) :]
        texts.append(text)
    parsed = parse_instant("text")
    result_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text",
        unix_micros(parsed).alias("micros"),
        utc_date(parsed).alias("date"),
        iso_text(parsed, zero_fraction=False).alias("written"),
    )
    for text, *actual in (row.values() for row in records(result_df)):
        expected = [None] * 3
        if ts := reference_parse_timestamp(text):
            utc_ts = ts.astimezone(UTC)
            expected = [
                (ts - EPOCH) // timedelta.resolution,
                utc_ts.date(),
                utc_ts.isoformat(),
            ]
        assert actual == expected, text


def test_money_rounding_and_digit_grouping_match_python(spark):
    rng = random.Random(6)
    amounts = [
        rng.randrange(-(10**9), 10**9) / rng.choice([8, 100, 1000]) for _ in range(5000)
    ]
    huge_amounts = [2.0**53, 2.0**61 - 256, 2.0**63, -1e37, 1.7976931348623157e308]
    df = spark.createDataFrame(
        pa.table({"amount": [0.0, 0.005, 2.675, *huge_amounts, *amounts]})
    )
    power, units = to_exact_cents("amount")
    terms = array(struct(power.alias("power"), units.alias("units")))
    for row in records(df.withColumn("text", format_money(terms))):
        assert row["text"] == f"${row['amount']:,.2f}"
