"""Generate tables covering the edge cases the jobs must handle.

All ids, amounts and corrupted payloads are synthetic.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_PAYMENT_FIELDS = [
    ("transaction_id", pa.string()),
    ("sender_id", pa.string()),
    ("receiver_id", pa.string()),
    ("amount", pa.float64()),
    ("currency_pair", pa.string()),
    ("merchant_category", pa.string()),
    ("tx_timestamp", pa.string()),
    ("is_synthetic_fraud", pa.bool_()),
]
_ARCHIVE_FIELDS = [
    ("arrival_seq", pa.int64()),
    ("batch_id", pa.int64()),
    *_PAYMENT_FIELDS,
]
SCHEMAS = {
    "payments": pa.schema(_ARCHIVE_FIELDS),
    "audited_payments": pa.schema([*_ARCHIVE_FIELDS, ("prediction_ml", pa.int32())]),
    "payment_messages": pa.schema(
        {
            "msg_offset": pa.int64(),
            "sent_at": pa.timestamp("us", "UTC"),
            "payload": pa.binary(),
        }
    ),
    "currency_pairs": pa.schema(
        [("currency_pair", pa.string()), ("is_high_risk", pa.bool_())]
    ),
    "events": pa.schema(
        [
            ("event_id", pa.int64()),
            ("ts", pa.timestamp("us")),
            ("user_id", pa.int64()),
            ("event_type", pa.string()),
            ("value", pa.float64()),
            ("props", pa.string()),
        ]
    ),
}

LISTED_PAIRS = {
    "EUR/USD": False,
    "USD/JPY": False,
    "GBP/EUR": False,
    "USD/RUB": True,
    "EUR/TRY": True,
}

# Chosen so the data spans the start of daylight saving time in the test session's time zone.
START_TIME = datetime(2025, 3, 7, 22, tzinfo=UTC)

_EDGE_CASE_PAIRS = [
    None,
    "",
    "TODOS",
    "usd/rub",
    "USD/RUB ",
    "EUR／USD",
    "EUR💶USD",
    "CHF/NOK",
]
_EDGE_CASE_COMPANIES = [None, "", "cmp-10001", "CMP-10001 ", "CMP-Ü"]
_EDGE_CASE_CATEGORIES = [
    None,
    "",
    "Café",
    "Café",
    'Pipes 3/4" \\',
    "Cold\nStore",
    "x" * 40_000,
]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -3.0,
        0.125,
        0.999,
        2.675,
        1.0,
        999.99,
        1000.0,
    ),
    *(math.nextafter(1000, 0), 499_999.99, 500_000.0, 9_876_543_210_123.45),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "2025-02-30T10:00:00Z",
        "2025-03-08T24:00:00Z",
        "2025-03-08T10:00:60Z",
    ),
    *(
        "2025-03-08 10:00:00Z",
        "2025-03-08T10:00:00",
        "2025-03-08T10:00:00Z\n",
        "2025-03-08",
    ),
    *(
        "2025-03-08T10:00:00+18:01",
        "2025-03-08T10:00:00-18:00",
        "2025-03-08T10:00:00.1234567Z",
    ),
    *("1969-12-31T23:59:59.5Z", "1582-10-10T00:10:00Z", "9999-12-20T01:00:00Z"),
    *(
        "0000-01-01T00:00:00Z",
        "0001-01-09T12:00:00+00:00",
        "2025-03-09T02:30:00.000001Z",
    ),
    *("2025-03-08T10:60:00Z", "2025-03-08T10:00:00+05:60", "2025-13-01T10:00:00-19:00"),
]
EDGE_CASE_PAYLOADS = [
    *(None, b"", b" \t\r\n", b"\x0c", b"heartbeat", b"42", b"null", b'"text"'),
    *(b"\xff\x00\x9c", b"{}"),
    *(
        b'[{"amount": 1}]',
        b'{"amount": 1',
        b'{"amount": 1} x',
        b'{"amount": 1}{"amount": 2}',
    ),
    *(b"{'amount': 1}", b'{"amount": "12.5", "sender_id": "S"}', b'{"amount": "NaN"}'),
    *(b'{"amount": NaN}', b'{"amount": -Infinity}', b'{"amount": 7, "amount": "7"}'),
    *(
        b'{"amount": "7", "amount": 700000}',
        b'{"amount": 7, "amount": null}',
        b'{"Amount": 7}',
    ),
    *(
        b'{"is_synthetic_fraud": 1}',
        b'{"is_synthetic_fraud": "true"}',
        b'{"amount": true}',
    ),
    *(b'{"sender_id": 75606, "receiver_id": false}', b'{"sender_id": {"a":[1,"b"]}}'),
    *(b' {"\\u0061mount":6e5 , "route": {"amount": 1}}\n', b'{"sender_id": "a\xffb"}'),
]


def _random_timestamp_string(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    # Use five-minute steps so that many gaps are exactly or almost exactly one window length.
    instant = START_TIME + timedelta(
        days=rng.choice([0, 0, 1, 1, 2, 7, 8]),
        minutes=5 * rng.randrange(48),
        microseconds=rng.choice([0, 0, 0, 1, -1, 250_000]),
    )
    zone = timezone(timedelta(minutes=rng.choice([0, 0, 330, -300])))
    return (
        instant.astimezone(zone)
        .isoformat()
        .replace("+00:00", rng.choice(["+00:00", "Z"]))
    )


def _random_company_id(rng: random.Random, hot_key_fraction: float) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(_EDGE_CASE_COMPANIES)
    return (
        "CMP-10001"
        if rng.random() < hot_key_fraction
        else f"CMP-{rng.randrange(10_000, 10_250)}"
    )


def payment(rng: random.Random) -> dict:
    if rng.random() < 0.01:
        return dict.fromkeys(name for name, _ in _PAYMENT_FIELDS)
    is_large = rng.random() < 0.04
    is_high_risk = rng.random() < 0.04
    amount = round(rng.uniform(5e5, 5e6) if is_large else rng.lognormvariate(9, 0.7), 2)
    pair = rng.choice(
        [name for name, risk_flag in LISTED_PAIRS.items() if risk_flag == is_high_risk]
    )
    return {
        "transaction_id": (
            rng.choice([None, "", "📦short", "tx-hot"])
            if rng.random() < 0.1
            else f"tx-{rng.randrange(6000):08d}"
        ),
        "sender_id": _random_company_id(rng, 0.35),
        "receiver_id": _random_company_id(rng, 0.1),
        "amount": (
            rng.choice([*_EDGE_CASE_AMOUNTS, *[5000.0] * 16])
            if rng.random() < 0.12
            else amount
        ),
        "currency_pair": rng.choice(_EDGE_CASE_PAIRS) if rng.random() < 0.01 else pair,
        "merchant_category": (
            rng.choice(_EDGE_CASE_CATEGORIES)
            if rng.random() < 0.01
            else rng.choice(["Freight", "Freight", "Grain", "Hosting"])
        ),
        "tx_timestamp": _random_timestamp_string(rng),
        "is_synthetic_fraud": (
            rng.choice([None, True, False])
            if rng.random() < 0.05
            else is_large or is_high_risk
        ),
    }


def payments(rng: random.Random) -> list[dict]:
    """Generate batches below, at and above the context size, with offsets out of batch order."""
    batch_sizes = [1, 3, 2, 330, 999, 1, 1000, 1001, 40, 1, 1300, 7]
    offsets = iter(rng.sample(range(5 * 10**9, 5 * 10**9 + 9000), sum(batch_sizes)))
    template, rows = payment(rng), []
    for index, size in enumerate(batch_sizes):
        for _ in range(size):
            fields = (
                template
                if index < 2
                else dict.fromkeys(template) if index == 2 else payment(rng)
            )
            rows.append(
                {"arrival_seq": next(offsets), "batch_id": 3 * index - 4, **fields}
            )
    rows[-1]["merchant_category"] = "Only once"
    return rows


def audited_payments(rng: random.Random) -> list[dict]:
    """Generate rows with offset gaps, conflicting replayed predictions and 1,000 copies of an alert."""
    rows = []
    for offset in range(2200):
        if offset % 97 < 3 or rng.random() < 0.02:
            continue
        row = {"arrival_seq": offset - 50, "batch_id": offset // 30, **payment(rng)}
        flagged = rng.random() < (0.6 if row["is_synthetic_fraud"] else 0.06)
        rows.append(
            row | {"prediction_ml": -1 if flagged else rng.choice([*[1] * 40, None, 0])}
        )
        if rng.random() < 0.05:
            rows.append(rows[-1])
        if rng.random() < 0.05:
            stored_prediction = rows[-1]["prediction_ml"]
            new_prediction = rng.choice(
                [value for value in (-1, 1, None) if value != stored_prediction]
            )
            fields = payment(rng) if rng.random() < 0.5 else {}
            rows.append(
                row
                | fields
                | {"batch_id": rng.randrange(80), "prediction_ml": new_prediction}
            )
    duplicate_alert = next(
        row
        for row in rows[500:]
        if row["prediction_ml"] == -1
        and row["tx_timestamp"] not in _EDGE_CASE_TIMESTAMPS
    )
    return rows + [duplicate_alert] * 1000


def encode(fields: dict) -> bytes:
    body = {name.removeprefix("tx_"): fields[name] for name, _ in _PAYMENT_FIELDS}
    return json.dumps(body).encode()


def payment_messages(rng: random.Random, audited_rows: list[dict]) -> list[dict]:
    payloads = [encode(payment(rng)) for _ in range(3300)] + EDGE_CASE_PAYLOADS
    rng.shuffle(payloads)
    payloads += [encode(row) for row in rng.sample(audited_rows, 150)]
    return [
        {
            "msg_offset": 6 * 10**9 + 2 * index + rng.randrange(2),
            "sent_at": START_TIME + timedelta(minutes=index + rng.randrange(30)),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def events(rng: random.Random) -> list[dict]:
    timestamps = [None, datetime(2025, 3, 9, 2, 30), datetime(1969, 1, 1, 0, 0, 1, 20)]
    edge_case_props = [
        None,
        "",
        "{}",
        '{"k": "98"}',
        '{"k": 97.5}',
        '{"k": -7}',
        "[1]",
        '{"k": 98',
    ]
    return [
        {
            "event_id": rng.randrange(-50, 500),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([None, -20_000, 7, 149, 2**63 - 1]),
            "event_type": rng.choice([None, "click", ""]),
            "value": rng.choice(
                [None, math.nan, 1e308, 200.0, 0.000125, -0.000125, 49.63]
            ),
            "props": rng.choice(
                [*edge_case_props, *(f'{{"k": {k}}}' for k in range(90, 100))]
            ),
        }
        for _ in range(400)
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    audited_rows = audited_payments(rng)
    tables = {
        "payments": payments(rng),
        "audited_payments": audited_rows,
        "payment_messages": payment_messages(rng, audited_rows),
        "currency_pairs": [
            {"currency_pair": name, "is_high_risk": risk_flag}
            for name, risk_flag in LISTED_PAIRS.items()
        ],
        "events": events(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table. Omitted tables are empty and missing fields are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)
