"""Helpers for small tables defined inline in tests. All payments are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import awkward

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def make_timestamp(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def at(**offset: float) -> str:
    return make_timestamp(**offset).isoformat()


def fill_defaults(rows: list[dict]) -> list[dict]:
    """Fill missing fields with defaults so that each row fits any payment table schema."""
    filled_rows = [
        {
            "arrival_seq": index,
            "msg_offset": index,
            "batch_id": 0,
            "sent_at": MONDAY,
            "transaction_id": f"t{index}",
            "sender_id": "A",
            "receiver_id": "B",
            "amount": 100.0,
            "currency_pair": "EUR/USD",
            "merchant_category": "Freight",
            "tx_timestamp": at(),
            "is_synthetic_fraud": False,
            "prediction_ml": 1,
        }
        | row
        for index, row in enumerate(rows)
    ]
    return [{"payload": awkward.encode(row)} | row for row in filled_rows]


def make_messages_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = awkward.SCHEMAS["payment_messages"]
    return spark.createDataFrame(pa.Table.from_pylist(fill_defaults(rows), schema))
