"""Detect patterns across individually normal payments, which the rules and the forest miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, max_by, struct, when

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.times import DAY
from remitscope.operators.lookup import filter_by_keys
from remitscope.operators.payments import timestamped_payments
from remitscope.operators.trailing import TrailingAggregate, trailing_totals
from remitscope.policy import MASSIVE_AMOUNT
from remitscope.schema import ARRIVAL_ORDER
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint, snapshot

_CORRIDOR_KEYS = ["sender_id", "receiver_id"]
_OUTPUT_COLUMNS = [
    "arrival_seq",
    *_CORRIDOR_KEYS,
    "timestamp_micros(micros) AS event_time",
    "amount",
]


def _get_valid_transfers(payments: DataFrame) -> DataFrame:
    """Return payments between different companies with a positive amount and a valid timestamp.

    Deduplicate by transaction ID, keeping the latest delivery. Payments without an ID are treated
    as separate transactions.
    """
    fallback_key = when(isnull("transaction_id"), col("arrival_seq"))
    delivery = struct("arrival_seq", *_CORRIDOR_KEYS, "amount", "tx_timestamp")
    transfers = (
        payments.groupBy("transaction_id", fallback_key)
        .agg(max_by(delivery, struct(*ARRIVAL_ORDER)).alias("last"))
        .select("last.*")
        .filter((finite_or_null() > 0) & expr("sender_id != receiver_id"))
    )
    return timestamped_payments(transfers).select(
        "arrival_seq", *_CORRIDOR_KEYS, "micros", "amount"
    )


def find_split_payments(
    payments: DataFrame, amount_limit: float = MASSIVE_AMOUNT, span: int = 7 * DAY
) -> DataFrame:
    """Find payments below ``amount_limit`` that together reach it within a sliding window.

    A window covers such payments from one sender to one receiver in less than ``span``
    microseconds. ``parts`` and ``split_volume`` describe the highest-volume window containing the
    payment. Amounts are summed in integer cents, so floating-point error cannot affect the check.
    """
    below_limit = snapshot(
        _get_valid_transfers(payments).filter(col("amount") < amount_limit)
    )
    events = below_limit.with_numbers(one="1", cents="bigint(rint(amount * 100))")
    aggregates = {
        "parts": TrailingAggregate("sum", "one", span),
        "all_cents": TrailingAggregate("sum", "cents", span),
    }
    limit_cents = round(amount_limit * 100)
    breach_totals = when(col("all_cents") >= limit_cents, struct("all_cents", "parts"))
    windowed = checkpoint(
        trailing_totals(events, _CORRIDOR_KEYS, aggregates).withColumn(
            "ends", breach_totals
        )
    )

    # A payment belongs to windows ending within ``span`` after it. Reverse time to look ahead.
    candidates = filter_by_keys(
        windowed, windowed.filter("ends IS NOT NULL").select(_CORRIDOR_KEYS)
    )
    reversed_time = snapshot(candidates.withColumn("micros", -col("micros")))
    return (
        trailing_totals(
            reversed_time,
            _CORRIDOR_KEYS,
            {"largest": TrailingAggregate("max", "ends", span)},
        )
        .filter("largest IS NOT NULL")
        .withColumn("micros", -col("micros"))
        .selectExpr(
            *_OUTPUT_COLUMNS, "largest.parts", "largest.all_cents / 100 AS split_volume"
        )
    )


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived payments below ``MASSIVE_AMOUNT`` that together reach it within a week."""
    return find_split_payments(tables.payments(spark, data_dir))


def find_round_trip_payments(payments: DataFrame, max_delay: int = DAY) -> DataFrame:
    """Find payments whose receiver paid the sender up to ``max_delay`` microseconds earlier.

    Round-tripping inflates turnover or obscures the source of funds. ``outbound_payments`` and
    ``outbound_volume`` aggregate the earlier payments without a pairwise join.
    """
    legs_expr = """
        inline(array(
            struct(sender_id, receiver_id, micros, NULL AS payment, NULL AS paid),
            struct(receiver_id AS sender_id, sender_id AS receiver_id, micros + 1 AS micros,
                   1 AS payment, amount AS paid)))
    """
    events = snapshot(
        _get_valid_transfers(payments).selectExpr("arrival_seq", "amount", legs_expr)
    )
    aggregates = {
        "outbound_payments": TrailingAggregate("sum", "payment", max_delay),
        "outbound_volume": TrailingAggregate("sum", "paid", max_delay),
    }
    return (
        trailing_totals(events, _CORRIDOR_KEYS, aggregates)
        .filter("payment IS NULL AND outbound_payments > 0")
        .selectExpr(*_OUTPUT_COLUMNS, *aggregates)
    )


def returned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived payments that return funds to the original sender within a day."""
    return find_round_trip_payments(tables.payments(spark, data_dir))
