"""Rolling-window payment features, computed globally or per sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitscope.functions.amounts import fill_missing_amount, finite_or_null, z_score
from remitscope.functions.times import DAY, HOUR
from remitscope.operators.ordered import number_rows
from remitscope.operators.payments import timestamped_payments
from remitscope.operators.trailing import (
    TrailingAggregate,
    trailing_moments,
    trailing_totals,
)
from remitscope.policy import CONTEXT_ROWS
from remitscope.schema import ARRIVAL_ORDER
from remitscope.sources import tables
from remitscope.sources.scratch import snapshot


def add_rolling_amount_stats(
    payments: DataFrame, window_rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Standardise each amount over the last ``window_rows`` payments, including the current one.

    This matches the scaler when messages arrive one at a time. Missing amounts are treated as 0.
    """
    numbered = number_rows(
        payments.select(*ARRIVAL_ORDER, fill_missing_amount().alias("amount")),
        ARRIVAL_ORDER,
    )
    return trailing_moments(numbered, "amount", window_rows).select(
        "arrival_seq",
        "window_rows",
        "window_mean",
        "window_sd",
        z_score("amount", "window_mean", "window_sd").alias("amount_z"),
    )


def rolling_amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each archived amount over the last 1000 payments."""
    return add_rolling_amount_stats(tables.payments(spark, data_dir))


def compare_with_sender(
    payments: DataFrame, history_rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Standardise each amount over the finite amounts of its sender's previous payments."""
    order_cols = ["sender_id", *ARRIVAL_ORDER]
    sender_payments = payments.filter("sender_id IS NOT NULL").select(
        *order_cols, finite_or_null().alias("amount")
    )
    history_stats = trailing_moments(
        number_rows(sender_payments, order_cols),
        "amount",
        history_rows,
        ["sender_id"],
        include_current=False,
    )
    return history_stats.select(
        "arrival_seq",
        "sender_id",
        col("window_rows").alias("history_amounts"),
        col("window_mean").alias("history_mean"),
        col("window_sd").alias("history_sd"),
        z_score("amount", "window_mean", "window_sd").alias("amount_z"),
    )


def sender_rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each archived amount over its sender's previous 1000 payments."""
    return compare_with_sender(tables.payments(spark, data_dir))


def compute_velocity_features(payments: DataFrame) -> DataFrame:
    """Compute the sender's trailing 1h and 24h activity at each payment, by event time.

    ``volume_24h`` exposes structuring, where a large sum is split into ordinary-sized payments.
    """
    sender_payments = timestamped_payments(payments.filter("sender_id IS NOT NULL"))
    sender_payments = snapshot(
        sender_payments.select("arrival_seq", "sender_id", "micros", "amount")
    )
    aggregates = {
        "payments_1h": TrailingAggregate("sum", "one", HOUR),
        "payments_24h": TrailingAggregate("sum", "one", DAY),
        "volume_24h": TrailingAggregate("sum", "amount", DAY),
    }
    return trailing_totals(
        sender_payments.with_numbers(one="1"), ["sender_id"], aggregates
    ).selectExpr(
        "arrival_seq",
        "sender_id",
        "timestamp_micros(micros) AS event_time",
        *aggregates
    )


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender velocity features for each archived payment."""
    return compute_velocity_features(tables.payments(spark, data_dir))
