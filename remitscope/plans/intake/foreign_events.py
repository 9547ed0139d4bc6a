"""Map events from an external system to the payment schema so that any job can process them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, get, lit, pmod, when
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.times import from_utc_clock, iso_text
from remitscope.operators.messages import with_json_fields
from remitscope.policy import HIGH_RISK_PAIRS, ORDINARY_PAIRS
from remitscope.sources import tables

# Company IDs consist of this prefix and a five-digit number.
_COMPANY_PREFIX = "CMP-"
_MIN_COMPANY_ID = 10_000
_NUM_COMPANIES = 90_000

_PROPS_SCHEMA = StructType([StructField("k", LongType())])


def map_events_to_payments(
    events: DataFrame, amount_limit: float = 200_000.0, high_risk_threshold: int = 97
) -> DataFrame:
    """Map each event to a payment.

    The user is the sender and ``value`` is the amount in thousands. The integer ``k`` in the JSON
    ``props`` selects the currency pair, which is high-risk when ``k >= high_risk_threshold``. The
    fraud label follows the business rules, using ``amount_limit``.
    """

    def format_company_id(number: Column) -> Column:
        return concat(
            lit(_COMPANY_PREFIX), number.cast("decimal(20)") + _MIN_COMPANY_ID
        )

    def select_pair(pairs: Sequence[str], index: Column) -> Column:
        return get(lit(list(pairs)), pmod(index, lit(len(pairs))).cast("int"))

    k = col("k")
    is_high_risk = k >= high_risk_threshold
    pair = when(is_high_risk, select_pair(HIGH_RISK_PAIRS, col("event_id")))
    receiver_sql = f"pmod(7 * (user_id % {_NUM_COMPANIES}) + event_id % {_NUM_COMPANIES}, {_NUM_COMPANIES})"
    amount = F.round(finite_or_null(col("value") * 1000), 2)
    is_ntz = isinstance(events.schema["ts"].dataType, TimestampNTZType)
    return with_json_fields(events, col("props"), _PROPS_SCHEMA).select(
        concat(lit("TX-"), "event_id").alias("transaction_id"),
        format_company_id(col("user_id")).alias("sender_id"),
        format_company_id(expr(receiver_sql)).alias("receiver_id"),
        amount.alias("amount"),
        pair.otherwise(select_pair(ORDINARY_PAIRS, k)).alias("currency_pair"),
        col("event_type").alias("merchant_category"),
        iso_text(from_utc_clock("ts") if is_ntz else "ts").alias("tx_timestamp"),
        coalesce((amount >= amount_limit) | is_high_risk, lit(False)).alias(
            "is_synthetic_fraud"
        ),
    )


def events_as_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the events table to payments for use by the publisher and the scorer."""
    return map_events_to_payments(tables.events(spark, data_dir))
