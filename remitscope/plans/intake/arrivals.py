"""Event time normalisation, late-arrival profiling and backfill batch planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from remitscope.functions.amounts import volume
from remitscope.functions.times import SECOND, iso_text
from remitscope.operators.lookup import lookup
from remitscope.operators.ordered import number_rows
from remitscope.operators.payments import timestamped_payments, typed
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.policy import CONTEXT_ROWS
from remitscope.sources import tables
from remitscope.sources.scratch import snapshot


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's time as a timestamp, UTC date and ISO string; null if unparseable."""
    return typed(tables.payments(spark, data_dir)).select(
        "arrival_seq",
        "event_time",
        "event_date",
        iso_text("event_time", zero_fraction=False).alias("iso_text"),
    )


def profile_lateness(
    payments: DataFrame, watermark_delays: Sequence[int] = (0, 60, 600, 3600, 86_400)
) -> DataFrame:
    """Report the payments, frauds and volume that each watermark delay (in seconds) would drop.

    A row is late if it lags the maximum event time of all earlier batches by more than the delay.
    """
    payments = timestamped_payments(payments)
    batches = snapshot(
        payments.groupBy("batch_id").agg(F.max("micros").alias("latest"))
    )
    watermarks = running_totals(
        batches, [], ["batch_id"], {"mark": RunningAggregate("max", "latest")}
    )

    def build_metrics(delay_seconds: int) -> Column:
        is_late = expr(f"mark - micros > {delay_seconds * SECOND}")
        return struct(
            lit(delay_seconds).alias("allowance_seconds"),
            count("micros").alias("timed_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(is_late & col("is_synthetic_fraud")).alias("late_fraud_rows"),
            volume(is_late).alias("late_volume"),
        )

    with_watermarks = lookup(payments, snapshot(watermarks), ["batch_id"])
    return with_watermarks.select(inline(array(*map(build_metrics, watermark_delays))))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late payments in the archive for watermark delays from zero to one day."""
    return profile_lateness(tables.payments(spark, data_dir))


def plan_batches(
    messages: DataFrame, batch_rows: int = 400, context_rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Split a backlog into fixed-size batches and return each batch's and context's offsets."""
    numbered = number_rows(messages.select("msg_offset"), ["msg_offset"])
    total_rows = numbered.count()
    context_rows = max(context_rows, batch_rows)
    last_position = f"least(position + {context_rows}, {total_rows}) - 1"
    batch_numbers = expr(
        f"sequence(position div {batch_rows}, ({last_position}) div {batch_rows})"
    )
    in_batch_offset = expr(
        f"if(position div {batch_rows} = batch_no, msg_offset, NULL)"
    )
    return (
        numbered.withColumn("batch_no", explode(batch_numbers))
        .filter(
            f"position >= least((batch_no + 1) * {batch_rows}, {total_rows}) - {context_rows}"
        )
        .groupBy("batch_no")
        .agg(
            count(in_batch_offset).alias("batch_rows"),
            F.min(in_batch_offset).alias("first_offset"),
            F.max(in_batch_offset).alias("last_offset"),
            count("*").alias("context_rows"),
            F.min("msg_offset").alias("context_first_offset"),
        )
    )


def plan_backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic's backlog into batches of 400 that a backfill can read independently."""
    return plan_batches(tables.messages(spark, data_dir))
