"""Data for the amount-over-time chart: all points, a density grid and a downsampled version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from remitscope.functions.draws import uniform_draw
from remitscope.functions.times import utc_hour
from remitscope.functions.verdicts import is_flagged, verdict_class
from remitscope.operators.ordered import top_rows_per_group
from remitscope.operators.payments import (
    deduplicate_messages,
    timestamped_payments,
    typed,
)
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint


def all_points(audit: DataFrame) -> DataFrame:
    """Return one chart point per audit row, with its verdict class and tooltip fields."""
    return typed(audit).select(
        "event_time",
        "amount",
        verdict_class().alias("verdict_class"),
        "transaction_id",
        "sender_id",
        "currency_pair",
    )


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart points for the audit table."""
    return all_points(tables.audit(spark, data_dir))


def density_grid(audit: DataFrame) -> DataFrame:
    """Count points by hour, verdict class and number of integer digits in the amount."""
    # log10 rounds up just below a power of ten, so compare the amount to the nearest power exactly.
    exponent = "rint(log10(amount))"
    band = expr(
        f"if(amount < 1, 0, int({exponent}) + int(amount >= pow(10, {exponent})))"
    )
    return (
        typed(audit)
        .groupBy(
            utc_hour("event_time").alias("hour_start"),
            band.alias("amount_band"),
            verdict_class().alias("verdict_class"),
        )
        .agg(
            count("*").alias("points"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def chart_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table's density grid, whose size does not grow with traffic volume."""
    return density_grid(tables.audit(spark, data_dir))


def thinned_points(
    audit: DataFrame, normal_per_day: int = 200, seed: int = 42
) -> DataFrame:
    """Return all plottable alerts plus a uniform sample of each day's unflagged messages.

    ``weight`` is the number of messages each point represents.
    """
    points = checkpoint(
        timestamped_payments(
            deduplicate_messages(audit, ["amount", "tx_timestamp", "prediction_ml"])
        )
        .filter("amount IS NOT NULL")
        .drop("tx_timestamp", "micros")
    )
    unflagged = points.filter(~is_flagged())
    weights = unflagged.groupBy("event_date").agg(
        expr(f"count(*) / least(count(*), {normal_per_day}) AS weight")
    )
    random_order = [uniform_draw("arrival_seq", seed, "chart"), "arrival_seq"]
    sampled = top_rows_per_group(
        unflagged, ["event_date"], random_order, normal_per_day, "draw_no"
    )
    alerts = points.filter(is_flagged()).withColumn("weight", lit(1.0))
    return alerts.unionByName(
        sampled.join(weights, "event_date").drop("draw_no")
    ).select(
        "arrival_seq",
        "event_time",
        "amount",
        verdict_class().alias("verdict_class"),
        "weight",
    )


def chart_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table's chart points, downsampled for plotting."""
    return thinned_points(tables.audit(spark, data_dir))
