"""Predicates and aggregates over predictions (``prediction_ml``) and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from remitscope.functions import ColumnOrName, as_column
from remitscope.functions.amounts import volume
from remitscope.policy import ALARM_PERCENT, ANOMALY_CLASS, NORMAL_CLASS
from remitscope.schema import ANOMALY, NORMAL

TRAFFIC_COLUMNS = ["total_rows", "volume", "flagged_rows"]
CONFUSION_COLUMNS = ["tp", "fp", "tn", "fn"]
LABEL_COLUMNS = ["fraud_rows", "normal_rows"]


def predict_anomaly(
    score: ColumnOrName = "score", threshold: ColumnOrName = "threshold"
) -> Column:
    """Return ``ANOMALY`` if the score strictly exceeds the threshold, otherwise ``NORMAL``."""
    return when(as_column(score) > as_column(threshold), ANOMALY).otherwise(NORMAL)


def is_flagged() -> Column:
    """Return whether a row is predicted to be anomalous; false for a null prediction."""
    return expr(f"prediction_ml <=> {ANOMALY}")


def verdict_class() -> Column:
    """Return the predicted class name shown on the dashboard."""
    return when(is_flagged(), ANOMALY_CLASS).otherwise(NORMAL_CLASS)


def severity_order() -> Column:
    """Return a sort key for duplicate messages: anomalies first, null predictions last."""
    return coalesce(col("prediction_ml").cast("long"), lit(2**31))


def traffic_counts() -> list[Column]:
    """Return aggregates for the total row count, payment volume and flagged row count."""
    return [
        count("*").alias("total_rows"),
        volume().alias("volume"),
        count_if(is_flagged()).alias("flagged_rows"),
    ]


def confusion_counts() -> list[Column]:
    """Return confusion matrix aggregates, excluding rows with a null prediction or label."""
    return [
        expr(f"count_if(prediction_ml = {ANOMALY} AND is_synthetic_fraud) AS tp"),
        expr(f"count_if(prediction_ml = {ANOMALY} AND NOT is_synthetic_fraud) AS fp"),
        expr(f"count_if(prediction_ml = {NORMAL} AND NOT is_synthetic_fraud) AS tn"),
        expr(f"count_if(prediction_ml = {NORMAL} AND is_synthetic_fraud) AS fn"),
    ]


def label_counts() -> list[Column]:
    """Return aggregates that count the rows labelled as fraud and as normal."""
    return [
        expr("count_if(is_synthetic_fraud) AS fraud_rows"),
        expr("count_if(NOT is_synthetic_fraud) AS normal_rows"),
    ]


def sum_columns(column_names: list[str]) -> list[Column]:
    """Sum partial counts or volumes, keeping the column names and defaulting to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def flagged_pct() -> Column:
    """Return ``flagged_rows`` as a percentage of ``total_rows``, or null if there are no rows."""
    return expr("try_divide(100D * flagged_rows, total_rows)")


def exceeds_alarm_threshold() -> Column:
    """Return whether the flagged rate strictly exceeds the alarm threshold, using integer math."""
    return expr(f"100 * flagged_rows > {ALARM_PERCENT} * total_rows")


def hit_rate(hits: ColumnOrName, misses: ColumnOrName) -> Column:
    """Compute precision or recall as ``hits / (hits + misses)``; null if both are 0."""
    return try_divide(hits, as_column(hits) + as_column(misses))
