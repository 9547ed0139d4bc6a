"""Business rules as a baseline for the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.verdicts import CONFUSION_COLUMNS, hit_rate, sum_columns
from remitscope.operators.rules import apply_rules, plant_anomalies
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources import tables
from remitscope.sources.scratch import snapshot


def label_by_rules(payments: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Return each payment's rule violations and whether the result agrees with its fraud label."""
    return apply_rules(payments, currency_pairs).selectExpr(
        "arrival_seq",
        "massive_amount",
        "high_risk_route",
        "massive_amount OR high_risk_route AS rule_label",
        "rule_label = is_synthetic_fraud AS agrees_with_label",
    )


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the archive with the amount and route rules."""
    return label_by_rules(
        tables.payments(spark, data_dir), tables.currency_pairs(spark, data_dir)
    )


def sweep_amount_limits(payments: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Compute the rules' confusion matrix, precision and recall for each candidate amount limit.

    Every labelled amount is a candidate. The route rule flags the same rows at every limit. The
    remaining rows are counted per amount, and a running total gives those at or above each limit.
    """
    counts_by_amount = snapshot(
        apply_rules(payments.filter("is_synthetic_fraud IS NOT NULL"), currency_pairs)
        .groupBy(finite_or_null().alias("amount_limit"))
        .agg(
            expr("count_if(is_synthetic_fraud AND high_risk_route) AS risky_fraud"),
            expr(
                "count_if(NOT is_synthetic_fraud AND high_risk_route) AS risky_normal"
            ),
            expr("count_if(is_synthetic_fraud AND NOT high_risk_route) AS fraud"),
            expr("count_if(NOT is_synthetic_fraud AND NOT high_risk_route) AS normal"),
        )
    )
    totals = counts_by_amount.rows.agg(
        *sum_columns(["risky_fraud", "risky_normal", "fraud", "normal"])
    ).first()
    aggregates = {
        f"{name}_above": RunningAggregate("sum", name, "after")
        for name in ("fraud", "normal")
    }
    return (
        running_totals(counts_by_amount, [], ["amount_limit"], aggregates)
        .filter("amount_limit IS NOT NULL")
        .withColumns(
            {
                "tp": totals.risky_fraud + expr("fraud + fraud_above"),
                "fp": totals.risky_normal + expr("normal + normal_above"),
                "tn": totals.normal - expr("normal + normal_above"),
                "fn": totals.fraud - expr("fraud + fraud_above"),
            }
        )
        .select(
            "amount_limit",
            *CONFUSION_COLUMNS,
            hit_rate("tp", "fp").alias("precision_rate"),
            hit_rate("tp", "fn").alias("recall_rate"),
        )
    )


def amount_limit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules on the archive at every possible amount limit."""
    return sweep_amount_limits(
        tables.payments(spark, data_dir), tables.currency_pairs(spark, data_dir)
    )


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with labelled anomalies injected into a deterministic 5% of its rows."""
    injected = plant_anomalies(
        tables.payments(spark, data_dir), tables.currency_pairs(spark, data_dir)
    )
    return injected.select(
        "arrival_seq",
        "transaction_id",
        "planted_kind",
        "amount",
        "currency_pair",
        "is_synthetic_fraud",
    )
