"""Baseline amount statistics per currency pair, and feature drift detection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, ln, when

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.verdicts import sum_columns
from remitscope.operators.clipping import clip_amounts
from remitscope.operators.lookup import lookup
from remitscope.operators.payments import typed
from remitscope.operators.percentiles import (
    percentiles,
    count_values_near_quantiles,
    value_at_rank,
    with_ranks,
)
from remitscope.sources import tables
from remitscope.sources.scratch import snapshot

_PAIR_KEYS = ["currency_pair"]

# Additive smoothing for bin counts, so that empty bins have a non-zero proportion.
_BIN_SMOOTHING = 0.5


def _filter_finite_amounts(payments: DataFrame) -> DataFrame:
    return payments.filter(finite_or_null().isNotNull())


def pair_thresholds(
    payments: DataFrame, quantile: Fraction = Fraction(95, 100)
) -> DataFrame:
    """Compute each pair's exact median, upper threshold, and row and fraud counts above it."""
    fraud_count = count_if("is_synthetic_fraud").alias("frauds")
    quantiles = {"median_amount": Fraction(1, 2), "threshold": quantile}
    amount_counts = count_values_near_quantiles(
        _filter_finite_amounts(payments),
        "amount",
        quantiles.values(),
        _PAIR_KEYS,
        fraud_count,
    )
    thresholds = snapshot(percentiles(amount_counts, "amount", quantiles, _PAIR_KEYS))
    return (
        lookup(amount_counts.rows, thresholds, _PAIR_KEYS)
        .groupBy("currency_pair")
        .agg(
            F.sum("occurrences").alias("amount_rows"),
            *(F.max(name).alias(name) for name in quantiles),
            expr("sum(if(amount > threshold, occurrences, 0)) AS rows_above"),
            expr("sum(if(amount > threshold, frauds, 0)) AS fraud_above"),
        )
    )


def amount_thresholds_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th percentile amount for each currency pair in the archive."""
    return pair_thresholds(tables.payments(spark, data_dir))


def clipped_baselines(
    payments: DataFrame, num_stddevs: float = 3.0, iterations: int = 20
) -> DataFrame:
    """Compute each pair's mean, standard deviation and maximum after sigma-clipping outliers."""
    amounts = _filter_finite_amounts(payments).select("currency_pair", "amount")
    return clip_amounts(amounts, "currency_pair", num_stddevs, iterations)


def clipped_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline amount statistics for each pair in the archive, excluding outliers."""
    return clipped_baselines(tables.payments(spark, data_dir))


def measure_drift(
    payments: DataFrame, history: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the daily population stability index (PSI) of amounts and unseen-pair row count.

    Amounts are binned at the exact quantiles of ``history``; pairs absent from it are unseen.
    """
    quantiles = [Fraction(k, num_bins) for k in range(1, num_bins)]
    baseline = count_values_near_quantiles(
        _filter_finite_amounts(history), "amount", quantiles
    )
    ranks = (
        f"({k} * value_rows + {num_bins - 1}) div {num_bins} - 1"
        for k in range(1, num_bins)
    )
    edges = (
        with_ranks(baseline, "amount")
        .agg(*(value_at_rank("amount", r) for r in ranks))
        .first()
    )
    bin_no = sum((col("amount") > edge).cast("int") for edge in edges)
    expected_counts = dict(baseline.rows.groupBy(bin_no).sum("occurrences").collect())

    bin_cols = [f"bin_{i}" for i in range(num_bins)]
    by_pair = (
        typed(payments)
        .withColumn("bin_no", bin_no)
        .groupBy("event_date", "currency_pair")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                expr(f"count_if(bin_no = {i}) AS {name}")
                for i, name in enumerate(bin_cols)
            ),
        )
    )
    known_pairs = snapshot(
        history.select("currency_pair", lit(True).alias("known")).distinct()
    )
    unseen_count = "if(currency_pair IS NOT NULL AND known IS NULL, total_rows, 0)"
    psi = _population_stability_index(
        bin_cols, [expected_counts.get(i, 0) for i in range(num_bins)]
    )
    return (
        lookup(by_pair, known_pairs, _PAIR_KEYS)
        .groupBy("event_date")
        .agg(
            *sum_columns(["total_rows", *bin_cols]),
            expr(f"sum({unseen_count}) AS unseen_pair_rows"),
        )
        .select("event_date", "total_rows", psi.alias("amount_psi"), "unseen_pair_rows")
    )


def _population_stability_index(
    observed_cols: list[str], expected_counts: list[int]
) -> Column:
    """Return the PSI of the bin counts in ``observed_cols``, or null if they are all 0."""
    total = expr(" + ".join(observed_cols))
    smoothing = _BIN_SMOOTHING * len(observed_cols)
    terms = []
    for name, count in zip(observed_cols, expected_counts):
        observed_share = (col(name) + _BIN_SMOOTHING) / (total + smoothing)
        expected_share = (count + _BIN_SMOOTHING) / (sum(expected_counts) + smoothing)
        terms.append(
            (observed_share - expected_share) * ln(observed_share / expected_share)
        )
    return when(total > 0, sum(terms))


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the archived payments, using the audit table as the baseline."""
    return measure_drift(
        tables.payments(spark, data_dir), tables.audit(spark, data_dir)
    )
