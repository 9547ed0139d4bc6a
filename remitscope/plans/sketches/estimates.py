"""Quantiles, distinct counts and heavy hitters, each estimated in one scan with mergeable sketches.

Each input task produces sketches of up to a few hundred KB. These are merged per task group first,
so that no single task has to merge every partial sketch for the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from remitscope.functions.verdicts import sum_columns
from remitscope.operators.payments import typed
from remitscope.session import task_group_key
from remitscope.sources import tables
from remitscope.sources.results import save_table
from remitscope.sources.scratch import create_scratch_folder

# Output column -> source column whose distinct values are counted.
_DISTINCT_COUNTS = {
    "senders": "sender_id",
    "receivers": "receiver_id",
    "transaction_ids": "transaction_id",
}

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

# KLL quantile sketch size: about 200 KB, with a rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# Number of counters in the frequent-items sketch; keeps the count error below 0.04% of all rows.
_TRACKED_COMPANIES = 10_000


def estimate_quantiles(
    payments_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per day and overall, with a rank error within 0.1%."""
    quantiles = lit([percentile / 100 for percentile in percentiles])
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return (
        typed(payments_df)
        .filter("amount IS NOT NULL")
        .select("event_date", "amount", task_group_key().alias("bundle"))
        .groupBy("event_date", "bundle")
        .agg(
            count("*").alias("amount_rows"),
            kll_sketch_agg_double("amount", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("event_date")
        .agg(
            (grouping("event_date") == 1).alias("all_days"),
            *sum_columns(["amount_rows"]),
            kll_sketch_get_quantile_double(merged_sketch, quantiles).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percent", lit(list(percentiles))[col("index")])
        .select("all_days", "event_date", "percent", "amount_rows", "estimate")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's median, 95th and 99th percentile of amounts, daily and overall."""
    return estimate_quantiles(tables.payments(spark, data_dir))


def build_daily_sketches(payments_df: DataFrame) -> DataFrame:
    """Compute a row count and three HyperLogLog sketches per event date, including null dates."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    partial_sketches = (
        build_hll_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNTS.items()
    )
    merged_sketches = (hll_union_agg(name).alias(name) for name in _DISTINCT_COUNTS)
    return (
        typed(payments_df)
        .withColumn("bundle", task_group_key())
        .groupBy("event_date", "bundle")
        .agg(count("*").alias("total_rows"), *partial_sketches)
        .groupBy("event_date")
        .agg(*sum_columns(["total_rows"]), *merged_sketches)
    )


def merge_daily_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct senders, receivers and transactions per day, per week and overall.

    Weeks start on Monday.
    """
    metrics = [
        zeroifnull(F.sum("total_rows")).alias("total_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNTS
        ),
    ]
    periods_expr = "stack(2, 'day', event_date, 'week', trunc(event_date, 'week'))"
    by_period_df = (
        sketches_df.filter("event_date IS NOT NULL")
        .selectExpr("*", f"{periods_expr} AS (period, period_start)")
        .groupBy("period", "period_start")
        .agg(*metrics)
    )
    overall_df = sketches_df.agg(lit("all").alias("period"), *metrics)
    return by_period_df.unionByName(overall_df, allowMissingColumns=True)


def approx_active_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and merge them to estimate distinct companies and transactions per period."""
    folder = output_dir or create_scratch_folder(spark, "summaries")
    sketches_df = build_daily_sketches(tables.payments(spark, data_dir))
    return merge_daily_sketches(save_table(sketches_df, folder, "daily_summaries"))


def find_dominant_companies(
    payments_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find senders and receivers that account for at least ``min_share`` of the rows in that role.

    There are no false negatives, because the threshold is lowered by more than the sketch's maximum
    error. Companies less than 0.1 percentage points below ``min_share`` may also be reported.
    """
    threshold = min_share - 5 / _TRACKED_COMPANIES
    if threshold * _TRACKED_COMPANIES < 2:
        raise ValueError("the share is too small for the sketch to resolve")

    roles_expr = "stack(2, 'sender', sender_id, 'receiver', receiver_id) AS (company_role, company_id)"
    partial_sketch = expr(
        f"approx_top_k_accumulate(company_id, {_TRACKED_COMPANIES}) AS sketch"
    )
    merged_sketch = expr(
        f"approx_top_k_combine(sketch, {_TRACKED_COMPANIES}) AS sketch"
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))"
    return (
        payments_df.withColumn("bundle", task_group_key())
        .selectExpr("bundle", roles_expr)
        .filter("company_id IS NOT NULL")
        .groupBy("company_role", "bundle")
        .agg(count("*").alias("role_rows"), partial_sketch)
        .groupBy("company_role")
        .agg(*sum_columns(["role_rows"]), merged_sketch)
        .selectExpr(
            "company_role", f"{top_k_expr} AS (company_id, estimated_rows)", "role_rows"
        )
        .filter(col("estimated_rows") >= threshold * col("role_rows"))
    )


def approx_dominant_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which companies account for at least 0.5% of archived payments."""
    return find_dominant_companies(tables.payments(spark, data_dir))
