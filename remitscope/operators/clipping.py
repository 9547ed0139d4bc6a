"""Exact iterative sigma clipping in a few scans instead of one scan per iteration.

Spark aggregates each group into bins with a count, mean, variance, min and max, and all iterations
run on those bins. The result is exact unless a clipping limit falls inside a bin. In that case the
group is binned again, with progressively narrower bins near the limits just computed. The first
such limit is already exact, so every scan resolves at least one more iteration; two or three scans
usually resolve them all. Bin widths grow geometrically, so the number of bins depends on the range
of the values and not on the row count.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, var_pop

from remitscope.operators.lookup import lookup
from remitscope.operators.ordered import bucket
from remitscope.sources.scratch import checkpoint, scratch_table, snapshot

_BINS_PER_LOG_UNIT = 64

# Keep a value that lies exactly on a limit, even if rounding error puts it slightly outside.
_TOLERANCE = 1e-12

_RESULT_DDL = (
    "amount_rows bigint, kept_rows bigint, rounds int, kept_mean double, kept_sd double, "
    "kept_max double, settled boolean, limits array<double>"
)


def clip_amounts(
    amounts: DataFrame, group_col: str, num_stddevs: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip each group's finite ``amount`` values and return statistics of those retained.

    Each iteration permanently drops values strictly more than ``num_stddevs`` population standard
    deviations from the mean of the remaining values. Stops at convergence or ``max_iterations``.
    """

    def clip_group(bins: pd.DataFrame) -> pd.DataFrame:
        stats = _clip_bins(bins, num_stddevs, max_iterations)
        return pd.DataFrame([{group_col: bins[group_col][0], **stats}])

    schema = f"{group_col} {amounts.schema[group_col].dataType.simpleString()}, {_RESULT_DDL}"
    pending = amounts.withColumn("nearest", lit(0.0))
    results = []
    while True:
        group_stats = checkpoint(
            _aggregate_bins(pending, group_col)
            .groupBy(group_col)
            .applyInPandas(clip_group, schema)
        )
        results.append(group_stats.where("settled").drop("settled", "limits"))
        unresolved = snapshot(
            group_stats.where("NOT settled").select(group_col, "limits"), scratch_table
        )
        if unresolved.count == 0:
            return reduce(DataFrame.unionByName, results)
        with_limits = lookup(amounts, unresolved, [group_col]).where(
            "limits IS NOT NULL"
        )
        pending = _with_nearest_limit(with_limits, most_limits=2 * max_iterations)


def _with_nearest_limit(amounts: DataFrame, most_limits: int) -> DataFrame:
    lower = "get(limits, passed - 1)"
    upper = "get(limits, passed)"
    nearest = (
        f"if({upper} - amount < amount - {lower}, {upper}, coalesce({lower}, {upper}))"
    )
    bucketed = amounts.withColumn("passed", bucket("amount", "limits", most_limits))
    return bucketed.withColumn("nearest", expr(nearest))


def _aggregate_bins(amounts: DataFrame, group_col: str) -> DataFrame:
    distance = f"floor(ln(abs(amount - nearest)) * {_BINS_PER_LOG_UNIT}) AS distance"
    bin_keys = ["nearest", expr("amount > nearest AS side"), expr(distance)]
    return amounts.groupBy(group_col, *bin_keys).agg(
        count("*").alias("rows"),
        avg("amount").alias("centre"),
        var_pop("amount").alias("variance"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )


def _clip_bins(bins: pd.DataFrame, num_stddevs: float, max_iterations: int) -> dict:
    retained_bins = (
        bins[["rows", "centre", "variance", "low", "high"]]
        .sort_values("low")
        .to_numpy()
        .T
    )
    min_amount = bins["low"].min()
    max_amount = bins["high"].max()
    limits, is_exact = [], True
    for iteration in range(max_iterations + 1):
        counts, bin_means, variances, mins, maxs = retained_bins
        if mins.min() == maxs.max():
            mean, stddev = mins.min(), 0.0
            break
        mean = np.average(bin_means, weights=counts)
        stddev = np.sqrt(
            np.average(variances + (bin_means - mean) ** 2, weights=counts)
        )
        if iteration == max_iterations or not np.isfinite(stddev):
            break
        max_deviation = num_stddevs * stddev * (1 + _TOLERANCE)
        lower = mean - max_deviation
        upper = mean + max_deviation
        limits += [lower, upper]
        is_exact &= not (
            ((mins < lower) & (lower <= maxs)) | ((mins <= upper) & (upper < maxs))
        ).any()
        clamped_means = np.clip(bin_means, mins, maxs)
        within_limits = (lower <= clamped_means) & (clamped_means <= upper)
        if within_limits.all():
            break
        retained_bins = retained_bins[:, within_limits]
    return {
        "amount_rows": bins["rows"].sum(),
        "kept_rows": int(counts.sum()),
        "rounds": iteration,
        "kept_mean": mean,
        "kept_sd": stddev,
        "kept_max": maxs.max(),
        "settled": is_exact,
        "limits": sorted(
            limit for limit in limits if min_amount <= limit <= max_amount
        ),
    }
