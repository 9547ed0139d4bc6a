"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one aggregation buffer. This
module instead computes value counts and ranks them with a distributed running total.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from remitscope.operators.lookup import lookup
from remitscope.operators.ordered import number_rows
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources.scratch import Snapshot, snapshot

_BINS_PER_LOG_UNIT = 128


def count_values(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> Snapshot:
    """Return one row per group and non-null value, with its ``occurrences`` and ``extra_aggs``."""
    non_null = df.filter(isnotnull(column))
    return snapshot(
        non_null.groupBy(*group_cols, column).agg(
            count("*").alias("occurrences"), *extra_aggs
        )
    )


def count_values_near_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Iterable[Fraction],
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
) -> Snapshot:
    """Count finite values like ``count_values``, keeping exact values only near ``quantiles``.

    The first scan builds a histogram with log-scale bins under 1% wide. The second collapses each
    bin that is not near a quantile to its minimum value. This moves no row across a quantile and
    leaves only a small fraction of the distinct values to shuffle.
    """
    bin_expr = (
        f"bigint(signum({column})) * floor(log1p(abs({column})) * {_BINS_PER_LOG_UNIT})"
    )
    binned = df.withColumn("_band", expr(bin_expr))
    histogram = count_values(
        binned, "_band", group_cols, F.min(column).alias("_lowest")
    )
    near_quantile = " OR ".join(
        f"value_rows * {float(quantile)}D - rows_below BETWEEN -2 AND occurrences + 2"
        for quantile in quantiles
    )
    collapsible_bins = with_ranks(histogram, "_band", group_cols).filter(
        f"NOT ({near_quantile})"
    )
    join_keys = [*group_cols, "_band"]
    joined = lookup(
        binned, snapshot(collapsible_bins.select(*join_keys, "_lowest")), join_keys
    )
    return count_values(
        joined.withColumn(column, coalesce("_lowest", column)),
        column,
        group_cols,
        *extra_aggs,
    )


def with_ranks(
    value_counts: Snapshot, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_below`` (rows in the group with a lower value) and ``value_rows`` (group size)."""
    aggs = {
        "rows_below": RunningAggregate("sum", "occurrences", "before"),
        "value_rows": RunningAggregate("sum", "occurrences", "group"),
    }
    return running_totals(value_counts, group_cols, [column], aggs)


def value_at_rank(column: str, rank_expr: str) -> Column:
    """Aggregate ``with_ranks`` output to the value at ``rank_expr``, a zero-based rank in SQL."""
    contains_rank = f"{rank_expr} BETWEEN rows_below AND rows_below + occurrences - 1"
    return expr(f"max(if({contains_rank}, {column}, NULL))")


def percentiles(
    value_counts: Snapshot,
    column: str,
    quantiles: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a linearly interpolated percentile per named quantile."""

    def interpolate(quantile: Fraction) -> Column:
        # Use integer arithmetic so that floating-point error cannot make a whole rank fractional.
        numerator = f"(value_rows - 1) * {quantile.numerator}"
        denominator = quantile.denominator
        lower = value_at_rank(column, f"{numerator} div {denominator}")
        upper = value_at_rank(
            column, f"({numerator} + {denominator - 1}) div {denominator}"
        )
        return lower + (upper - lower) * expr(
            f"max({numerator} % {denominator}) / {denominator}"
        )

    return (
        with_ranks(value_counts, column, group_cols)
        .groupBy(*group_cols)
        .agg(
            *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
        )
    )


def equal_range_predicates(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build predicates for ascending ranges that evenly split the distinct values of ``column``."""
    values = number_rows(df.select(column).distinct(), [column])
    num_values = values.count()
    positions = [num_values * i // num_ranges for i in range(1, num_ranges)]
    bounds = dict(
        values.filter(col("position").isin(positions))
        .select("position", column)
        .collect()
    )
    at_or_above = [
        lit(True),
        *(col(column) >= bounds.get(pos) for pos in positions),
        lit(False),
    ]
    return [lower & ~upper for lower, upper in zip(at_or_above, at_or_above[1:])]
