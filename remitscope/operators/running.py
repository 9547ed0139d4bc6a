"""Distributed running totals that avoid moving a whole table or group into one partition.

A standard window function sorts each group in a single task. This module instead range-partitions
the rows into slices of similar size. Slices are processed independently, and a summary with a fixed
number of rows per slice carries the totals across slice boundaries. Inputs of up to
``MIN_SLICE_ROWS`` rows use a single slice.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from remitscope.operators.lookup import null_safe_left_join
from remitscope.operators.ordered import bucket
from remitscope.session import task_count
from remitscope.sources.scratch import Snapshot

MIN_SLICE_ROWS = 50_000

_SLICES_PER_TASK = 8
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16


class RunningAggregate(NamedTuple):
    """An aggregate of one column over the rows ``before`` or ``after`` a row, or its whole group.

    Only ``group`` includes the current row. Over an empty frame, sum is 0 and min and max are null.
    """

    kind: Literal["sum", "min", "max"]
    column: str
    over: Literal["before", "after", "group"] = "before"

    def window(self, group_cols: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build this aggregate as a standard window expression."""
        spec = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
        if self.over != "group":
            direction = "ASC" if self.over == "before" else "DESC"
            spec += (
                f" ORDER BY {', '.join(f'{column} {direction}' for column in order_by)}"
            )
            spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return expr(f"{self.kind}({self.column}) OVER ({spec})")

    def merge(self, *parts: str) -> Column:
        """Merge partial aggregate columns, any of which may be null."""
        if self.kind == "sum":
            return expr(" + ".join(f"coalesce({part}, 0)" for part in parts))
        return expr(
            f"{'least' if self.kind == 'min' else 'greatest'}(NULL, {', '.join(parts)})"
        )


def running_totals(
    table: Snapshot,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column for each of ``aggs``, computed per group in ascending ``order_by`` order.

    ``order_by`` should uniquely identify the rows within a group. The rows are shuffled once.
    """
    # The order between groups does not matter, so sort them by a hash, which is cheap to compare.
    group_hash = xxhash64(lit(0), *group_cols).alias("group")
    keyed = table.rows.withColumn("_place", struct(group_hash, *order_by))
    bounds = _choose_slice_boundaries(keyed.select("_place"), table.count)
    sliced = _with_slice(keyed, bounds)
    partials = sliced.withColumns(
        {
            name: agg.window([*group_cols, "_slice"], order_by)
            for name, agg in aggs.items()
        }
    )
    if not bounds:
        return partials.select(
            *table.rows.columns, *(a.merge(n).alias(n) for n, a in aggs.items())
        )

    def merge_carry_over(name: str, agg: RunningAggregate) -> Column:
        if agg.over == "group":
            return agg.merge(f"coalesce(_carried_{name}, {name})")
        return agg.merge(f"_carried_{name}", name)

    carry_over = broadcast(_carry_over_totals(sliced, group_cols, aggs))
    return null_safe_left_join(partials, carry_over, [*group_cols, "_slice"]).select(
        *table.rows.columns,
        *(merge_carry_over(name, agg).alias(name) for name, agg in aggs.items()),
    )


def _choose_slice_boundaries(sort_keys: DataFrame, row_count: int) -> list[Row]:
    """Sample up to about ``_MAX_SLICES`` evenly spaced boundaries, as (``group``, ``json``) rows.

    Sampling only affects how balanced the slices are; any boundaries give the same totals.
    """
    target_slices = task_count(sort_keys.sparkSession) * _SLICES_PER_TASK
    num_slices = min(math.ceil(row_count / MIN_SLICE_ROWS), target_slices, _MAX_SLICES)
    if num_slices <= 1:
        return []
    step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    return (
        sort_keys.sample(step * num_slices / row_count, seed=0)
        .selectExpr("posexplode(sort_array(collect_list(_place))) AS (number, place)")
        .filter(f"(number + 1) % {step} = 0")
        .selectExpr("place.group", "to_json(place) AS json")
        .collect()
    )


def _with_slice(df: DataFrame, bounds: list[Row]) -> DataFrame:
    """Flag groups that contain a boundary as ``_cut`` and assign their rows a ``_slice`` index.

    The index is the number of boundaries at or below the row's sort key.
    """
    if not bounds:
        return df.withColumn("_slice", lit(0))
    # Use identical types on both sides to avoid casting the sort key at each binary search step.
    key_type = df.schema["_place"].dataType.simpleString()
    edges = from_json(
        lit(f"[{','.join(row.json for row in bounds)}]"), f"array<{key_type}>"
    )
    split_groups = ", ".join(
        f"{group}L" for group in sorted({row.group for row in bounds})
    )
    slice_idx = bucket("_place", sort_array(edges), len(bounds))
    return (
        df.withColumn("_cut", expr(f"_place.group IN ({split_groups})"))
        .withColumn("_place", col("_place").cast(key_type))
        .withColumn("_slice", when(col("_cut"), slice_idx))
    )


def _carry_over_totals(
    sliced: DataFrame, group_cols: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the totals carried into each slice of a split group from its other slices.

    The result has at most two rows per boundary.
    """
    slice_totals = (
        sliced.filter("_cut")
        .groupBy(*group_cols, "_slice")
        .agg(
            *(expr(f"{agg.kind}({agg.column}) AS {name}") for name, agg in aggs.items())
        )
    )
    carry_over_cols = (
        agg._replace(column=name)
        .window(group_cols, ["_slice"])
        .alias(f"_carried_{name}")
        for name, agg in aggs.items()
    )
    return slice_totals.select(*group_cols, "_slice", *carry_over_cols)
