"""Single-pass, skew-tolerant sliding windows over the last N rows or a trailing time range.

Spark recomputes a sliding frame for every row and processes each key in a single task. This module
splits the ordering column into blocks of the window length. Each window is then a suffix of one
block plus a prefix of the next: two running aggregates, each O(1) per row. Amounts are never
subtracted, so a very large value leaves no floating-point error once it has left the window.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    zeroifnull,
)

from remitscope.functions.times import floor_to
from remitscope.operators.lookup import lookup
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources.scratch import Snapshot, snapshot

BUSY_BLOCK_ROWS = 1000

_SAMPLES_PER_HOT_BLOCK = 10


def trailing_moments(
    numbered_df: DataFrame,
    value: str,
    size: int,
    group_cols: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add the count, mean and population stddev of ``value`` over the last ``size`` rows.

    ``numbered_df`` must have a contiguous ``position`` within each group. Null values occupy a row
    of the window but are not counted. Adds ``window_rows``, ``window_mean`` and ``window_sd``.
    """
    # Emit each row twice: at its own position and at the position where it leaves the window.
    boundaries = numbered_df.withColumn(
        "_leaving", explode(lit([False, True]))
    ).withColumn("position", expr(f"position + if(_leaving, {size}, 0)"))
    boundaries = boundaries.withColumns(
        {
            "_block": floor_to("position", size),
            "_step": expr(f"2 * position + int(_leaving != {include_current})"),
            "_head": expr(f"if(_leaving, NULL, {value})"),
            "_tail": expr(f"if(_leaving, {value}, NULL)"),
        }
    )
    block_window = Window.partitionBy(*group_cols, "_block")
    end = 0 if include_current else -1
    frames = {
        "_head": block_window.orderBy(asc("_step")).rowsBetween(
            Window.unboundedPreceding, end
        ),
        "_tail": block_window.orderBy(desc("_step")).rowsBetween(
            Window.unboundedPreceding, end
        ),
    }
    partial_stats = boundaries.withColumns(
        {
            f"{part}_{agg_name}": expr(f"{agg_name}({part})").over(frame)
            for part, frame in frames.items()
            for agg_name in ("count", "avg", "var_pop", "min", "max")
        }
    ).filter("NOT _leaving")

    def weighted_sum_sql(agg_name: str) -> str:
        return " + ".join(
            f"coalesce({part}_count * {part}_{agg_name}, 0)" for part in frames
        )

    count = "(_head_count + _tail_count)"
    min_value = "least(_head_min, _tail_min)"
    is_constant = f"{min_value} = greatest(_head_max, _tail_max)"
    between_ss = f"try_divide(pow(_head_avg - _tail_avg, 2) * _head_count * _tail_count, {count})"
    variance = f"try_divide({weighted_sum_sql('var_pop')} + coalesce({between_ss}, 0), {count})"
    return partial_stats.selectExpr(
        *numbered_df.columns,
        f"{count} AS window_rows",
        f"if({is_constant}, {min_value}, try_divide({weighted_sum_sql('avg')}, {count})) AS window_mean",
        f"if({is_constant}, 0D, sqrt({variance})) AS window_sd",
    )


class TrailingAggregate(NamedTuple):
    """A column aggregate over the last ``span`` microseconds (start exclusive, end inclusive)."""

    kind: Literal["sum", "min", "max"]
    column: str
    span: int


def trailing_totals(
    events: Snapshot, keys: Sequence[str], aggregates: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add trailing time-window aggregates to each event, partitioned by ``keys``.

    Events need a ``micros`` timestamp and an ``arrival_seq``, used to distribute large groups of
    tied timestamps. Most keys have few events per window and use Spark's sliding frames; hot keys
    use block-based aggregation.
    """
    block = max(agg.span for agg in aggregates.values())
    if any(agg.span < block and agg.kind != "sum" for agg in aggregates.values()):
        raise ValueError("only a sum can have a shorter span than the other totals")
    if events.count <= BUSY_BLOCK_ROWS:
        return _aggregate_by_sliding_windows(events.rows, keys, aggregates)
    hot_keys = snapshot(_find_hot_keys(events.rows, keys, block))
    if hot_keys.count == 0:
        return _aggregate_by_sliding_windows(events.rows, keys, aggregates)
    tagged_df = lookup(events.rows, hot_keys, keys)
    cold_df, hot_df = (
        tagged_df.filter(condition).drop("_busy")
        for condition in ("_busy IS NULL", "_busy")
    )
    return _aggregate_by_sliding_windows(cold_df, keys, aggregates).union(
        _aggregate_by_blocks(snapshot(hot_df), keys, aggregates)
    )


def _find_hot_keys(events: DataFrame, keys: Sequence[str], block: int) -> DataFrame:
    """Return the keys with an estimated ``BUSY_BLOCK_ROWS`` or more events in any block.

    Sampling only selects the aggregation strategy for a key; both strategies give the same results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_BLOCK / BUSY_BLOCK_ROWS)
    return (
        events.sample(fraction, seed=0)
        .groupBy(*keys, floor_to("micros", block))
        .count()
        .filter(col("count") >= fraction * BUSY_BLOCK_ROWS)
        .select(*keys, lit(True).alias("_busy"))
        .distinct()
    )


def _aggregate_by_sliding_windows(
    events: DataFrame, keys: Sequence[str], aggregates: Mapping[str, TrailingAggregate]
) -> DataFrame:
    def build_window_expr(agg: TrailingAggregate) -> Column:
        frame = (
            Window.partitionBy(*keys).orderBy("micros").rangeBetween(1 - agg.span, 0)
        )
        result = expr(f"{agg.kind}({agg.column})").over(frame)
        return zeroifnull(result) if agg.kind == "sum" else result

    return events.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    )


def _aggregate_by_blocks(
    events: Snapshot, keys: Sequence[str], aggregates: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Compute trailing aggregates by merging running aggregates within time blocks.

    Each event yields a probe row that reads the aggregates, plus boundary rows where it enters and
    leaves the windows. The block length is the longest span. A shorter span can end within a block,
    in which case the value is retracted by subtraction, which is exact only for counts.
    """
    spans = sorted({agg.span for agg in aggregates.values()})
    block = spans[-1]

    def build_boundary(offset: int) -> Column:
        """Build the struct for an event's window entry (offset 0) or exit (offset = span)."""
        crosses_block = f"pmod(micros, {block}) + {offset} >= {block}"
        fields = [f"micros + {offset} AS micros"]
        for name, agg in aggregates.items():
            head = tail = "NULL"
            if offset == 0:
                head = agg.column
            elif offset == agg.span == block:
                tail = agg.column
            elif offset == agg.span:
                head = f"if({crosses_block}, NULL, -{agg.column})"
                tail = f"if({crosses_block}, {agg.column}, NULL)"
            fields += [f"{head} AS _head_{name}", f"{tail} AS _tail_{name}"]
        return expr(f"struct({', '.join(fields)})")

    offsets = [0, *spans]
    probes = events.rows.withColumn("_probe", lit(True))
    expanded_df = (
        events.rows.dropna(
            "all", subset=list({agg.column for agg in aggregates.values()})
        )
        .select(*keys, "arrival_seq", inline(array(*map(build_boundary, offsets))))
        .withColumn("_probe", lit(False))
        .unionByName(probes, allowMissingColumns=True)
        .withColumn("_block", floor_to("micros", block))
    )
    partial_aggs, merged_cols = {}, []
    for name, agg in aggregates.items():
        partial_aggs[f"_entered_{name}"] = RunningAggregate(
            agg.kind, f"_head_{name}", "before"
        )
        partial_aggs[f"_staying_{name}"] = tail_agg = RunningAggregate(
            agg.kind, f"_tail_{name}", "after"
        )
        merged_cols.append(
            tail_agg.merge(f"_entered_{name}", f"_staying_{name}").alias(name)
        )
    rows_per_event = len(offsets) + 1
    running_df = running_totals(
        Snapshot(
            expanded_df, rows_per_event * events.count, rows_per_event * events.bytes
        ),
        [*keys, "_block"],
        ["micros", "_probe", "arrival_seq"],
        partial_aggs,
    )
    return running_df.filter("_probe").select(*events.rows.columns, *merged_cols)
