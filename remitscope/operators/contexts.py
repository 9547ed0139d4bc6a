"""Build the context of a micro-batch: all its rows, padded with the most recent earlier rows.

A small batch is a poor baseline, so its model is also trained on recent traffic. A batch that is
at least as large as the context size is its own context. Recency is based only on arrival order.

A *context table* has one row per context and member. ``context_id`` is the batch being scored,
so a row belongs to that batch if and only if ``batch_id = context_id``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, min_by, struct

from remitscope.functions.amounts import fill_missing_amount
from remitscope.operators.lookup import lookup
from remitscope.operators.ordered import top_rows_per_group
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.schema import ARRIVAL_ORDER
from remitscope.session import task_count
from remitscope.sources.scratch import snapshot

# The only columns a model needs from earlier payments.
HISTORY_COLUMNS = [*ARRIVAL_ORDER, "amount", "currency_pair"]

SEGMENT_KEYS = ["part", "stretch"]

# Segment length in contexts, chosen so that about a quarter of its rows are lookback rows.
_CONTEXTS_PER_SEGMENT = 4
_MIN_SEGMENT_ROWS = 4000


class RecordedBatches:
    """The batches in which ``payments`` arrived, used to build all contexts at once.

    ``history`` holds payments from other batches, which pad contexts but have none of their own.
    ``spans`` has one row per batch with ``batch_rows``, ``rows_before`` and ``previous_id``.
    Lookback ranges are computed from ``spans``, which avoids a global sort of the payments.
    """

    def __init__(self, payments: DataFrame, history: DataFrame | None = None) -> None:
        self.own_rows = payments.withColumn("context_id", col("batch_id"))
        self._lenders = self.own_rows
        if history is not None:
            self._lenders = self.own_rows.unionByName(history, allowMissingColumns=True)
        batch_sizes = self._lenders.groupBy("batch_id", "context_id").agg(
            expr("count(*) batch_rows")
        )
        aggregates = {
            "rows_before": RunningAggregate("sum", "batch_rows"),
            "all_rows": RunningAggregate("sum", "batch_rows", "group"),
            "previous_id": RunningAggregate("max", "batch_id"),
        }
        self.spans = snapshot(
            running_totals(snapshot(batch_sizes), [], ["batch_id"], aggregates)
        )

    def context_sizes(self, size: int) -> DataFrame:
        """Return each ``context_id`` and its row ``count`` for a context size of ``size``."""
        target_spans = self.spans.rows.filter("context_id IS NOT NULL")
        return target_spans.select("context_id", _member_count(size).alias("count"))

    def contexts(
        self, size: int, lookback_cols: Sequence[str] = HISTORY_COLUMNS
    ) -> DataFrame:
        """Build the context table. Lookback rows are null in all columns but ``lookback_cols``."""
        if size <= 1:
            return self.own_rows
        tails = _batch_tails(self._lenders.select(*lookback_cols), size)
        lookback = tails.join(self.loans(size), "batch_id").filter("age <= oldest")
        return self.own_rows.unionByName(
            lookback.drop("age", "oldest"), allowMissingColumns=True
        )

    def stretches(self, size: int, max_rows: int) -> DataFrame:
        """Return all contexts of up to ``max_rows`` rows, without duplicating rows per context.

        Adjacent contexts overlap, so consecutive batches are grouped into a segment (``stretch``)
        of a few thousand rows. Only the rows just before a segment are copied into it, with a null
        ``context_id``. In arrival order, every context is then a contiguous range of its segment.

        The result is partitioned for grouping by ``SEGMENT_KEYS``. Each ``part`` holds consecutive
        segments, so the written output stays in arrival order and needs few files.
        """
        segment_rows = min(
            max(_CONTEXTS_PER_SEGMENT * size, _MIN_SEGMENT_ROWS), max_rows
        )
        spans = replace(
            self.spans, rows=self.spans.rows.drop("context_id", "previous_id")
        )
        segmented = lookup(self._lenders, spans, ["batch_id"]).withColumn(
            "stretch", expr(f"rows_before div {segment_rows}")
        )
        members = segmented.filter(_member_count(size) <= max_rows)
        if size > 1:
            lookback = _replicate_tails_to_segments(
                segmented, min(size, max_rows), segment_rows
            )
            members = members.unionByName(lookback, allowMissingColumns=True)
        num_partitions = max(min(task_count(members.sparkSession), spans.count), 1)
        return (
            members.withColumn(
                "part",
                expr(f"int(stretch * {segment_rows * num_partitions} div all_rows)"),
            )
            .select(*self._lenders.columns, *SEGMENT_KEYS)
            .repartitionById(num_partitions, "part")
        )

    def loans(self, size: int) -> DataFrame:
        """Map each context to the batches that supply its lookback rows.

        ``oldest`` is the position of the oldest row used, counted from the end of its batch.
        A lookback range covers fewer than ``size`` positions, so it overlaps at most two blocks
        of ``size`` positions. That turns the range join into an equi-join without hot keys.
        """
        lookback_ranges = (
            self.spans.rows.filter("context_id IS NOT NULL")
            .selectExpr(
                "context_id",
                f"greatest(rows_before + batch_rows - {size}, 0) AS first",
                "rows_before - 1 AS last",
            )
            .filter("first <= last")
            .selectExpr(
                "*", f"explode(sequence(first div {size}, last div {size})) AS block"
            )
        )
        batch_ends = self.spans.rows.selectExpr(
            "batch_id",
            "rows_before + batch_rows - 1 AS newest",
            f"newest div {size} AS block",
        )
        return (
            batch_ends.join(lookback_ranges, "block")
            .filter("newest BETWEEN first AND last")
            .selectExpr("batch_id", "context_id", "newest - first + 1 AS oldest")
        )


def _member_count(size: int) -> Column:
    return expr(f"greatest(batch_rows, least(rows_before + batch_rows, {size}))")


def _batch_tails(payments: DataFrame, size: int) -> DataFrame:
    """Return each batch's last ``size - 1`` rows for lookback, ranked by ``age`` (1 is latest)."""
    return top_rows_per_group(
        payments, ["batch_id"], [desc("arrival_seq")], size - 1, "age"
    )


def _replicate_tails_to_segments(
    segmented: DataFrame, size: int, segment_rows: int
) -> DataFrame:
    """Copy each batch's tail to every later segment that starts within ``size`` rows."""
    with_segment_range = segmented.selectExpr(
        *HISTORY_COLUMNS,
        "all_rows",
        f"greatest(stretch + 1, (rows_before + batch_rows) div {segment_rows}) AS first",
        f"(rows_before + batch_rows + {size - 2}) div {segment_rows} AS last",
    )
    return _batch_tails(with_segment_range.filter("first <= last"), size).selectExpr(
        *HISTORY_COLUMNS, "all_rows", "explode(sequence(first, last)) AS stretch"
    )


def is_current_batch_row() -> Column:
    """Return whether a context row belongs to the batch being scored."""
    return expr("batch_id = context_id")


def latest_arrivals(payments: DataFrame, count: int) -> DataFrame:
    """Return the ``HISTORY_COLUMNS`` of the last ``count`` payments in arrival order."""
    return (
        payments.select(*HISTORY_COLUMNS)
        .orderBy(*map(desc, ARRIVAL_ORDER))
        .limit(count)
    )


def context_summary() -> list[Column]:
    """Return aggregates for a context's row count, first ``arrival_seq`` and mean amount."""
    return [
        F.count("*").alias("context_rows"),
        min_by("arrival_seq", struct(*ARRIVAL_ORDER)).alias("context_first_seq"),
        avg(fill_missing_amount()).alias("context_mean_amount"),
    ]
