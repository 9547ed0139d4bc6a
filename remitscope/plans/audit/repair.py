"""Deduplicate an audit table and detect missing batches caused by unreliable writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lead, struct

from remitscope.functions.times import floor_to
from remitscope.operators.payments import deduplicate_messages, typed
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.schema import AUDIT_SCHEMA, PAYMENT_FIELDS
from remitscope.sources import tables
from remitscope.sources.results import save_table
from remitscope.sources.scratch import create_scratch_folder, snapshot

_OFFSETS_PER_BLOCK = 1024


def compact(audit: DataFrame) -> DataFrame:
    """Deduplicate to one row per message, adding a copy count and a verdict conflict flag."""
    deduplicated = deduplicate_messages(
        audit,
        ["batch_id", *PAYMENT_FIELDS, "prediction_ml"],
        count("*").alias("copies"),
        expr(
            "min(prediction_ml) IS DISTINCT FROM max(prediction_ml) AS verdict_conflict"
        ),
    )
    return typed(deduplicated).select(
        *AUDIT_SCHEMA.names, "event_date", "copies", "verdict_conflict"
    )


def compact_audit_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the compacted audit table, partitioned by date, without modifying the source."""
    target_dir = output_dir or create_scratch_folder(spark, "compact")
    compacted = compact(tables.audit(spark, data_dir))
    return save_table(compacted, target_dir, "compacted_audit", ["event_date"])


def find_offset_gaps(audit: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the offset gaps in each group, with the batch IDs before and after each gap.

    Each block of offsets is first reduced independently to the boundaries of its contiguous runs.
    """
    offset = col("arrival_seq")
    block_window = Window.partitionBy(
        *group_cols, floor_to(offset, _OFFSETS_PER_BLOCK)
    ).orderBy(offset)
    run_boundaries = (
        audit.groupBy(*group_cols, "arrival_seq")
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .withColumns(
            {
                "preceded": lag(offset).over(block_window).eqNullSafe(offset - 1),
                "followed": lead(offset).over(block_window).eqNullSafe(offset + 1),
            }
        )
        .filter("NOT (preceded AND followed)")
        .withColumn("stored", struct("arrival_seq", "last_batch"))
    )
    aggregates = {"previous": RunningAggregate("max", "stored")}
    with_previous = running_totals(
        snapshot(run_boundaries), group_cols, ["arrival_seq"], aggregates
    )
    return with_previous.filter(
        "NOT preceded AND previous.arrival_seq + 1 < arrival_seq"
    ).selectExpr(
        *group_cols,
        "previous.arrival_seq + 1 AS first_missing",
        "arrival_seq - 1 AS last_missing",
        "arrival_seq - previous.arrival_seq - 1 AS missing_rows",
        "previous.last_batch AS batch_before",
        "first_batch AS batch_after",
    )


def find_lost_records(audit: DataFrame) -> DataFrame:
    """Return the offset gaps in a deployment's audit table, by ``origin`` and topic partition."""
    by_offset = audit.withColumn(
        "arrival_seq", coalesce("partition_offset", "arrival_seq")
    )
    return find_offset_gaps(by_offset, ["origin", "topic_partition"])


def audit_lost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges lost to failed writes, which must be refetched and rescored."""
    return find_offset_gaps(tables.audit(spark, data_dir))
