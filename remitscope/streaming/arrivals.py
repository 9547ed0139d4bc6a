"""Assign a global arrival order to a multi-partition topic and detect per-partition offset gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnotnull, lag, lit

from remitscope.operators.lookup import null_safe_left_join
from remitscope.operators.messages import decode_messages
from remitscope.operators.ordered import number_rows
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.schema import PAYMENT_DDL
from remitscope.sources.scratch import checkpoint, snapshot_from_stored
from remitscope.sources.state import TriggerStateStore
from remitscope.streaming.job import StreamJob, cached

# Offsets per block for gap detection. Blocks spread a hot partition across many tasks.
BLOCK_OFFSETS = 4096

_BLOCK_KEYS = ["topic_partition", "block"]


class ArrivalSequencer:
    """Assigns sequence numbers to each trigger's records, with one state row per partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "topic_partition int, last_offset bigint, records bigint"
        self._partitions = TriggerStateStore(spark, folder, schema)

    def number(self, records: DataFrame, trigger: int) -> DataFrame:
        """Add ``arrival_no`` and ``missing_before``. A replayed trigger gets the same values.

        ``arrival_no`` continues from earlier triggers, ordered by time, partition and offset.
        ``missing_before`` counts the offsets skipped since the partition's previous record.
        """
        state = self._partitions.read(before=trigger)
        numbered = number_rows(
            records, ["sent_at", "topic_partition", "partition_offset"]
        )
        numbered = numbered.withColumn(
            "block", expr(f"partition_offset div {BLOCK_OFFSETS}")
        )
        blocks = checkpoint(
            numbered.groupBy(*_BLOCK_KEYS).agg(
                F.max("partition_offset").alias("highest"), count("*").alias("records")
            )
        )
        self._partitions.save(
            state.union(blocks.drop("block"))
            .groupBy("topic_partition")
            .agg(
                F.max("last_offset").alias("last_offset"),
                F.sum("records").alias("records"),
            ),
            trigger,
        )
        prior_count = sum(partition.records for partition in state.collect())
        return _with_previous_offset(numbered, blocks, state).selectExpr(
            *records.columns,
            f"{prior_count} + position + 1 AS arrival_no",
            "coalesce(partition_offset - previous - 1, 0) AS missing_before",
        )


def _with_previous_offset(
    numbered: DataFrame, blocks: DataFrame, state: DataFrame
) -> DataFrame:
    """Add the ``previous`` offset in each record's partition, from this or an earlier trigger."""
    aggs = {"before": RunningAggregate("max", "highest")}
    running_max = running_totals(
        snapshot_from_stored(blocks), ["topic_partition"], ["block"], aggs
    )
    # Each block starts with a sentinel row (null position) holding the last offset before it.
    sentinels = null_safe_left_join(
        running_max, broadcast(state), ["topic_partition"]
    ).selectExpr(*_BLOCK_KEYS, "coalesce(before, last_offset) AS partition_offset")
    is_record = isnotnull("position")
    window = Window.partitionBy(*_BLOCK_KEYS).orderBy(
        is_record, "partition_offset", "position"
    )
    return (
        numbered.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("previous", lag("partition_offset").over(window))
        .filter(is_record)
    )


class ArrivalLog(StreamJob):
    """Appends the parsed payments of all partitions to one log, in arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.order = ArrivalSequencer(spark, f"{folder}/partitions")
        self.log = self.output_log(
            "log",
            "topic_partition int, partition_offset bigint, msg_offset bigint, sent_at timestamp, "
            f"{PAYMENT_DDL}, batch_id bigint, arrival_no bigint, missing_before bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).drop("payload", "defect")

    def store(self, batch: DataFrame, trigger: int) -> None:
        with cached(batch) as records:
            numbered = self.order.number(records, trigger)
        self.log.append(numbered.withColumn("batch_id", lit(trigger)), trigger)

    def result(self) -> DataFrame:
        return self.log.read()
