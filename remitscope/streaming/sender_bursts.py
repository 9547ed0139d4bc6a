"""Detect bursts of payments per sender using event-time sessions, without dropping late data."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, struct

from remitscope.functions.amounts import volume
from remitscope.functions.times import DAY, MINUTE, floor_to
from remitscope.functions.verdicts import sum_columns
from remitscope.operators.lookup import lookup, build_pushdown_filter
from remitscope.operators.messages import decode_messages
from remitscope.operators.payments import timestamped_payments
from remitscope.session import run_concurrently
from remitscope.sources import tables
from remitscope.sources.scratch import (
    Snapshot,
    checkpoint,
    create_scratch_folder,
    snapshot,
)
from remitscope.sources.versioned import AppendLog
from remitscope.streaming.job import UpsertJob


def _session_aggregates() -> list[Column]:
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return [*bounds, *sum_columns(["messages", "volume"])]


class SenderBursts(UpsertJob):
    """Find sessions of at least ``min_messages``, with an inactivity ``gap`` in microseconds.

    Spark's session windows require a watermark, which drops late rows, and merge each sender in a
    single task. This job instead pre-aggregates each micro-batch into time slots of length ``gap``,
    so a slot never spans two sessions. It reads only the stored sessions near those slots' days and
    upserts only those that the slots extend or merge. A session merged into another remains as a
    tombstone with zero messages.
    """

    keys = ["sender_id", "session"]
    sort_by = "last"
    schema = (
        "sender_id string, session bigint, first bigint, last bigint, messages bigint, "
        "volume double, receivers bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = 5 * MINUTE,
        min_messages: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.min_messages = min_messages
        log_schema = "sender_id string, session bigint, receiver_id string"
        self.receivers = AppendLog(
            spark, f"{folder}/receivers", log_schema, sort_by="session"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        payments = timestamped_payments(decode_messages(stream)).filter(
            "sender_id IS NOT NULL"
        )
        return payments.select("sender_id", "receiver_id", "amount", "micros")

    def store(self, batch: DataFrame, trigger: int) -> None:
        slot = floor_to("micros", self.gap).alias("slot")
        slot_receivers = checkpoint(
            batch.groupBy("sender_id", slot, "receiver_id").agg(
                F.min("micros").alias("first"),
                F.max("micros").alias("last"),
                count("*").alias("messages"),
                volume().alias("volume"),
            )
        )
        slots = slot_receivers.groupBy("sender_id", "slot").agg(*_session_aggregates())
        stored = self.sessions_near(slot_receivers, trigger)
        intervals = snapshot(
            self._chain(slots.unionByName(stored, allowMissingColumns=True))
        )
        receivers = checkpoint(self._receivers_of(intervals, slot_receivers, trigger))
        counts = receivers.groupBy(self.keys).agg(
            count("receiver_id").alias("receivers")
        )
        merged = intervals.rows.groupBy(
            "sender_id", col("joined").alias("session")
        ).agg(*_session_aggregates())
        tombstones = intervals.rows.filter("session != joined").withColumn(
            "messages", lit(0)
        )
        updates = merged.join(counts, self.keys).unionByName(
            tombstones.drop("slot", "joined")
        )
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(updates, trigger),
            lambda: self.receivers.append(receivers.filter("NOT known"), trigger),
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("messages") >= max(self.min_messages, 1))
            .selectExpr(
                "sender_id",
                "timestamp_micros(first) AS first_time",
                "timestamp_micros(last) AS last_time",
                "messages",
                "receivers",
                "volume",
            )
        )

    def sessions_near(self, slots: DataFrame, trigger: int) -> DataFrame:
        """Read these senders' stored sessions that fall within ``gap`` of the slots' days."""
        predicate = (
            f"last > {{low}} - {self.gap} AND first < {{high}} + {DAY + 2 * self.gap}"
        )
        day_filter = build_pushdown_filter(
            slots.select(floor_to("slot", DAY)), predicate
        )
        sessions = self.table.read(
            trigger, keys=slots.select("sender_id"), where=day_filter
        )
        return sessions.filter("messages > 0")

    def _chain(self, intervals: DataFrame) -> DataFrame:
        """Assign a merged session ID (``joined``) to new slots and the stored sessions they affect.

        Reuse the ID of the stored session with the most receivers to minimize receiver rewrites.
        A new session uses its start timestamp as its ID.
        """
        time_window = Window.partitionBy("sender_id").orderBy("first", "slot")
        previous_end = F.max("last").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merge_window = Window.partitionBy("sender_id", "chain")
        largest_session = F.max(struct("receivers", "session")).over(merge_window)[
            "session"
        ]
        return (
            intervals.withColumn("opens", col("first") - previous_end >= self.gap)
            .withColumn("chain", count_if("opens").over(time_window))
            .withColumn(
                "joined", coalesce(largest_session, F.min("first").over(merge_window))
            )
            .withColumn("new_slots", count("slot").over(merge_window))
            .filter("new_slots > 0")
            .select(*intervals.columns, "joined")
        )

    def _receivers_of(
        self, intervals: Snapshot, slot_receivers: DataFrame, trigger: int
    ) -> DataFrame:
        """Return each merged session's distinct receivers.

        ``known`` marks the receivers already stored for that session.
        """

        def add_merged_session_id(df: DataFrame, join_key: str) -> DataFrame:
            mapping = intervals.rows.filter(col(join_key).isNotNull()).select(
                "sender_id", join_key, "joined"
            )
            return lookup(df, replace(intervals, rows=mapping), ["sender_id", join_key])

        days = intervals.rows.select(floor_to("session", DAY))
        day_filter = build_pushdown_filter(
            days, f"session >= {{low}} AND session < {{high}} + {DAY}"
        )
        stored = add_merged_session_id(
            self.receivers.read(before=trigger).filter(day_filter), "session"
        )
        return (
            add_merged_session_id(
                slot_receivers.select("sender_id", "slot", "receiver_id"), "slot"
            )
            .unionByName(stored.filter("joined IS NOT NULL"), allowMissingColumns=True)
            .groupBy("sender_id", "joined", "receiver_id")
            .agg(expr("bool_or(session <=> joined) AS known"))
            .withColumnRenamed("joined", "session")
        )


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the senders on the topic with five or more payments less than five minutes apart."""
    job = SenderBursts(
        spark, output_dir or create_scratch_folder(spark, "sender-bursts")
    )
    return job.catch_up(tables.read_message_stream(spark, data_dir))
