"""Score each live micro-batch against recent payments and write every prediction exactly once."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from remitscope.config import Settings
from remitscope.functions.verdicts import CONFUSION_COLUMNS, LABEL_COLUMNS
from remitscope.operators.contexts import HISTORY_COLUMNS, latest_arrivals
from remitscope.operators.detector import predict_batch
from remitscope.operators.messages import decode_messages
from remitscope.plans.dashboard.page import open_pages
from remitscope.plans.dashboard.report import Tables, refresh_report
from remitscope.policy import ALL_PAIRS_CHOICE
from remitscope.schema import ARCHIVE_SCHEMA, PAYMENT_FIELDS, TOPIC_POSITION_SCHEMA
from remitscope.session import run_concurrently
from remitscope.sources import tables
from remitscope.sources.audit import AuditFolder
from remitscope.sources.scratch import create_scratch_folder
from remitscope.sources.state import TriggerStateStore
from remitscope.sources.storage import get_or_init_persisted_int
from remitscope.sources.topic import FolderTopic
from remitscope.streaming.arrivals import ArrivalSequencer
from remitscope.streaming.job import StreamJob, cached

_HISTORY_SCHEMA = StructType([ARCHIVE_SCHEMA[name] for name in HISTORY_COLUMNS])


class Scorer(StreamJob):
    """Scores each micro-batch with a new forest fitted on that batch and its context.

    The most recent payments are saved with every trigger, so the context survives a restart and a
    replayed trigger produces the same predictions. A message's ``arrival_seq`` is its offset, or
    its arrival sequence number if the topic is partitioned.
    """

    spark_defaults = {
        # IDs and timestamps compress poorly, and compressing takes longer than reading the batch.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        # Tasks hold entire contexts in memory anyway, and a lower limit adds a per-row size check.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    }

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, f"{settings.require('checkpoint_dir')}/scorer")
        self.settings = settings
        self.audit = settings.require("audit")
        self.history = TriggerStateStore(
            spark, f"{self.folder}/context", _HISTORY_SCHEMA
        )
        self.order = ArrivalSequencer(spark, f"{self.folder}/partitions")

    def transform(self, stream: DataFrame) -> DataFrame:
        if "topic_partition" in stream.columns:
            return decode_messages(stream).select(
                *TOPIC_POSITION_SCHEMA.names, "sent_at", *PAYMENT_FIELDS
            )
        return decode_messages(stream).selectExpr(
            "msg_offset AS arrival_seq", *PAYMENT_FIELDS
        )

    def store(self, batch: DataFrame, trigger: int) -> None:
        with cached(self.with_batch_ids(batch, trigger)) as payments:
            row_count, min_batch_id = payments.agg(
                count("*"), F.min("batch_id")
            ).first()
            if row_count == 0:
                return
            if "arrival_seq" not in payments.columns:
                payments = self.with_arrival_numbers(payments, trigger)
            history = self.history.read(before=trigger)
            origin = self.settings.live_origin
            combined = history.unionByName(payments.select(HISTORY_COLUMNS))
            updated_history = latest_arrivals(combined, self.settings.context_rows)
            run_concurrently(
                self.spark,
                lambda: self.audit.append(
                    self.judge(payments, row_count, history), min_batch_id, origin
                ),
                lambda: self.history.save(updated_history, trigger),
            )

    def with_batch_ids(self, batch: DataFrame, trigger: int) -> DataFrame:
        """Add ``batch_id``. With a new checkpoint, IDs continue from the audit table's highest."""

        def get_next_batch_id() -> int:
            head = self.audit.heads(self.spark).get(self.settings.live_origin)
            return max(head.highest_batch + 1, 0) if head else 0

        first_id = get_or_init_persisted_int(
            self.spark, self.folder, "first_batch_id", get_next_batch_id
        )
        return batch.withColumn("batch_id", lit(first_id + trigger).cast("long"))

    def with_arrival_numbers(self, records: DataFrame, trigger: int) -> DataFrame:
        """Add ``arrival_seq`` to the records of a partitioned topic.

        With a new checkpoint, the sequence continues from the audit table's highest value.
        """

        def get_max_seq() -> int:
            return self.result().selectExpr("coalesce(max(arrival_seq), 0)").first()[0]

        base_seq = get_or_init_persisted_int(
            self.spark, self.folder, "numbers_taken", get_max_seq
        )
        numbered = self.order.number(records, trigger)
        columns = records.drop("sent_at").columns
        return numbered.selectExpr(*columns, f"arrival_no + {base_seq} AS arrival_seq")

    def judge(
        self, payments: DataFrame, row_count: int, history: DataFrame
    ) -> DataFrame:
        """Return predictions for a micro-batch of ``row_count`` payments."""
        settings = self.settings
        return predict_batch(
            payments, row_count, history, settings.forest, settings.context_rows
        )

    def result(self) -> DataFrame:
        return self.audit.read(self.spark, self.settings.live_origin)


def start_scorer(
    spark: SparkSession, settings: Settings, live: bool = True
) -> StreamingQuery:
    """Start or resume scoring the configured topic. Unless ``live``, stop once caught up."""
    scorer = Scorer(spark, settings)
    stream = settings.require("topic").stream(spark, scorer.folder, wait=live)
    return scorer.start(stream, settings.trigger_interval if live else None)


def score_and_report(spark: SparkSession, settings: Settings) -> Tables:
    """Run the full pipeline: score all new messages, then refresh the dashboard tables."""
    start_scorer(spark, settings, live=False).awaitTermination()
    return refresh_report(spark, settings)


def local_settings(folder: str) -> Settings:
    """Return settings that keep the topic, audit table, checkpoints and report under ``folder``."""
    return Settings(
        topic=FolderTopic(f"{folder}/topic"),
        audit=AuditFolder(f"{folder}/audit"),
        checkpoint_dir=f"{folder}/checkpoints",
        report_dir=f"{folder}/report",
    )


def _archived_topic_settings(data_dir: str, folder: str) -> Settings:
    topic = FolderTopic(tables.path(data_dir, "payment_messages"))
    return replace(local_settings(folder), topic=topic)


def score_message_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the archived topic from its earliest offset and return the audit table."""
    settings = _archived_topic_settings(
        data_dir, output_dir or create_scratch_folder(spark, "scorer")
    )
    start_scorer(spark, settings, live=False).awaitTermination()
    return settings.audit.read(spark).selectExpr(
        "arrival_seq AS msg_offset",
        "batch_id",
        *PAYMENT_FIELDS,
        "context_rows",
        "score",
        "threshold",
        "prediction_ml",
    )


def run_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the archived topic and return the stored summary metrics."""
    settings = _archived_topic_settings(
        data_dir, output_dir or create_scratch_folder(spark, "system")
    )
    return score_and_report(spark, settings)["figures"].select(
        "all_pairs",
        "currency_pair",
        "total_rows",
        "volume",
        *LABEL_COLUMNS,
        "flagged_rows",
        "alarm",
        *CONFUSION_COLUMNS,
    )


def browse_scored_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pairs: Sequence[str] = (ALL_PAIRS_CHOICE, "GBP/EUR", "USD/RUB"),
) -> DataFrame:
    """Score the archived topic and return the dashboard page rows for each of ``pairs``."""
    settings = _archived_topic_settings(
        data_dir, output_dir or create_scratch_folder(spark, "pages")
    )
    start_scorer(spark, settings, live=False).awaitTermination()
    page = open_pages(spark, replace(settings, pairs=pairs))
    # Safe to broadcast: there are at most 20 alerts per selected pair.
    alerts = broadcast(page["latest_alerts"].select("choice", "row_no", "alert_no"))
    rows = page["rows"].join(alerts, ["choice", "row_no"], "left")
    return rows.withColumnRenamed("arrival_seq", "msg_offset").drop(
        "receiver_id", "tx_timestamp", "prediction_ml"
    )
