"""Stateless streaming jobs: validation, rule alerts and scoring with a pretrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    octet_length,
    when,
)

from remitscope.functions.times import utc_date
from remitscope.operators.detector import Detector
from remitscope.operators.messages import decode_messages
from remitscope.operators.payments import typed
from remitscope.operators.rules import apply_rules
from remitscope.schema import PAYMENT_DDL
from remitscope.sources import tables
from remitscope.sources.models import ModelStore
from remitscope.sources.scratch import create_scratch_folder
from remitscope.streaming.job import StreamJob, TriggerLog, cached

_REQUIRED_FIELDS = [
    "transaction_id",
    "sender_id",
    "receiver_id",
    "currency_pair",
    "amount",
]


class PaymentIngestion(StreamJob):
    """Writes valid payments partitioned by date and quarantines invalid messages with a reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        envelope_ddl = (
            "msg_offset bigint, sent_at timestamp, sent_date date, payload_bytes bigint"
        )
        self.accepted = TriggerLog(
            spark,
            f"{folder}/payments",
            f"{envelope_ddl}, {PAYMENT_DDL}, event_time timestamp",
            partition_by=["sent_date"],
        )
        quarantine_ddl = f"{envelope_ddl}, reason string, payload binary"
        self.quarantine = self.output_log("quarantine", quarantine_ddl)

    def transform(self, stream: DataFrame) -> DataFrame:
        has_nulls = expr(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS))
        reject_reason = when(has_nulls, "missing_field").when(
            isnull("event_time"), "bad_time"
        )
        return typed(decode_messages(stream)).withColumns(
            {
                "reason": coalesce("defect", reject_reason),
                "sent_date": utc_date("sent_at"),
                "payload_bytes": octet_length("payload"),
            }
        )

    def store(self, batch: DataFrame, trigger: int) -> None:
        is_invalid = isnotnull("reason")
        with cached(
            batch.withColumn("payload", when(is_invalid, col("payload")))
        ) as messages:
            self.accepted.append(messages.filter(~is_invalid), trigger)
            self.quarantine.append(messages.filter(is_invalid), trigger)

    def result(self) -> DataFrame:
        messages = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return messages.selectExpr(
            "msg_offset",
            "sent_date",
            "coalesce(reason, 'accepted') AS outcome",
            "payload_bytes",
        )


def land_message_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived topic as a stream and return each message's validation outcome."""
    job = PaymentIngestion(spark, output_dir or create_scratch_folder(spark, "landing"))
    return job.catch_up(tables.read_message_stream(spark, data_dir))


class RuleAlerts(StreamJob):
    """Emits an alert for each message that violates a business rule, independently of any model."""

    def __init__(
        self, spark: SparkSession, folder: str, currency_pairs: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.currency_pairs = currency_pairs
        self.alerts = self.output_log(
            "alerts",
            "msg_offset bigint, rule_kind string, event_time timestamp, transaction_id string, "
            "sender_id string, amount double, currency_pair string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).drop("payload")

    def store(self, batch: DataFrame, trigger: int) -> None:
        violations = apply_rules(batch, self.currency_pairs).filter(
            "rule_kind != 'none'"
        )
        self.alerts.append(typed(violations), trigger)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for every message on the topic that violates a business rule."""
    folder = output_dir or create_scratch_folder(spark, "rule-alerts")
    job = RuleAlerts(spark, folder, tables.currency_pairs(spark, data_dir))
    return job.catch_up(tables.read_message_stream(spark, data_dir))


class SavedModelScorer(StreamJob):
    """Scores messages with a saved detector, so predictions do not depend on batch boundaries."""

    def __init__(
        self, spark: SparkSession, folder: str, model_store: ModelStore
    ) -> None:
        super().__init__(spark, folder)
        self.detector = model_store.load_detector()
        self.audit = self.output_log(
            "audit",
            f"msg_offset bigint, {PAYMENT_DDL}, amount_filled double, pair_code int, "
            "score double, threshold double, prediction_ml int",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).drop("payload")

    def store(self, batch: DataFrame, trigger: int) -> None:
        self.audit.append(self.detector.judge(batch), trigger)

    def result(self) -> DataFrame:
        return self.audit.read()


def stream_score_with_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a detector on the archived payments, save it, then score the topic as a stream.

    A resumed run reuses the saved detector, even if the archive has since changed.
    """
    folder = output_dir or create_scratch_folder(spark, "saved-forest")
    model_store = ModelStore(spark, f"{folder}/model")
    if not model_store.has_detector():
        model_store.save_detector(Detector.train(tables.payments(spark, data_dir)))
    job = SavedModelScorer(spark, folder, model_store)
    return job.catch_up(tables.read_message_stream(spark, data_dir)).select(
        "msg_offset",
        "amount_filled",
        "pair_code",
        "score",
        "threshold",
        "prediction_ml",
    )
