"""Score stored payments, either per batch like the live scorer or with long-lived models."""

from pyspark.sql import DataFrame, SparkSession

from remitscope.config import Settings
from remitscope.functions.amounts import finite_or_null
from remitscope.operators.contexts import HISTORY_COLUMNS
from remitscope.operators.detector import (
    Detector,
    judge_batches,
    predict_selected_batches,
    predict_groups,
    judge_table,
)
from remitscope.operators.forest import ForestParams
from remitscope.operators.lookup import filter_by_keys
from remitscope.operators.payments import deduplicate_messages
from remitscope.schema import ARCHIVE_SCHEMA, ARRIVAL_ORDER, PAYMENT_FIELDS
from remitscope.sources import tables
from remitscope.sources.audit import AuditFolder
from remitscope.sources.models import ModelStore
from remitscope.sources.results import save_table
from remitscope.sources.scratch import (
    released_scratch,
    create_scratch_folder,
    scratch_table,
    snapshot,
)

_PREDICTION_COLUMNS = ["pair_code", "score", "threshold", "prediction_ml"]


def _read_archive(spark: SparkSession, settings: Settings) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(settings.require("payments_table"))


def backfill(
    spark: SparkSession, settings: Settings, batches: DataFrame | None = None
) -> None:
    """Score the recorded batches of the payments table and overwrite them in the audit table.

    If ``batches`` (a ``batch_id`` table) is given, score only those, each in its original context.
    """
    audit = settings.require("audit")
    payments = _read_archive(spark, settings)
    if batches is None:
        predictions = judge_batches(payments, settings.forest, settings.context_rows)
    else:
        predictions = predict_selected_batches(
            payments, batches, settings.forest, settings.context_rows
        )
    audit.replace_batches(predictions, settings.archive_origin)


def recover(spark: SparkSession, settings: Settings) -> int:
    """Backfill archived payments missing from the audit table and return their count.

    Offsets are compared with the audit rows for ``archive_origin``. Only batches with missing rows
    are scored, each in its original context. Their existing predictions are preserved.
    """
    audit = settings.require("audit")
    payments = _read_archive(spark, settings)
    with released_scratch(spark):
        existing = audit.read(spark, settings.archive_origin)
        offsets = existing.select("arrival_seq").distinct()
        missing = snapshot(
            payments.select(ARRIVAL_ORDER).join(offsets, "arrival_seq", "anti")
        )
        if missing.count:
            incomplete_batches = missing.rows.select("batch_id")
            predictions = predict_selected_batches(
                payments, incomplete_batches, settings.forest, settings.context_rows
            )
            recovered = audit.storable(
                predictions.join(missing.rows, "arrival_seq", "semi")
            )
            audit.replace_batches(
                recovered.union(filter_by_keys(existing, incomplete_batches)),
                settings.archive_origin,
            )
    return missing.count


def replay_micro_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the archive with a new model per batch and return the stored predictions."""
    audit = AuditFolder(
        f"{output_dir or create_scratch_folder(spark, 'backfill')}/audit"
    )
    backfill(
        spark, Settings(audit=audit, payments_table=tables.path(data_dir, "payments"))
    )
    return audit.read(spark).select(
        "arrival_seq", "batch_id", "context_rows", *_PREDICTION_COLUMNS
    )


def train_and_save(
    payments: DataFrame, folder: str, params: ForestParams = ForestParams()
) -> ModelStore:
    """Train one detector on all payments and save it to ``folder``."""
    model_store = ModelStore(payments.sparkSession, folder)
    model_store.save_detector(Detector.train(payments, params))
    return model_store


def fit_forest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a forest on the archive, save it, and return its nodes table."""
    folder = output_dir or create_scratch_folder(spark, "model")
    return train_and_save(tables.payments(spark, data_dir), folder).table("nodes")


def score_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive with one forest and flag its most anomalous 5%."""
    predictions = judge_table(tables.payments(spark, data_dir))
    return predictions.select("arrival_seq", "amount_filled", *_PREDICTION_COLUMNS)


def score_by_category(
    payments: DataFrame, params: ForestParams = ForestParams()
) -> DataFrame:
    """Score each payment within its merchant category, treating null as its own category."""
    group_key = "merchant_category"
    predictions = predict_groups(
        payments.select(*HISTORY_COLUMNS, group_key), [group_key], params
    )
    return predictions.selectExpr(
        "arrival_seq", group_key, "context_rows AS group_rows", *_PREDICTION_COLUMNS
    )


def score_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive with one forest per merchant category."""
    return score_by_category(tables.payments(spark, data_dir))


def rescore(audit: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Rescore deduplicated audit messages with one model and return old and new predictions."""
    messages = deduplicate_messages(
        audit, ["batch_id", *PAYMENT_FIELDS, "prediction_ml"]
    )
    messages = scratch_table(
        messages.withColumn("amount", finite_or_null()).withColumnRenamed(
            "prediction_ml", "old_prediction"
        )
    )
    return judge_table(messages, params).selectExpr(
        *messages.columns,
        "score",
        "threshold",
        "prediction_ml AS new_prediction",
        "old_prediction IS DISTINCT FROM prediction_ml AS changed",
    )


def rescore_audit_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the audit table with old and new predictions, marking those that changed."""
    folder = output_dir or create_scratch_folder(spark, "rescore")
    rescored = save_table(
        rescore(tables.audit(spark, data_dir)), folder, "rescored_audit"
    )
    return rescored.drop("batch_id", *PAYMENT_FIELDS)
