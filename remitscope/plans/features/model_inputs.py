"""Inspect the contexts, vocabularies and standardised features of recorded batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by

from remitscope.operators.contexts import RecordedBatches
from remitscope.operators.features import (
    fit_scaler,
    pair_vocabulary,
    standardised_features,
    with_features,
)
from remitscope.operators.lookup import lookup
from remitscope.operators.messages import decode_messages
from remitscope.operators.payments import typed
from remitscope.policy import CONTEXT_ROWS
from remitscope.schema import ARRIVAL_ORDER
from remitscope.sources import tables
from remitscope.sources.models import ModelStore
from remitscope.sources.scratch import create_scratch_folder, snapshot

_CONTEXT_KEYS = ["context_id"]


def describe_contexts(
    payments: DataFrame, context_rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Return each batch's size and its context's size, first row, batch count and time range."""
    batches = RecordedBatches(typed(payments))
    return (
        batches.contexts(context_rows, [*ARRIVAL_ORDER, "event_time"])
        .groupBy("context_id", "batch_id")
        .agg(
            count("*").alias("members"),
            F.min("arrival_seq").alias("first_seq"),
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
        )
        .groupBy("context_id")
        .agg(
            max_by("members", "batch_id").alias("batch_rows"),
            F.sum("members").alias("context_rows"),
            min_by("first_seq", "batch_id").alias("context_first_seq"),
            count("*").alias("context_batches"),
            F.min("start").alias("context_start"),
            F.max("end").alias("context_end"),
        )
        .withColumnRenamed("context_id", "batch_id")
    )


def micro_batch_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the model's context window for each archived batch."""
    return describe_contexts(tables.payments(spark, data_dir))


def track_pair_codes(
    payments: DataFrame, context_rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Return each context's vocabulary, with each pair's code from the previous context.

    Codes are ranks within a context, so they shift whenever a rare pair appears or disappears.
    """
    batches = RecordedBatches(payments)
    vocabulary = pair_vocabulary(batches.contexts(context_rows), _CONTEXT_KEYS).rows
    previous_codes = vocabulary.selectExpr(
        "context_id AS earlier_id",
        "currency_pair AS earlier_pair",
        "pair_code AS previous_code",
    )
    join_condition = expr("previous_id = earlier_id AND currency_pair <=> earlier_pair")
    return (
        lookup(vocabulary, batches.spans, _CONTEXT_KEYS)
        .join(previous_codes, join_condition, "left")
        .selectExpr(
            "context_id AS batch_id",
            "currency_pair",
            "pair_code",
            "pair_rows",
            "previous_code",
        )
    )


def context_pair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency pair codes used by each archived batch's model."""
    return track_pair_codes(tables.payments(spark, data_dir))


def scale_by_context(
    payments: DataFrame, context_rows: int = CONTEXT_ROWS
) -> DataFrame:
    """Encode and standardise each payment's features using the context of its batch."""
    batches = RecordedBatches(payments)
    vocabulary = pair_vocabulary(batches.contexts(context_rows), _CONTEXT_KEYS)
    scalers = snapshot(fit_scaler(vocabulary, _CONTEXT_KEYS))
    features = with_features(batches.own_rows, vocabulary, _CONTEXT_KEYS)
    return lookup(features, scalers, _CONTEXT_KEYS).select(
        "arrival_seq",
        "batch_id",
        "amount_filled",
        "pair_code",
        *standardised_features()
    )


def context_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input features for each archived payment."""
    return scale_by_context(tables.payments(spark, data_dir))


def apply_saved_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the archive's vocabulary and scaler, then use them to encode the topic's messages."""
    archive = tables.payments(spark, data_dir)
    model_store = ModelStore(
        spark, output_dir or create_scratch_folder(spark, "scaler")
    )
    model_store.save_encoding(pair_vocabulary(archive))
    return model_store.encode(decode_messages(tables.messages(spark, data_dir))).select(
        "msg_offset", "amount_filled", "pair_code", "unseen_pair", "amount_z", "pair_z"
    )
