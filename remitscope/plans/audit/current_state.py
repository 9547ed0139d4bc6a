"""Maintain the current state of each transaction by upserting resent messages.

A null ``prediction_ml`` marks a transaction for rescoring. ``last_action`` records the last change
made to a row, so merging the same messages again is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.verdicts import severity_order
from remitscope.operators.messages import decode_messages
from remitscope.schema import PAYMENT_DDL, PAYMENT_FIELDS
from remitscope.sources import tables
from remitscope.sources.scratch import (
    released_scratch,
    create_scratch_folder,
    scratch_table,
)
from remitscope.sources.versioned import VersionedTable

STATE_DDL = f"{PAYMENT_DDL}, prediction_ml int, last_action string"
_NON_KEY_FIELDS = [name for name in PAYMENT_FIELDS if name != "transaction_id"]


def initial_state(audit: DataFrame) -> DataFrame:
    """Return each audited transaction's latest delivery and that delivery's most severe verdict."""
    sort_key = struct("arrival_seq", -severity_order())
    return (
        audit.filter("transaction_id IS NOT NULL")
        .withColumn("amount", finite_or_null())
        .groupBy("transaction_id")
        .agg(max_by(struct(*_NON_KEY_FIELDS, "prediction_ml"), sort_key).alias("row"))
        .select("transaction_id", "row.*", lit("kept").alias("last_action"))
    )


def state_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the versioned table that stores the current state of all transactions."""
    return VersionedTable(
        spark, f"{base_dir}/transactions", STATE_DDL, ["transaction_id"]
    )


def merge_into(table: VersionedTable, messages: DataFrame) -> None:
    """Upsert the latest message for each transaction.

    Only incoming transactions are joined, and only new or changed rows are written, as a new
    version. Readers see the previous version until the write completes.
    """
    payload = struct(*_NON_KEY_FIELDS)
    version = table.latest_version()
    with released_scratch(messages.sparkSession):
        incoming = scratch_table(
            decode_messages(messages)
            .filter("transaction_id IS NOT NULL")
            .groupBy("transaction_id")
            .agg(max_by(payload, "msg_offset").alias("sent"))
        )
        existing = table.read(keys=incoming.select("transaction_id"), unique=True)
        existing = existing.select("transaction_id", payload.alias("stored"))
        action = "if(stored IS NULL, 'inserted', 'updated') AS last_action"
        changes = incoming.join(existing, "transaction_id", "left").filter(
            "stored IS DISTINCT FROM sent"
        )
        changes = changes.selectExpr(
            "transaction_id", "sent.*", "NULL AS prediction_ml", action
        )
        table.upsert(changes, 0 if version is None else version + 1)


def upsert_resent_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the state table from the audit table if needed, then upsert the topic's messages."""
    table = state_table(spark, output_dir or create_scratch_folder(spark, "upsert"))
    if table.latest_version() is None:
        table.replace(initial_state(tables.audit(spark, data_dir)), version=0)
    merge_into(table, tables.messages(spark, data_dir))
    return table.read()
