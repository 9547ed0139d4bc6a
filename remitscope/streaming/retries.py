"""Deduplicate transactions, regardless of the number of publisher retries or the time between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, struct

from remitscope.operators.messages import decode_messages
from remitscope.operators.payments import typed
from remitscope.sources import tables
from remitscope.sources.scratch import create_scratch_folder
from remitscope.streaming.job import UpsertJob


class TransactionDeduplicator(UpsertJob):
    """Keeps one row per transaction: first message, delivery count and whether the amount changed.

    This is an aggregation rather than ``dropDuplicates``, so the lowest offset is kept regardless
    of arrival order, and retries of a hot key are partially aggregated before the shuffle.
    """

    # State is never evicted, so use RocksDB to let it grow beyond executor memory.
    spark_defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    keys = ["transaction_id"]
    schema = (
        "transaction_id string, first_offset bigint, last_offset bigint, deliveries bigint, "
        "sender_id string, amount double, currency_pair string, event_time timestamp, "
        "amount_changed boolean"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        details = struct("sender_id", "amount", "currency_pair", "event_time")
        return (
            typed(decode_messages(stream))
            .filter("transaction_id IS NOT NULL")
            .groupBy("transaction_id")
            .agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count("*").alias("deliveries"),
                min_by(details, "msg_offset").alias("first"),
                expr("min(amount) IS DISTINCT FROM max(amount) AS amount_changed"),
            )
            .select("*", "first.*")
            .drop("first")
        )


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate publisher retries on the topic and return one row per transaction."""
    job = TransactionDeduplicator(
        spark, output_dir or create_scratch_folder(spark, "first-deliveries")
    )
    return job.catch_up(tables.read_message_stream(spark, data_dir))
