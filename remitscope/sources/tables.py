"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from remitscope.schema import (
    ARCHIVE_SCHEMA,
    AUDIT_SCHEMA,
    CURRENCY_PAIR_SCHEMA,
    MESSAGE_SCHEMA,
)
from remitscope.sources.storage import stream_table


def path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unscored archived payments; ``arrival_seq`` is unique."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path(data_dir, "payments"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payment topic messages; ``msg_offset`` is unique."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path(data_dir, "payment_messages"))


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``messages`` table as a stream."""
    return stream_table(spark, path(data_dir, "payment_messages"), MESSAGE_SCHEMA)


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments with stored predictions. May contain duplicates caused by job restarts."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(path(data_dir, "audited_payments"))


def read_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``audit`` table as a stream."""
    return stream_table(spark, path(data_dir, "audited_payments"), AUDIT_SCHEMA)


def currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currency pair reference table: one row per pair, with its high-risk flag."""
    return spark.read.schema(CURRENCY_PAIR_SCHEMA).parquet(
        path(data_dir, "currency_pairs")
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from an external system that can be mapped to payments."""
    return spark.read.parquet(path(data_dir, "events"))
