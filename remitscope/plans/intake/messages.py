"""Publish payments as JSON messages, parse them, and profile the received payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    octet_length,
    reverse,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from remitscope.config import Settings
from remitscope.functions.json_values import as_text, json_type, parse_members
from remitscope.functions.times import HOUR, SECOND, utc_hour
from remitscope.operators.messages import DEFECTS, decode_messages, encode_payments
from remitscope.operators.payments import typed
from remitscope.schema import JSON_KEYS, PAYMENT_FIELDS
from remitscope.sources import tables
from remitscope.sources.scratch import checkpoint, create_scratch_folder
from remitscope.sources.topic import FolderTopic


def publish(spark: SparkSession, settings: Settings) -> None:
    """Publish every row of the configured payments table to the configured topic."""
    payments = spark.read.parquet(settings.require("payments_table"))
    settings.require("topic").publish(encode_payments(payments))


def publish_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive to a folder topic, then read back and return the decoded messages."""
    topic = FolderTopic(
        f"{output_dir or create_scratch_folder(spark, 'publish')}/topic"
    )
    publish(
        spark, Settings(topic=topic, payments_table=tables.path(data_dir, "payments"))
    )
    return decode_messages(topic.read(spark)).selectExpr(
        "msg_offset AS arrival_seq", "string(payload) AS payload", *PAYMENT_FIELDS
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed payment fields, with ``parse_ok`` true if it has no defects."""
    decoded = decode_messages(tables.messages(spark, data_dir))
    return decoded.selectExpr(
        "msg_offset", *PAYMENT_FIELDS, "defect IS NULL AS parse_ok"
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type to detect schema drift on the topic.

    ``declared`` indicates whether the parser reads the key. Duplicate keys use the last value.
    """
    dedupe_keys_expr = """
        if(size(array_distinct(members.key)) = size(members), members,
           filter(members, (each, i) -> array_position(members.key, each.key) = i + 1))
    """
    reversed_members = reverse(parse_members(col("payload").cast("string")))
    return (
        messages.select("msg_offset", reversed_members.alias("members"))
        .select("msg_offset", inline(expr(dedupe_keys_expr)))
        .groupBy("key", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .select(as_text(col("key")).alias("field_name"), "*")
        .withColumn("declared", col("field_name").isin(*JSON_KEYS.values()))
        .drop("key")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types that publishers send, including those the parser drops."""
    return profile_fields(tables.messages(spark, data_dir))


def compute_topic_health(messages: DataFrame) -> DataFrame:
    """Compute throughput, malformed message counts by defect, and delay per UTC publish hour.

    The delay is ``sent_at`` minus the event time, so it reveals a publisher that lags or replays
    old payments. It is negative for future-dated payments. Empty hours between the first and last
    message are filled with zero counts, so publisher outages are visible too.
    """
    delay = expr(f"(unix_micros(sent_at) - unix_micros(event_time)) / {SECOND}")
    hourly_stats = checkpoint(
        typed(decode_messages(messages))
        .withColumn("delay", delay)
        .groupBy(utc_hour("sent_at").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
            *(
                count_if(col("defect") == defect).alias(f"{defect}_messages")
                for defect in DEFECTS
            ),
            count("delay").alias("timed_messages"),
            avg("delay").alias("mean_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    micros = unix_micros("hour_start")
    first_hour, last_hour = hourly_stats.agg(F.min(micros), F.max(micros)).first()
    if first_hour is None:
        return hourly_stats
    hours = messages.sparkSession.range(first_hour, last_hour + 1, HOUR).select(
        timestamp_micros("id")
    )
    count_columns = [name for name, dtype in hourly_stats.dtypes if dtype == "bigint"]
    return (
        hours.toDF("hour_start")
        .join(hourly_stats, "hour_start", "full")
        .fillna(0, count_columns)
    )


def topic_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly throughput, defect counts and delays."""
    return compute_topic_health(tables.messages(spark, data_dir))
