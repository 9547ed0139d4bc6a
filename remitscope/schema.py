"""Schema definitions for payments, messages and stored predictions."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Prediction labels stored in ``prediction_ml``.
ANOMALY = -1
NORMAL = 1

PAYMENT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("sender_id", StringType()),
        StructField("receiver_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("currency_pair", StringType()),
        StructField("merchant_category", StringType()),
        StructField("tx_timestamp", StringType()),
        StructField("is_synthetic_fraud", BooleanType()),
    ]
)
PAYMENT_FIELDS = PAYMENT_SCHEMA.fieldNames()
PAYMENT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in PAYMENT_SCHEMA
)

# Column name -> JSON message key. Only the timestamp is named differently.
JSON_KEYS = {name: name for name in PAYMENT_FIELDS} | {"tx_timestamp": "timestamp"}
PAYLOAD_SCHEMA = StructType(
    [StructField(JSON_KEYS[field.name], field.dataType) for field in PAYMENT_SCHEMA]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("payload", BinaryType()),
    ]
)

# A record from a partitioned topic. Field names match Spark's Kafka connector.
RECORD_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Sort keys that define the arrival order of archived payments.
ARRIVAL_ORDER = ["batch_id", "arrival_seq"]

ARCHIVE_SCHEMA = StructType(
    [
        StructField("arrival_seq", LongType()),
        StructField("batch_id", LongType()),
        *PAYMENT_SCHEMA,
    ]
)

AUDIT_SCHEMA = StructType(
    [*ARCHIVE_SCHEMA, StructField("prediction_ml", IntegerType())]
)

# Prediction details: encoded pair, score, threshold and statistics of the training context window.
SCORE_DETAILS_SCHEMA = StructType(
    [
        StructField("pair_code", IntegerType()),
        StructField("score", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("context_rows", LongType()),
        StructField("context_first_seq", LongType()),
        StructField("context_mean_amount", DoubleType()),
    ]
)
PREDICTION_SCHEMA = StructType([*AUDIT_SCHEMA, *SCORE_DETAILS_SCHEMA])

# Partition, offset and producer sequence number of a scored message.
# Null unless the message came from a partitioned topic.
TOPIC_POSITION_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("partition_offset", LongType()),
        StructField("msg_offset", LongType()),
    ]
)
STORED_SCHEMA = StructType([*PREDICTION_SCHEMA, *TOPIC_POSITION_SCHEMA])

CURRENCY_PAIR_SCHEMA = StructType(
    [
        StructField("currency_pair", StringType()),
        StructField("is_high_risk", BooleanType()),
    ]
)
