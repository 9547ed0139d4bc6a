"""Serialize and deserialize payments as JSON messages, for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from remitscope.functions.amounts import finite_or_null
from remitscope.functions.json_values import (
    as_type,
    is_blank,
    get_member,
    parse_object,
    parse_plain,
)
from remitscope.schema import JSON_KEYS, PAYLOAD_SCHEMA

DEFECTS = ("empty", "malformed", "wrong_type")


def with_json_fields(df: DataFrame, json_col: Column, schema: StructType) -> DataFrame:
    """Parse ``json_col`` into the fields of ``schema`` and add a ``defect`` column.

    ``defect`` is ``empty`` for null or blank input and ``malformed`` for any other input that is
    not a JSON object; in both cases all fields are null. It is ``wrong_type`` if a numeric or
    boolean field holds another type, which nulls only that field. Otherwise it is null. No rows
    are dropped.
    """
    plain, strict = col("_plain"), col("_strict")
    unparsed = expr("_plain IS NULL AND _strict IS NULL")
    fields = {}
    defect = when(unparsed & is_blank(json_col), "empty").when(unparsed, "malformed")
    for field in schema:
        tagged_value = get_member(strict, field.name)
        value = as_type(tagged_value, field.dataType)
        fields[field.name] = coalesce(plain[field.name], value)
        if field.dataType != StringType():
            defect = defect.when(
                tagged_value.isNotNull() & value.isNull(), "wrong_type"
            )
    return (
        df.withColumn("_plain", parse_plain(json_col, schema))
        .withColumn("_plain", when(plain["error"].isNull(), plain))
        .withColumn(
            "_strict", parse_object(when(plain.isNull(), json_col), schema.names)
        )
        .withColumns(fields | {"defect": defect})
        .drop("_plain", "_strict")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into payment columns and add ``defect`` (see ``with_json_fields``)."""
    return (
        with_json_fields(messages, col("payload").cast("string"), PAYLOAD_SCHEMA)
        .withColumnsRenamed({key: name for name, key in JSON_KEYS.items()})
        .withColumn("amount", finite_or_null())
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Serialize each payment as a message with all eight keys; missing values become JSON null."""
    payload = struct(*(col(name).alias(key) for name, key in JSON_KEYS.items()))
    return payments.withColumn("amount", finite_or_null()).select(
        col("arrival_seq").alias("msg_offset"),
        current_timestamp().alias("sent_at"),
        to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("payload"),
    )
