"""Shared helpers for operators on document DataFrames."""

import inspect
import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from remitscope.llm.texts import iter_chunk_slices
from remitscope.operators.lookup import fits_broadcast
from remitscope.sources.scratch import Snapshot, scratch_table, snapshot

BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Fields = Mapping[str, np.ndarray | pa.Array]


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, with null as an empty string and invalid bytes as U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is suited to narrow rows. The setting is read at execution time, so it is not
    restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[[pa.Array], Fields], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_fn`` to the texts in chunks."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(metrics_fn(texts[chunk_slice]))
            for chunk_slice in iter_chunk_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    metrics_udf = arrow_udf(compute_metrics, schema).asNondeterministic()
    return with_struct_fields(docs, metrics_udf(sanitized_text()))


def as_function(method: Callable) -> Callable:
    """Wrap a bound method or partial in a function; ``applyInArrow`` miscounts their arguments."""

    def wrapper(*args):
        return method(*args)

    wrapper.__signature__ = inspect.signature(method)
    return wrapper


def stored(df: DataFrame) -> Snapshot:
    """Materialize ``df`` to shared storage and return a snapshot with size statistics."""
    return snapshot(df, scratch_table)


def broadcast_if_small(table: Snapshot) -> DataFrame:
    """Return the table's rows, with a broadcast hint if small enough, to avoid shuffling texts."""
    return broadcast(table.rows) if fits_broadcast(table) else table.rows


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join per-document ``results`` as the struct ``output_col``, null where unmatched.

    ``results`` has one row per ``doc_id`` and ``text_hash`` (the ``xxhash64`` of the text). The
    hash is part of the join key so that rows with duplicate or null ids get their own results.
    """
    lookup_df = broadcast_if_small(stored(results)).select(
        struct("*").alias(output_col)
    )
    same_id = col("doc_id").eqNullSafe(col(output_col)["doc_id"])
    return docs.join(
        lookup_df, same_id & (xxhash64("text") == col(output_col)["text_hash"]), "left"
    )
