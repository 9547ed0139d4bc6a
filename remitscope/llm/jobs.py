"""Jobs that run the operators on full tables in a data directory, replacing texts with digests."""

import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, length, lit, sha2
from pyspark.sql.types import StructType

from remitscope.llm.bpe import BytePairCodec
from remitscope.llm.decontamination import flag_contaminated
from remitscope.llm.documents import (
    limit_arrow_batch_size,
    sanitized_text,
    with_struct_fields,
)
from remitscope.llm.language_id import LanguageModel
from remitscope.llm.line_dedup import drop_common_lines
from remitscope.llm.near_dedup import SimilarityParams, group_near_duplicates
from remitscope.llm.quality import calibrate, evaluate_quality
from remitscope.llm.sharding import assign_shards, equal_shard_weights, shard_for_key
from remitscope.llm.substring_dedup import remove_repeated_passages
from remitscope.sources import tables

SHARDS = 16
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(tables.path(data_dir, name))


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE codec from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.load(os.path.join(vocab_dir, VOCABULARY_FILE))


def with_tokens(docs: DataFrame, codec: BytePairCodec, schema: str) -> DataFrame:
    """Encode and decode each text, and add the columns declared in the DDL string ``schema``.

    The available columns are ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    Spark chains this UDF with the codec's, so unselected fields never leave the Python worker.
    """
    selected_columns = StructType.fromDDL(schema).names

    def summarize(round_trips: pa.Array) -> pa.Array:
        token_ids = round_trips.field("token_ids")
        decoded = round_trips.field("decoded")
        packed_ids = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        fields = {
            "token_ids": token_ids,
            "n_tokens": pc.list_value_length(token_ids).cast(pa.int64()),
            "ids_sha256": [sha256(ids).hexdigest() for ids in packed_ids],
            "decoded_sha256": [
                sha256(text.as_buffer()).hexdigest() for text in decoded
            ],
        }
        return pa.record_batch(fields).select(selected_columns).to_struct_array()

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, arrow_udf(summarize, schema)(codec.round_trip()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte passages from earlier documents."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(col("doc_id"), equal_shard_weights(SHARDS + 1))
    return assign_shards(records, equal_shard_weights(SHARDS)).withColumn(
        "grown_shard", scaled_out_shard
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they appear in an earlier one."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and report the matching item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = LanguageModel.train(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_tokens(docs, load_codec(tokenizer_dir), schema).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality signals and filter decisions, using thresholds calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(
        docs, calibrate(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "guarantee",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% similarity threshold on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityParams(shingle_words=2))
