"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the full output of the previous stage. All input columns are preserved,
including extra ones, and empty input produces empty output. See the individual operators for how
null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from remitscope.llm.decontamination import drop_contaminated
from remitscope.llm.jobs import load_codec, read_table, with_tokens
from remitscope.llm.line_dedup import drop_common_lines
from remitscope.llm.near_dedup import drop_near_duplicates
from remitscope.llm.quality import drop_low_quality
from remitscope.sources.results import save_table
from remitscope.sources.scratch import released_scratch, create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, using rules tuned on ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the first document that contains it. No document is dropped, even
    if all its lines are removed. Null text stays null.
    """
    deduped_df = drop_common_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_df = deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    )
    return updated_df.select("row.*").withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the first of each group.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the decoded text's SHA-256. Null text has no tokens."""
    token_schema = "token_ids array<int>, n_tokens bigint, decoded_sha256 string"
    return with_tokens(docs, load_codec(), token_schema)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each output as a Parquet table named for its stage.

    Rerunning with the same ``output_dir`` writes a new version of each table. Use ``latest_result``
    to find the latest version.
    """
    base_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with released_scratch(spark):
            docs = save_table(stage(spark, docs, sf_dir), base_dir, name)
    return docs
