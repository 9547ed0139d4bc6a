"""Crash the scorer between its writes and the checkpoint commit to test recovery on the storage."""

from collections.abc import Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, when

from remitscope.config import Settings
from remitscope.functions.verdicts import is_flagged
from remitscope.operators.detector import judge_batches
from remitscope.operators.percentiles import equal_range_predicates
from remitscope.session import session_defaults
from remitscope.sources import storage, tables
from remitscope.sources.scratch import create_scratch_folder
from remitscope.streaming.scorer import Scorer, local_settings

_STOP_MESSAGE = "planned stop of the restart drill"

# Files split only at row group boundaries, so small row groups let all cores read a staged range.
# Staged data is always fully scanned, so dictionaries and statistics cost more than they save.
_STAGING_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


class ArchiveScorer(Scorer):
    """Scores a stream of archived payments by their recorded batch IDs, many batches per trigger.

    Batches must arrive in ascending order, and no batch may span triggers.
    """

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def with_batch_ids(self, batch: DataFrame, trigger: int) -> DataFrame:
        return batch

    def judge(
        self, payments: DataFrame, row_count: int, history: DataFrame
    ) -> DataFrame:
        return judge_batches(
            payments, self.settings.forest, self.settings.context_rows, history
        )


class _CrashingScorer(ArchiveScorer):
    """Fails after writing its output, before Spark commits the trigger to the checkpoint."""

    def store(self, batch: DataFrame, trigger: int) -> None:
        super().store(batch, trigger)
        raise RuntimeError(_STOP_MESSAGE)


def _stream_batch_ranges(payments: DataFrame, num_ranges: int) -> Iterator[DataFrame]:
    """Yield a payment file stream ``num_ranges`` times, adding one batch ID range each time.

    All ranges are staged in one pass, then moved into the stream's source folder one at a time.
    """
    spark = payments.sparkSession
    staging_dir = create_scratch_folder(spark, "outbox")
    source_dir = create_scratch_folder(spark, "inbox")
    ranges = enumerate(equal_range_predicates(payments, "batch_id", num_ranges))
    staged = payments.withColumn(
        "delivery", coalesce(*(when(cond, i) for i, cond in ranges))
    )
    # Concurrent writers keep a file open per output partition, so tasks can skip sorting.
    with session_defaults(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
        storage.add_files(staged, staging_dir, ["delivery"], **_STAGING_WRITE_OPTIONS)
    reader = spark.readStream.schema(payments.schema).option(
        "recursiveFileLookup", True
    )
    for index in range(num_ranges):
        if storage.exists(spark, partition_dir := f"{staging_dir}/delivery={index}"):
            storage.rename(spark, partition_dir, f"{source_dir}/{index}")
        yield reader.parquet(source_dir)


def run_restart_drill(
    payments: DataFrame, settings: Settings, triggers: int, stop_after: int
) -> DataFrame:
    """Score ``payments`` as a stream, crashing once before a commit, and return the audit table.

    The restarted scorer recovers its state from the checkpoint folder alone.
    """
    spark = payments.sparkSession
    scorer = ArchiveScorer(spark, settings)
    for trigger, stream in enumerate(_stream_batch_ranges(payments, triggers), start=1):
        if trigger == stop_after:
            try:
                _CrashingScorer(spark, settings).catch_up(stream)
            except StreamingQueryException as error:
                if _STOP_MESSAGE not in str(error):
                    raise
            scorer = ArchiveScorer(spark, settings)
        scorer.catch_up(stream)
    return scorer.result()


def summarise_batches(audit: DataFrame) -> DataFrame:
    """Return each batch's stored, distinct and flagged row counts and scoring context stats."""
    context_columns = ["context_rows", "context_first_seq", "context_mean_amount"]
    return audit.groupBy("batch_id").agg(
        count("*").alias("stored_rows"),
        count_distinct("arrival_seq").alias("distinct_rows"),
        *(F.max(name).alias(name) for name in context_columns),
        count_if(is_flagged()).alias("flagged_rows"),
    )


def resume_scoring_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, triggers: int = 4
) -> DataFrame:
    """Crash the scorer halfway through the archive, restart it, and return a per-batch summary.

    With four or more ``triggers``, the replayed trigger has to load a previously saved context.
    """
    settings = local_settings(output_dir or create_scratch_folder(spark, "drill"))
    payments = tables.payments(spark, data_dir)
    return summarise_batches(
        run_restart_drill(payments, settings, triggers, stop_after=triggers // 2)
    )
