"""Rolling baseline statistics per sender, computed from a persisted buffer of recent payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    lit,
    struct,
    xxhash64,
)

from remitscope.functions.amounts import population_stddev, fill_missing_amount, mean
from remitscope.functions.verdicts import sum_columns
from remitscope.operators.lookup import build_pushdown_filter
from remitscope.operators.messages import decode_messages
from remitscope.operators.ordered import top_rows_per_group
from remitscope.policy import CONTEXT_ROWS
from remitscope.sources import tables
from remitscope.sources.scratch import create_scratch_folder
from remitscope.streaming.job import UpsertJob, cached

_BUFFER_COLUMNS = ["msg_offset", "amount", "currency_pair"]


class SenderContexts(UpsertJob):
    """Maintain one row per sender with a ``buffer`` of its latest messages and their statistics.

    The stored table, sorted by sender hash, is the job's only state: each micro-batch reads its
    senders' buffers and upserts new ones. This runs entirely in the JVM, whereas a stateful Python
    function would be called once per sender. To limit skew, each input task first reduces a hot
    sender's rows to those that could enter its buffer.
    """

    keys = ["sender_id"]
    sort_by = "sender_hash"
    schema = (
        "sender_id string, seen_rows bigint, context_rows bigint, first_offset bigint, "
        "last_offset bigint, mean_amount double, sd_amount double, distinct_pairs bigint, "
        "sender_hash bigint, "
        "buffer array<struct<msg_offset: bigint, amount: double, currency_pair: string>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, size: int = CONTEXT_ROWS
    ) -> None:
        super().__init__(spark, folder)
        self.size = size

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = decode_messages(stream).filter("sender_id IS NOT NULL")
        return messages.withColumn("amount", fill_missing_amount()).select(
            "sender_id", *_BUFFER_COLUMNS
        )

    def store(self, batch: DataFrame, trigger: int) -> None:
        with cached(batch) as messages, cached(
            self.buffers_of(messages, trigger)
        ) as stored:
            row_counts = (
                stored.select("sender_id", "seen_rows")
                .union(messages.select("sender_id", lit(1)))
                .groupBy("sender_id")
                .agg(*sum_columns(["seen_rows"]))
            )
            candidates = messages.union(stored.select("sender_id", inline("buffer")))
            updates = self._baselines(candidates).join(row_counts, "sender_id")
            self.table.upsert(
                updates.withColumn("sender_hash", xxhash64("sender_id")), trigger
            )

    def buffers_of(self, messages: DataFrame, trigger: int) -> DataFrame:
        """Read these senders' stored rows, using predicate pushdown to skip unrelated pages."""
        hashes = messages.select(xxhash64("sender_id"))
        hash_filter = build_pushdown_filter(
            hashes, "sender_hash >= {low} AND sender_hash <= {high}"
        )
        return self.table.read(
            before=trigger, keys=messages.select(self.keys), where=hash_filter
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("sender_hash", "buffer")

    def _baselines(self, messages: DataFrame) -> DataFrame:
        latest = top_rows_per_group(
            messages, self.keys, [desc("msg_offset")], self.size, "age"
        )
        return latest.groupBy("sender_id").agg(
            count("*").alias("context_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            mean("amount").alias("mean_amount"),
            population_stddev("amount").alias("sd_amount"),
            F.size(collect_set("currency_pair")).alias("distinct_pairs"),
            collect_list(struct(*_BUFFER_COLUMNS)).alias("buffer"),
        )


def stream_sender_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each sender's scoring baseline from its last 1000 payments on the topic."""
    job = SenderContexts(
        spark, output_dir or create_scratch_folder(spark, "sender-contexts")
    )
    return job.catch_up(tables.read_message_stream(spark, data_dir))
