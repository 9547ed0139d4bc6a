"""Base classes for streaming jobs: query startup, micro-batch writes and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from remitscope.session import is_local, session_defaults
from remitscope.sources.scratch import released_scratch
from remitscope.sources.storage import add_files, read_file, read_table, write_file
from remitscope.sources.versioned import RETENTION_SECONDS, AppendLog, VersionedTable


class StreamJob(ABC):
    """A checkpointed streaming query that writes each micro-batch idempotently.

    After a failure, Spark replays the last trigger with the same number and rows. Every ``store``
    overwrites or completes the earlier attempt's output, so no rows are lost or duplicated.
    """

    output_mode = "append"
    spark_defaults: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformations to the streaming DataFrame."""

    @abstractmethod
    def store(self, batch: DataFrame, trigger: int) -> None:
        """Write one micro-batch of ``transform`` output. An exception fails the trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result, reading only its stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no ``interval``, process the available input and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_trigger)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        defaults = dict(self.spark_defaults)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default of 200 overloads one machine.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        with session_defaults(self.spark, defaults):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()

    def output_log(self, name: str, schema: str) -> AppendLog:
        """Return an append-only table in the job's folder that supports concurrent readers."""
        return AppendLog(
            self.spark, f"{self.folder}/{name}", schema, None, RETENTION_SECONDS
        )

    def _run_trigger(self, batch: DataFrame, trigger: int) -> None:
        with released_scratch(self.spark):
            self.store(batch, trigger)


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into one table, matching on ``keys``."""

    output_mode = "update"
    keys: ClassVar[list[str]]
    schema: ClassVar[str]
    sort_by: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{folder}/table", self.schema, self.keys, self.sort_by
        )

    def store(self, batch: DataFrame, trigger: int) -> None:
        self.table.upsert(batch, trigger)

    def result(self) -> DataFrame:
        return self.table.read()


class TriggerLog:
    """An unversioned table partitioned by trigger. A replay appends only the missing rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, trigger bigint")
        self._partition_by = [*partition_by, "trigger"]

    def append(self, rows: DataFrame, trigger: int) -> None:
        """Append a trigger's rows, skipping any that an earlier attempt already wrote."""
        new_rows = rows.withColumn("trigger", lit(trigger)).to(self._schema)
        marker_path = f"{self._path}/_last_begun"
        if read_file(self._spark, marker_path) != b"%d\n" % (trigger - 1):
            existing_rows = self._scan().filter(col("trigger") == trigger)
            if not existing_rows.isEmpty():
                new_rows = new_rows.exceptAll(existing_rows)
        write_file(self._spark, marker_path, b"%d\n" % trigger)
        add_files(new_rows, self._path, self._partition_by)

    def read(self) -> DataFrame:
        """Read all rows, without the ``trigger`` column."""
        return self._scan().drop("trigger")

    def _scan(self) -> DataFrame:
        return read_table(self._spark, self._path, self._schema)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch so several actions read and parse it once. Lost blocks are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
