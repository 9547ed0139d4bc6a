"""File, folder and Parquet table utilities for Hadoop-compatible file systems."""

import secrets
import time
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Default input size limit per micro-batch. Predictions depend on batch boundaries, so this is a
# constant and never derived from the cluster size.
MAX_BYTES_PER_TRIGGER = 2 * 2**30

_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = JavaClass("org.apache.hadoop.fs.Path", spark._jsc._gateway_client)(
        path
    )
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def _make_new_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Fails if ``path`` already exists."""
    _make_new_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def list_folder(
    spark: SparkSession, path: str, folders_only: bool = False
) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getPath().getName()
        for entry in entries
        if not folders_only or entry.isDirectory()
    ]


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it is missing or on a checksum or EOF error."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _TRUNCATED_FILE_ERRORS:
            return b""
        raise
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Fails if ``new_path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, new_hadoop_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(new_hadoop_path):
        raise FileExistsError(new_path)
    if not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def add_files(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Append Parquet files to a folder without writing a ``_SUCCESS`` marker."""
    committer_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Use a random attempt ID; reusing a killed job's ID would commit its leftover task output.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    rows.write.options(**committer_options, **options).partitionBy(
        *partition_by
    ).parquet(folder, "append")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as complete by writing a ``_SUCCESS`` marker."""
    write_file(spark, f"{folder}/_SUCCESS", b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


class OwnedFolders:
    """Tracks folders created by this run and deletes only those, after a retention period."""

    def __init__(self, spark: SparkSession, retention_seconds: float = 0) -> None:
        self._spark = spark
        self._retention_seconds = retention_seconds
        self._made: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def create(self, folder: str) -> None:
        """Create and track a new folder. Fails if ``folder`` already exists."""
        _make_new_folder(self._spark, folder)
        self.record(folder)

    def record(self, folder: str) -> None:
        """Track a folder that the caller has just created."""
        self._made.add(folder)

    def keep_only(self, active_folders: set[str]) -> None:
        """Delete tracked folders that have not been in ``active_folders`` for the retention period."""
        now = time.monotonic()
        self._unused_since = {
            f: self._unused_since.get(f, now) for f in self._made - active_folders
        }
        for folder, unused_since in self._unused_since.items():
            if now - unused_since >= self._retention_seconds:
                fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
                fs.cancelDeleteOnExit(hadoop_path)
                fs.delete(hadoop_path, True)
                self._made.remove(folder)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet output table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    allow_missing: bool = False,
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
    **options: str,
) -> DataFrame:
    """Read a Parquet file or folder as a stream. With ``allow_missing``, it need not exist yet.

    ``options`` are passed to Spark's file source. Unless they set their own rate limit, each
    micro-batch is limited to ``max_bytes_per_trigger``; None processes the backlog in one batch.
    """
    rate_limit_options = {"maxfilespertrigger", "maxbytespertrigger"} & {
        name.lower() for name in options
    }
    if max_bytes_per_trigger and not rate_limit_options:
        options["maxBytesPerTrigger"] = str(max_bytes_per_trigger)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path) or (allow_missing and not fs.exists(hadoop_path)):
        # The file source accepts only existing folders and globs, so convert the path to a glob.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def get_or_init_persisted_int(
    spark: SparkSession, folder: str, name: str, init_fn: Callable[[], int]
) -> int:
    """Return an integer that persists across restarts, initialised by ``init_fn`` on the first run.

    The value is encoded in the name of an empty file, so the write is atomic.
    """
    for entry in list_folder(spark, folder):
        if entry.startswith(f"{name}="):
            return int(entry.removeprefix(f"{name}="))
    value = init_fn()
    write_file(spark, f"{folder}/{name}={value}", b"")
    return value
