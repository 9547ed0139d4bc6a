"""Intermediate results, kept in the folder that ``spark.checkpoint.dir`` names.

That folder is shared by all executors, so losing one of them loses nothing that is kept here.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from remitscope.session import is_local
from remitscope.sources.storage import (
    OwnedFolders,
    add_files,
    make_temporary_folder,
    read_table,
)


class _ScratchScope:
    """Tracks the folders created in the innermost ``released_scratch`` block.

    Task closures are pickled with everything they reference, but a ``ContextVar`` is not picklable,
    so tasks receive a new, empty scope.
    """

    def __init__(self) -> None:
        self.made: ContextVar[OwnedFolders | None] = ContextVar("scratch", default=None)

    def __reduce__(self) -> tuple:
        return _ScratchScope, ()


_block = _ScratchScope()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="remitscope-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique folder on shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables created inside the block."""
    owned_folders = OwnedFolders(spark)
    token = _block.made.set(owned_folders)
    try:
        yield
    finally:
        _block.made.reset(token)
        owned_folders.keep_only(set())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if owned_folders := _block.made.get():
        owned_folders.record(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like ``checkpoint``, but as Parquet to allow column pruning.

    Long loops also need this: a checkpoint inherits its plan's size estimate, which every join
    multiplies until query planning itself becomes slow.
    """
    folder = create_scratch_folder(rows.sparkSession, "table")
    if owned_folders := _block.made.get():
        owned_folders.record(folder)
    add_files(rows, folder)
    return read_table(rows.sparkSession, folder, rows.schema)


@dataclass(frozen=True)
class Snapshot:
    """A materialised DataFrame with its row count and in-memory size.

    Operations that broadcast or split a table take a snapshot so they can rely on measured sizes.
    """

    rows: DataFrame
    count: int
    bytes: int

    def with_numbers(self, **columns: str) -> "Snapshot":
        """Return a snapshot with additional numeric columns, each defined by a SQL expression."""
        rows = self.rows.withColumns(
            {name: F.expr(sql) for name, sql in columns.items()}
        )
        return Snapshot(rows, self.count, self.bytes + 8 * len(columns) * self.count)


def snapshot(
    rows: DataFrame, materialise: Callable[[DataFrame], DataFrame] = checkpoint
) -> Snapshot:
    """Store ``rows`` using ``materialise``, collecting the row count and size in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(observation, *_size_aggregates(rows.schema))
    )
    return Snapshot(materialised_df, **observation.get)


def snapshot_from_stored(stored_df: DataFrame) -> Snapshot:
    """Build a snapshot of an already stored table in one scan, without copying it."""
    return Snapshot(
        stored_df, *stored_df.agg(*_size_aggregates(stored_df.schema)).first()
    )


def _size_aggregates(schema: StructType) -> list[Column]:
    total_bytes = f"coalesce(sum({_fields_bytes(schema)}), 0)"
    return [F.expr("count(*) AS count"), F.expr(f"{total_bytes} AS bytes")]


def _fields_bytes(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row or struct's UnsafeRow size: 8 bytes per field plus variable-length data."""
    size_exprs = (
        _content_bytes(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join(
        [
            str(8 + 8 * len(schema)),
            *(f"coalesce({expr}, 0)" for expr in size_exprs if expr),
        ]
    )


def _content_bytes(column: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StringType | BinaryType):
        return f"octet_length({column})"
    if isinstance(data_type, ArrayType):
        return f"8 * array_size({column})"
    return (
        _fields_bytes(data_type, f"{column}.")
        if isinstance(data_type, StructType)
        else None
    )
