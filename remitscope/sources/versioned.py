"""Versioned Parquet tables. Every write adds a folder, so a failed write never affects readers.

A folder named ``v<last>-from<first>-...`` covers that version range and is visible once committed.
Each table has a single writer at a time, which deletes only the superseded folders it wrote itself.
Those left by earlier processes are ignored, and ``obsolete_folders`` lists them.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from remitscope.operators.lookup import null_safe_left_join, filter_by_keys
from remitscope.session import run_concurrently
from remitscope.sources import storage

# Number of delta folders merged at each level of tiered compaction. Reads therefore scan few
# folders, and a row is rewritten only a few times however long a stream runs.
MERGED_FOLDERS = 8

# Append-only folders are no longer compacted once they reach this size.
COMPACTION_THRESHOLD_BYTES = 128 * 2**20

# How long folders superseded by compaction are retained for in-flight readers.
RETENTION_SECONDS = 3600

# Parquet skips pages using min/max statistics, so this is the read granularity of a sorted table.
PAGE_ROWS = 500

_FOLDER_NAME_PATTERN = re.compile(r"v(?P<last>\d+)-from(?P<first>\d+)-\w+")
_VERSION_FIELD = StructField("_version", LongType())


class VersionFolder(NamedTuple):
    """A folder holding the data of versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionStore:
    """Manages the version folders of one table."""

    def __init__(
        self, spark: SparkSession, path: str, retention_seconds: float = 0
    ) -> None:
        self._spark = spark
        self._path = path
        self._own = storage.OwnedFolders(spark, retention_seconds)
        self._sealed: set[str] = set()

    def listed(self) -> list[VersionFolder]:
        """List all folders, newest first, breaking ties by the widest version range."""
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, storage.list_folder(self._spark, self._path)
        )
        folders = (
            VersionFolder(
                int(match["first"]), int(match["last"]), f"{self._path}/{match[0]}"
            )
            for match in filter(None, matches)
        )
        return sorted(folders, key=lambda folder: (-folder.last, folder))

    def live(self, before: int | None = None) -> list[VersionFolder]:
        """Return committed folders covering each version below ``before`` once, newest first."""
        live = []
        for folder in self.listed():
            if (before is None or folder.last < before) and self._is_sealed(folder):
                live.append(folder)
                before = folder.first
        return live

    def due(self, version: int) -> list[VersionFolder]:
        """Return the folders due for compaction when ``version`` is written."""
        span = 1
        while (version + 1) % (span * MERGED_FOLDERS) == 0:
            span *= MERGED_FOLDERS
        candidates = self.live(version) if span > 1 else []
        return [folder for folder in candidates if folder.last > version - span]

    def unsettled(
        self, folders: Sequence[VersionFolder]
    ) -> tuple[list[VersionFolder], int]:
        """Return the leading ``folders`` small enough to compact, and their target file count."""
        small_folders, total_bytes = [], 0
        for folder in folders:
            if (
                size := storage.stored_bytes(self._spark, folder.path)
            ) >= COMPACTION_THRESHOLD_BYTES:
                break
            small_folders = [*small_folders, folder]
            total_bytes = total_bytes + size
        return small_folders, max(
            math.ceil(total_bytes / COMPACTION_THRESHOLD_BYTES), 1
        )

    def write(self, first: int, last: int, write_fn: Callable[[str], Any]) -> None:
        """Call ``write_fn`` on a new folder, save any return value as metadata, and commit."""
        path = f"{self._path}/v{last:012d}-from{first}-{uuid.uuid4().hex[:12]}"
        self._own.create(path)
        if (metadata := write_fn(path)) is not None:
            storage.write_file(
                self._spark, f"{path}/_note.json", json.dumps(metadata).encode()
            )
        storage.mark_complete(self._spark, path)

    def note(self, folder: VersionFolder) -> Any:
        """Return the metadata saved with ``folder``, or None."""
        return json.loads(
            storage.read_file(self._spark, f"{folder.path}/_note.json") or "null"
        )

    def needed(self, with_previous: bool = True) -> set[str]:
        """Return the folder paths to retain for the latest version.

        ``with_previous`` also retains the previous version, for in-flight readers and replays.
        """
        live = self.live()
        previous = self.live(live[0].last) if live and with_previous else []
        return {folder.path for folder in live + previous}

    def release(self, keep_previous: bool = True) -> None:
        """Expire the folders written by this instance that are no longer needed."""
        self._sealed = self.needed(keep_previous)
        self._own.keep_only(self._sealed)

    def _is_sealed(self, folder: VersionFolder) -> bool:
        if folder.path not in self._sealed and storage.is_complete(
            self._spark, folder.path
        ):
            self._sealed.add(folder.path)
        return folder.path in self._sealed


def obsolete_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the superseded or stale uncommitted folders under ``path``."""
    versions = VersionStore(spark, path)
    folders = versions.listed()
    live = versions.live()
    retained = versions.needed()
    yield from (
        f.path
        for f in folders
        if live and f.last < live[0].last and f.path not in retained
    )
    for name in () if folders else storage.list_folder(spark, path, folders_only=True):
        yield from obsolete_folders(spark, f"{path}/{name}")


class _VersionedRows:
    """Base class for tables with a ``_version`` column, sorted by ``sort_by`` within each file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_by: str | None = None,
        retention_seconds: float = 0,
    ) -> None:
        self.versions = VersionStore(spark, path, retention_seconds)
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._sort_by = sort_by

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None."""
        return max((folder.last for folder in self.versions.live()), default=None)

    def scan(self, folders: Sequence[VersionFolder]) -> DataFrame:
        """Read all rows in ``folders``, including the ``_version`` column."""
        schema = StructType([*self._schema, _VERSION_FIELD])
        if not folders:
            return storage.empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(folder.path for folder in folders)
        )

    def _stamp(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.to(self._schema).withColumn("_version", lit(version).cast("long"))

    def _fill(self, rows: DataFrame, path: str) -> None:
        if self._sort_by is None:
            storage.add_files(rows, path)
        else:
            write_options = {"parquet.page.row.count.limit": PAGE_ROWS}
            storage.add_files(
                rows.sortWithinPartitions(self._sort_by), path, **write_options
            )


class VersionedTable(_VersionedRows):
    """A table where each version is either a full snapshot or a delta of the changed ``keys``.

    A stream uses its trigger number as the version and builds on ``read(before=version)``. A
    replayed trigger therefore starts from the same state as the first attempt and supersedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        sort_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, sort_by)
        self._keys = keys

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Read the table as of its latest version, or the latest version below ``before``.

        With ``keys``, only matching rows are returned. ``where`` is pushed down to the scan, before
        versions are merged: once it holds for a key, it must hold for that key's later rows too.
        Set ``unique`` only if neither ``keys`` nor any single version contains duplicate keys.
        """

        def scan(folders: Sequence[VersionFolder]) -> DataFrame:
            return (
                self.scan(folders)
                if where is None
                else self.scan(folders).filter(where)
            )

        folders = self.versions.live(before)
        if folders and keys is not None:
            rows = filter_by_keys(scan(folders), keys, unique)
            return (self._newest_per_key(rows) if len(folders) > 1 else rows).drop(
                "_version"
            )
        rows = scan(folders[-1:])
        if len(folders) > 1:
            # The oldest folder is the largest, so avoid shuffling it just to remove a few keys.
            changes = scan(folders[:-1])
            unchanged = null_safe_left_join(
                rows, changes.select(*self._keys), self._keys, "left_anti"
            )
            rows = unchanged.union(
                self._newest_per_key(changes) if len(folders) > 2 else changes
            )
        return rows.drop("_version")

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        self._write(self._stamp(rows, version), 0, version)

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Upsert ``updates``, replacing all stored rows with matching keys."""
        rows = self._stamp(updates, version)
        to_compact = self.versions.due(version)
        if to_compact:
            rows = self._newest_per_key(rows.unionByName(self.scan(to_compact)))
        self._write(rows, to_compact[-1].first if to_compact else version, version)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        self.versions.write(first, last, partial(self._fill, rows))
        self.versions.release()

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        max_version = F.max("_version").over(Window.partitionBy(*self._keys))
        return (
            rows.withColumn("_newest", max_version)
            .filter("_version = _newest")
            .drop("_newest")
        )


class AppendLog(_VersionedRows):
    """An append-only table that compacts small folders on write to keep the folder count low."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from versions below ``before``."""
        rows = self.scan(self.versions.live())
        return (rows if before is None else rows.filter(col("_version") < before)).drop(
            "_version"
        )

    def append(
        self,
        rows: DataFrame,
        version: int,
        metadata_fn: Callable[[], Any] = lambda: None,
    ) -> bool:
        """Append ``rows`` as ``version``, or return False if it or a later one is already committed.

        ``metadata_fn`` is called after the rows are written and before the commit.
        """
        if (latest := self.latest_version()) is not None and latest >= version:
            return False
        rows = self._stamp(rows, version)
        to_compact, num_files = self.versions.unsettled(self.versions.due(version))
        if to_compact:
            rows = self.scan(to_compact).coalesce(num_files).union(rows)
        self._write(
            rows, to_compact[-1].first if to_compact else version, version, metadata_fn
        )
        return True

    def consolidate(self) -> None:
        """Compact the newest small folders into one, without changing any rows or versions."""
        folders, num_files = self.versions.unsettled(self.versions.live())
        if len(folders) > 1:
            metadata_fn = partial(self.versions.note, folders[0])
            self._write(
                self.scan(folders).coalesce(num_files),
                folders[-1].first,
                folders[0].last,
                metadata_fn,
            )

    def _write(
        self, rows: DataFrame, first: int, last: int, metadata_fn: Callable[[], Any]
    ) -> None:
        def write_rows(path: str) -> Any:
            self._fill(rows, path)
            return metadata_fn()

        self.versions.write(first, last, write_rows)
        self.versions.release(keep_previous=False)


class TableSet:
    """Named tables that are published atomically, so readers always see one consistent version.

    Tables listed in ``growing`` support appends, where a version stores only their new rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, growing: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._versions = VersionStore(spark, path)
        self._growing = growing

    def read(self) -> dict[str, DataFrame]:
        """Return the latest version's tables, or an empty dict if nothing has been published."""
        live = self._versions.live()
        schemas = self._versions.note(live[0])["schemas"] if live else {}
        return {
            name: self._scan(live if name in self._growing else live[:1], name, schema)
            for name, schema in schemas.items()
        }

    def progress(self) -> Any:
        """Return the progress metadata published with the latest version, or None."""
        live = self._versions.live()
        return self._versions.note(live[0])["progress"] if live else None

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        progress: Any = None,
        append: bool = False,
    ) -> None:
        """Write all tables concurrently, then commit them and ``progress`` atomically."""
        live, tables = self._versions.live(), dict(tables)
        version = live[0].last + 1 if live else 0
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        first_version = 0
        if append and self._growing:
            to_compact, num_files = self._versions.unsettled(
                self._versions.due(version)
            )
            first_version = to_compact[-1].first if to_compact else version
            for name in self._growing if to_compact else ():
                existing_rows = self._scan(to_compact, name, schemas[name]).coalesce(
                    num_files
                )
                tables[name] = existing_rows.union(tables[name])

        def write_tables(path: str) -> dict:
            writes = (
                partial(storage.add_files, tables[name], f"{path}/{name}")
                for name in tables
            )
            run_concurrently(self.spark, *writes)
            return {"schemas": schemas, "progress": progress}

        self._versions.write(first_version, version, write_tables)
        self._versions.release()

    def _scan(
        self, folders: Sequence[VersionFolder], name: str, schema: dict
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*(f"{folder.path}/{name}" for folder in folders))
