"""Versioned batch job outputs. Each run writes a new folder that becomes visible once complete.

A failed run leaves the previous version readable, and no run deletes files a reader may be using.
``obsolete_folders`` lists the versions that are no longer needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from remitscope.sources.storage import add_files, read_table
from remitscope.sources.versioned import VersionStore


def latest_result(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest complete version of the result ``name``."""
    live_versions = VersionStore(spark, f"{folder}/{name}").live()
    if not live_versions:
        raise FileNotFoundError(f"no run has completed {name} in {folder}")
    return live_versions[0].path


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the next version of the Parquet table ``name``, and read it back."""
    spark = df.sparkSession
    # Rebalance to avoid small files and to spread large partitions across multiple writers.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    _add_version(
        spark, f"{folder}/{name}", lambda path: add_files(output_df, path, partition_by)
    )
    return read_table(spark, latest_result(spark, folder, name), df.schema)


def save_text(lines_df: DataFrame, folder: str, name: str) -> None:
    """Write a single-column DataFrame as the next version of the UTF-8 text output ``name``."""
    _add_version(
        lines_df.sparkSession, f"{folder}/{name}", lines_df.write.mode("append").text
    )


def _add_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    store = VersionStore(spark, path)
    store.write(
        0, max((folder.last + 1 for folder in store.listed()), default=0), write_fn
    )
