"""Spark session utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

# Maximum number of upstream tasks whose partial results are merged by a single task.
FAN_IN = 1000

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, including ``local-cluster``."""
    return spark.sparkContext.master.startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM (local mode, excluding ``local-cluster``)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_group_key() -> Column:
    """Return a key grouping ``FAN_IN`` input tasks, to merge large partial results in two stages."""
    return expr(f"spark_partition_id() div {FAN_IN}")


def has_many_tasks(df: DataFrame) -> bool:
    """Return whether ``df`` may have more than ``FAN_IN`` input splits or shuffle tasks."""
    spark = df.sparkSession
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    source_bytes = sum(int(str(size)) for size in sizes)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return max(task_count(spark), source_bytes // split_bytes) > FAN_IN


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilisation.

    Waits for all actions to finish, then raises the first error in argument order, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
