import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from remitscope.operators import detector, forest, lookup, running, trailing
from tests.support import awkward

JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow one retry per task to mimic a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        # Use a non-UTC zone with daylight saving to expose any session time zone dependency.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with 12,000 payments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with hot keys, ties, duplicates and invalid values."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def session_conf(spark):
    """Yield a function that sets Spark options for the duration of one test."""
    changed_keys = []

    def set_option(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def shrink_limits(monkeypatch, session_conf):
    """Return a function that lowers thresholds so small tables exercise large-table code paths."""

    def lower_thresholds() -> None:
        monkeypatch.setattr(running, "MIN_SLICE_ROWS", 7)
        monkeypatch.setattr(trailing, "BUSY_BLOCK_ROWS", 8)
        monkeypatch.setattr("remitscope.session.FAN_IN", 3)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookup, "SHARD_ROWS", 40)
        monkeypatch.setattr(detector, "TASK_GROUP_ROWS", 1000)
        monkeypatch.setattr(forest, "SCORING_SHARD_ROWS", 300)
        session_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
        session_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
        session_conf("spark.sql.files.maxPartitionBytes", 40_000)

    return lower_thresholds
