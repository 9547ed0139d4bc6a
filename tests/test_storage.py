"""Audit tables, versioned tables and topics stay consistent under retries and failures."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from remitscope.operators.detector import Detector
from remitscope.operators.messages import encode_payments
from remitscope.plans.audit import current_state, repair
from remitscope.schema import AUDIT_SCHEMA
from remitscope.session import run_concurrently
from remitscope.sources import scratch, tables, versioned
from remitscope.sources.models import ModelStore
from remitscope.sources.results import latest_result
from remitscope.sources.state import TriggerStateStore
from remitscope.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows

SPARK_ERRORS = (Py4JJavaError, PySparkException)
FAILING_EXPR = "boolean(raise_error('lost'))"


def make_predictions_df(spark, batch_sizes: dict[int, int], prediction: int = 1):
    """Build the given number of audit rows for each batch ID, with all payment fields null."""
    rows = [
        (100 * batch_id + i, batch_id, *[None] * 8, prediction)
        for batch_id, count in batch_sizes.items()
        for i in range(count)
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def test_upserts_are_compacted_and_superseded_dirs_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGED_FOLDERS", 2)
    table = VersionedTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    for version, key in enumerate([1, None, 1, 2, None, 3, 3, 1, 2]):
        previous_state = dict(expected)
        updates_df = spark.range(1).select(
            lit(key).alias("key"), lit(version).alias("value")
        )
        table.upsert(updates_df, version)
        expected[key] = version
        assert sorted(table.read().collect(), key=lambda row: row.value) == sorted(
            expected.items(), key=lambda item: item[1]
        )
        assert dict(table.read(before=version).collect()) == previous_state
    assert len(list(tmp_path.iterdir())) == 2


def test_compaction_skips_older_deltas_and_handles_version_gaps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGED_FOLDERS", 2)
    table = VersionedTable(spark, str(tmp_path), "id bigint", ["id"])
    for version in (0, 3, 4, 5):
        table.upsert(spark.range(version, version + 2), version)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 3, 4, 5, 6]
    input_dirs = {
        Path(file).parent.name.rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert input_dirs == {"v000000000003-from0", "v000000000005-from4"}


def test_cleanup_preserves_dirs_from_other_writers(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), 0)
    other_dirs = set(tmp_path.iterdir())
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in (1, 2, 3):
        table.replace(spark.range(version + 1), version)
    assert table.read().count() == 4
    assert len(set(tmp_path.iterdir()) - other_dirs) == 2 and other_dirs < set(
        tmp_path.iterdir()
    )


def test_merge_is_idempotent_and_atomic(spark, awkward_dir, tmp_path):
    merged = current_state.upsert_resent_payments(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    rerun_df = current_state.upsert_resent_payments(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, merged)

    table = current_state.state_table(spark, str(tmp_path))
    failing_payload = raise_error("lost").cast("binary")
    failing_df = tables.messages(spark, awkward_dir).withColumn(
        "payload", failing_payload
    )
    with pytest.raises(SPARK_ERRORS):
        current_state.merge_into(table, failing_df)
    assert_same_rows(table.read(), merged)

    resent_df = make_predictions_df(spark, {1: 1}).withColumn(
        "transaction_id", lit("tx-hot")
    )
    current_state.merge_into(table, encode_payments(resent_df))
    (written_row,) = table.scan(table.versions.live()[:1]).collect()
    assert (written_row.last_action, table.read().count()) == ("updated", len(merged))


def test_trigger_state_recovers_from_replay_and_partial_write(spark, tmp_path):
    def open_store() -> TriggerStateStore:
        return TriggerStateStore(spark, str(tmp_path), "id bigint")

    for trigger_id in (0, 2, 3, 3):
        open_store().save(spark.range(trigger_id + 1), trigger_id)
    assert [open_store().read(before).count() for before in (None, 3)] == [4, 3]
    (tmp_path / "a.parquet").write_bytes((tmp_path / "a.parquet").read_bytes()[:50])
    assert open_store().read().count() == 3
    open_store().save(spark.range(4), 3)
    assert [open_store().read(before).count() for before in (None, 3)] == [4, 3]


def test_scratch_context_deletes_only_its_own_data_on_exit(spark):
    checkpoint_dir = Path(urlparse(scratch.get_checkpoint_dir(spark)).path)
    outer_df = scratch.checkpoint(spark.range(5))
    initial_paths = set(checkpoint_dir.rglob("*"))
    with scratch.released_scratch(spark):
        scratch.scratch_table(outer_df)
        run_concurrently(spark, lambda: scratch.snapshot(outer_df))
        assert set(checkpoint_dir.rglob("*")) > initial_paths
    assert set(checkpoint_dir.rglob("*")) == initial_paths and outer_df.count() == 5


def test_failed_save_preserves_previous_model(spark, awkward_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    payments_df = tables.payments(spark, awkward_dir)
    first, second = (
        Detector.train(payments_df.filter(f"batch_id < {end}")) for end in (3, 99)
    )
    store.save_detector(first)
    with pytest.raises(SPARK_ERRORS):
        store.save_detector(replace(second, nodes=second.nodes.filter(FAILING_EXPR)))
    loaded = store.load_detector()
    assert (loaded.threshold, loaded.vocabulary.count) == (
        first.threshold,
        first.vocabulary.count,
    )


def test_audit_compaction_partitions_by_date_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run = repair.compact_audit_table(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        repair.compact_audit_table(spark, awkward_dir, str(tmp_path)), first_run
    )
    latest_dir = Path(latest_result(spark, str(tmp_path), "compacted_audit"))
    partitions = list(latest_dir.glob("event_date=*"))
    assert len(partitions) == len(first_run["event_date"].unique())


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
