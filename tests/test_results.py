"""Test that reruns and replays are append-only and preserve the output of earlier runs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from remitscope.sources.results import latest_result, save_table
from remitscope.sources.storage import rename
from remitscope.sources.versioned import obsolete_folders
from remitscope.streaming.job import TriggerLog


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_daily_df(spark, *row_ids: int):
    return spark.createDataFrame(
        [(n, n % 2 or None) for n in row_ids], "id bigint, day int"
    )


def make_trigger_log(spark, directory: Path) -> TriggerLog:
    return TriggerLog(spark, str(directory), "id bigint, day int", ["day"])


def test_rerun_does_not_affect_readers_or_unrelated_files(spark, tmp_path):
    first_df = save_table(spark.range(3), str(tmp_path), "numbers")
    oldest_path = latest_result(spark, str(tmp_path), "numbers")
    (tmp_path / "numbers" / "notes.txt").write_text("mine")
    for size in (2, 1):
        assert ids(save_table(spark.range(size), str(tmp_path), "numbers")) == list(
            range(size)
        )
    assert ids(first_df) == [0, 1, 2]
    assert (tmp_path / "numbers" / "notes.txt").exists()
    assert list(obsolete_folders(spark, str(tmp_path))) == [oldest_path]


def test_failed_run_keeps_previous_result_as_latest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        latest_result(spark, str(tmp_path), "numbers")
    save_table(spark.range(3), str(tmp_path), "numbers")
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        save_table(failing_df, str(tmp_path), "numbers")
    assert ids(spark.read.parquet(latest_result(spark, str(tmp_path), "numbers"))) == [
        0,
        1,
        2,
    ]


def test_replay_completes_partially_written_trigger(spark, tmp_path):
    make_trigger_log(spark, tmp_path).append(make_daily_df(spark, 1, 2), 0)
    make_trigger_log(spark, tmp_path).append(make_daily_df(spark, 3, 4), 1)
    files_before = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        make_trigger_log(spark, tmp_path).append(make_daily_df(spark, 1, 3, 4, 4, 5), 1)
        assert ids(spark.read.parquet(str(tmp_path))) == [1, 1, 2, 3, 4, 4, 5]
    assert files_before < set(tmp_path.rglob("*.parquet"))


def test_orphaned_task_output_is_not_committed_by_later_write(spark, tmp_path):
    # Simulate output left by a process killed after its last task but before the job commit.
    task_dir = (
        tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / "day=1" / "trigger=0"
    )
    make_daily_df(spark, 1).drop("day").write.parquet(str(task_dir))
    log = make_trigger_log(spark, tmp_path)
    log.append(make_daily_df(spark, 1, 2), 0)
    assert ids(log.read()) == [1, 2]


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        rename(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    rename(spark, f"{tmp_path}/a", f"{tmp_path}/c")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "b": "b",
        "c": "a",
    }
