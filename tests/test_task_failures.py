"""Task failures and retries do not affect results."""

import pytest
from pyspark import TaskContext

from remitscope.functions.amounts import finite_or_null
from remitscope.operators.detector import judge_batches, judge_table
from remitscope.plans.features import rolling
from remitscope.sources import tables
from remitscope.sources.scratch import snapshot
from tests.support.compare import assert_same_rows


def with_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_snapshot_counts_retried_rows_once(spark):
    result = snapshot(with_task_failures(spark.range(30_000, numPartitions=2)))
    assert result.count == result.rows.count() == 30_000


@pytest.mark.parametrize(
    "job", [judge_batches, judge_table, rolling.compare_with_sender]
)
def test_task_retries_do_not_change_results(spark, awkward_dir, job):
    payments_df = tables.payments(spark, awkward_dir).withColumn(
        "amount", finite_or_null()
    )
    assert_same_rows(job(with_task_failures(payments_df)), job(payments_df), exact=True)
