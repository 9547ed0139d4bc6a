"""Count the rows a block of code reads and shuffles, using Spark's stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics summed over the stages run in the block. They are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage for job in jobs for stage in job.stageIds}
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
