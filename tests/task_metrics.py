"""Count the rows read from and written to files using Spark task metrics."""

from collections import Counter
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return its jobs' total ``read``, ``written`` and ``shuffled`` rows and ``shuffled_bytes``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    totals = Counter()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            metrics = status_store.lastStageAttempt(stage_id)
            totals.update(read=metrics.inputRecords(), written=metrics.outputRecords())
            totals.update(
                shuffled=metrics.shuffleWriteRecords(),
                shuffled_bytes=metrics.shuffleWriteBytes(),
            )
    return totals
