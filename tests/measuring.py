"""Measure the shuffle cost of Spark jobs from the session's stage metrics."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def shuffled(spark):
    """Yield shuffle write metrics for the block's jobs; ``rows`` and ``bytes`` are set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    assert stages
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
