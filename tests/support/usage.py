"""Helpers for measuring peak memory usage and shuffle writes."""

import tracemalloc
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_shuffle_writes(
    spark: SparkSession, func: Callable[[], object]
) -> tuple[int, int]:
    """Return the shuffle rows and bytes written by the Spark jobs that ``func`` triggers."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    n_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    return n_rows, sum(stage.shuffleWriteBytes() for stage in stages)
