"""Collect input, shuffle and spill metrics for the Spark jobs run by a test."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPILL_THRESHOLD_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"


@contextmanager
def measured_work(
    spark: SparkSession, sort_rows: int | None = None
) -> Iterator[Counter]:
    """Yield a counter that is populated with input, shuffle and spill metrics when the block exits.

    If ``sort_rows`` is set, sorts that exceed that many rows are forced to spill.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    jvm_sc = sc._jsc.sc()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    if sort_rows:
        jvm_sc.env().conf().set(SPILL_THRESHOLD_KEY, str(sort_rows))
    try:
        yield metrics
    finally:
        jvm_sc.env().conf().remove(SPILL_THRESHOLD_KEY)
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert attempts
    for attempt in attempts:
        metrics.update(
            shuffled_rows=attempt.shuffleWriteRecords(),
            spilled_bytes=attempt.diskBytesSpilled(),
        )
        metrics.update(
            read_rows=attempt.inputRecords(), shuffled_bytes=attempt.shuffleWriteBytes()
        )
