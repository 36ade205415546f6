"""Collect shuffle and peak memory metrics for the Spark tasks run within a block."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class Workload:
    group: str
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0
    task_rows: int = 0


def create_session_without_broadcasts(spark):
    """Create a session that plans joins as if every table were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    return session


@contextmanager
def measured(spark):
    """Yield a `Workload` that is populated with its job group's metrics when the block exits."""
    sc = spark.sparkContext
    workload = Workload(uuid.uuid4().hex)
    sc.setLocalProperty("spark.jobGroup.id", workload.group)
    try:
        yield workload
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(workload.group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session Spark evicts skipped stages from the status store; they ran no tasks.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = status_store.lastStageAttempt(stage_id)
        workload.shuffled_rows += stage.shuffleWriteRecords()
        workload.shuffled_bytes += stage.shuffleWriteBytes()
        tasks = status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
        task_metrics = [tasks.apply(n).taskMetrics().get() for n in range(tasks.size())]
        workload.task_memory = max(
            [workload.task_memory, *(m.peakExecutionMemory() for m in task_metrics)]
        )
        shuffle_read_counts = (
            m.shuffleReadMetrics().recordsRead() for m in task_metrics
        )
        workload.task_rows = max([workload.task_rows, *shuffle_read_counts])
