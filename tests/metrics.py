"""Test helper for capturing per-stage Spark input, shuffle and memory metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int
    peak_memory: int


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each stage run, in stage ID order."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        if n_tasks := stage.numCompleteTasks():
            row_counts = (stage.inputRecords(), stage.shuffleWriteRecords())
            stages.append(
                StageMetrics(n_tasks, *row_counts, stage.peakExecutionMemory())
            )
