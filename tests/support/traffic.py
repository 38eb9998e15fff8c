"""Capture Spark task I/O and shuffle metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def capture_io_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    ``shuffled`` and ``shuffled_rows`` are the shuffle bytes and records written, and ``most_read`` is the
    maximum bytes read by any task. ``written_rows`` counts only rows written individually by Spark's own writers.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    io_metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield io_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            io_metrics["shuffled"] += task_metrics.shuffleWriteMetrics().bytesWritten()
            io_metrics[
                "shuffled_rows"
            ] += task_metrics.shuffleWriteMetrics().recordsWritten()
            io_metrics["written_rows"] += task_metrics.outputMetrics().recordsWritten()
            bytes_read = (
                task_metrics.inputMetrics().bytesRead()
                + task_metrics.shuffleReadMetrics().localBytesRead()
            )
            io_metrics["most_read"] = max(io_metrics["most_read"], bytes_read)
