"""Shuffle partition sizing for stages where shuffle bytes are a poor estimate of compute cost."""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

# The smallest fraction of a full task that is worth scheduling on a separate core.
_MIN_TASK_FRACTION = 1 / 16


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count needed for at most ``rows_per_task`` rows each, increased to use idle cores."""
    full_tasks = row_count / rows_per_task
    return max(
        1,
        ceil(full_tasks),
        min(
            spark.sparkContext.defaultParallelism, ceil(full_tasks / _MIN_TASK_FRACTION)
        ),
    )
