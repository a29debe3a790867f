"""Helpers that increase parallelism when a single action or a small input leaves cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Bytes of compressed text per task: the minimum that justifies a task, and the size at which
# repartitioning is no longer needed.
_MIN_TASK_BYTES = 64 * 1024
_TARGET_TASK_BYTES = 32 * 1024 * 1024


def repartition_small_input(df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition rows that are expensive to process if their files are too small to split well.

    Large inputs are returned unchanged to avoid a shuffle.
    """
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_tasks * _TARGET_TASK_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently in the caller's job group and return their results in order."""
    in_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, in_job_group(action)) for action in actions
        ]
        return [future.result() for future in futures]
