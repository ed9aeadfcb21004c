"""Helpers for sizing tasks and running independent Spark jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def task_count(
    spark: SparkSession, row_count: int, rows_per_task: tuple[int, int]
) -> int:
    """Return the task count: one per core, subject to the ``(min, max)`` rows per task."""
    min_rows, max_rows = rows_per_task
    usable_cores = min(spark.sparkContext.defaultParallelism, row_count // min_rows)
    return max(1, usable_cores, math.ceil(row_count / max_rows))


def round_up_to_core_multiple(spark: SparkSession, tasks: int) -> int:
    """Round ``tasks`` up to a multiple of the core count if there are more tasks than cores.

    This avoids idle cores during the last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    return tasks if tasks <= cores else cores * math.ceil(tasks / cores)


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan with few splits before expensive parsing. Large scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, unique_key)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], limit: int = MAX_CONCURRENT_JOBS
) -> list[Result]:
    """Run up to ``limit`` jobs at a time in the caller's job group and return results in order."""

    def run_in_session(job: Callable[[], Result]) -> Result:
        # New threads have no active session, which Spark needs to resolve config and data sources.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return job()

    pool = ThreadPoolExecutor(limit)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), job)
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``job`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items), limit=limit)
