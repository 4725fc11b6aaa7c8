"""Parallelism helpers for small inputs and for jobs with several independent outputs."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablewash.settings import ROWS_PER_TASK
from tablewash.sources.files import file_bytes

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
# Spark's minimum file split size per scan task, which can hold several hundred thousand compressed rows.
_SCAN_TASK_BYTES = 4 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too few and small to use all cores.

    Large inputs are returned unchanged, so this never adds a large shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if len(files) >= cores:
        return df
    size = sum(file_bytes(spark, uri) for uri in files)
    scan_tasks = max(len(files), size // _SCAN_TASK_BYTES)
    target_partitions = min(cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(target_partitions) if target_partitions > 2 * scan_tasks else df
    )


def repartition_by_key(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Repartition by key, scaling the partition count with ``max_rows``, an upper bound on the table's row count."""
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(max_rows / ROWS_PER_TASK.get(spark)),
        ),
        key,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
