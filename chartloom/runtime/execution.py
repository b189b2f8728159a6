"""Helpers for concurrent Spark actions, repartitioning and bounded collects."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

_BYTES_PER_TASK = 32 * 2**20
_UNKNOWN_SIZE = 2**63 - 1


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings, to the driver. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits, such as a single compressed file, before expensive per-row work.

    The partition count scales with the input size. Streaming DataFrames and scans with more partitions than cores are
    returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism:
        return df
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    ]
    input_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return df.repartition(max(parallelism, math.ceil(input_bytes / _BYTES_PER_TASK)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into the configured number of shuffle partitions.

    The explicit count prevents AQE from coalescing partitions of narrow rows that expand downstream.
    """
    return df.repartition(get_shuffle_partitions(df), *columns)
