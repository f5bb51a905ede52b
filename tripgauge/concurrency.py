"""Helpers for running Spark actions concurrently and increasing task parallelism."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    On failure, actions that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions across all cores before expensive per-row work.

    JSON compresses so well that a small file can take minutes to parse. Streaming DataFrames and
    those with at least one partition per core are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
