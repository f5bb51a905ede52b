"""Helpers for running queries in tests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_queries_concurrently(
    queries: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future]:
    """Return a completed future per query, holding its result as an Arrow table or its exception.

    The queries run concurrently because a single small query leaves cores idle.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda key: queries[key]().toArrow(), name)
            for name in queries
        }
