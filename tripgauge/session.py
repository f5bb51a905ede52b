"""SparkSession configuration tuned for the library's jobs.

These options only affect performance; the jobs produce the same results in any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming jobs checkpoint in every micro-batch, so let Spark clean up unreferenced files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression triples the time to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_OPTIONS = {
    # The JVM does not JIT-compile methods above 8000 bytes. Without this limit, whole-stage codegen
    # fuses all features into one method, which runs ten times slower than separate methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid the sort-based fallback for sketch and list aggregations at typical group counts.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let AQE skip sorting by using a shuffled hash join when the build side has small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a tuned SparkSession, or reuse the active one."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_OPTIONS, **(options or {})}
    )
    return tune(builder.getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL options to a running session without overriding existing values."""
    for key, value in _SQL_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
