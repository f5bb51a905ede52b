"""Latency and throughput metrics for the prediction service, computed from its call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from tripgauge.operators.histograms import HistogramBuckets
from tripgauge.operators.quantiles import exact_quantiles
from tripgauge.serving.requests import BATCH_ENDPOINT

# The service's fixed histogram bounds, in seconds.
LATENCY_BUCKETS = HistogramBuckets(
    (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5)
)

_HTTP_OK = 200


def endpoint_latencies(calls_df: DataFrame) -> DataFrame:
    """Summarize calls, errors and latency (ms) per endpoint. Percentiles are not interpolated."""
    latency_df = calls_df.withColumn("ms", col("latency_s") * 1000)
    fractions = {f"p{percent}_ms": percent / 100 for percent in (50, 90, 95, 99)}
    aggs = [
        count("*").alias("calls"),
        count_if(col("status_code") != _HTTP_OK).alias("errors"),
        F.min("ms").alias("min_ms"),
        avg("ms").alias("mean_ms"),
        F.max("ms").alias("max_ms"),
    ]
    return exact_quantiles(
        latency_df, ["endpoint"], "ms", fractions, *aggs, interpolate=False
    ).select("endpoint", "calls", "errors", "min_ms", "mean_ms", *fractions, "max_ms")


def endpoint_histograms(calls_df: DataFrame) -> DataFrame:
    histograms_df = calls_df.groupBy("endpoint").agg(
        *LATENCY_BUCKETS.count(col("latency_s"))
    )
    return LATENCY_BUCKETS.as_rows(histograms_df, ["endpoint"])


def throughput_by_batch_size(calls_df: DataFrame) -> DataFrame:
    """Compute ms per call, ms per trip and trips per second of successful calls by batch size."""
    successful_df = calls_df.filter(
        (col("endpoint") == BATCH_ENDPOINT)
        & (col("status_code") == _HTTP_OK)
        & (col("trip_count") > 0)
    )
    batch_size = col("trip_count")
    mean_ms = avg("latency_s") * 1000
    throughput = try_divide(batch_size * count("*"), F.sum("latency_s"))
    return successful_df.groupBy(batch_size.alias("batch_size")).agg(
        count("*").alias("calls"),
        mean_ms.alias("mean_ms"),
        (mean_ms / batch_size).alias("ms_per_trip"),
        coalesce(throughput, lit(0.0)).alias("trips_per_second"),
    )
