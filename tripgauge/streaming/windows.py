"""Sliding-window request rates, latency quantiles and error quantiles.

Rows are pre-aggregated into 15-second panes, and only the panes are expanded into the overlapping
windows. A five-minute sliding window therefore costs no more per row than a tumbling window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tripgauge.functions.clock import date_of
from tripgauge.monitoring.accuracy import ERROR_BUCKETS, labelled
from tripgauge.monitoring.service import LATENCY_BUCKETS
from tripgauge.serving.feedback import absolute_error
from tripgauge.sources.folders import Folder
from tripgauge.streaming.job import StreamJob, add_to_totals
from tripgauge.streaming.tables import VersionedTable

_SLIDE_DURATION = "15 seconds"


class SlidingWindowJob(StreamJob):
    """Maintain additive ``counters`` per window and group, and ``measures`` derived from them."""

    def __init__(
        self,
        output: Folder,
        *,
        time: str,
        seconds: int,
        groups: Sequence[str],
        counters: Sequence[Column],
        measures: Mapping[str, Column],
    ) -> None:
        super().__init__(output)
        self._time = time
        self._length = f"{seconds} seconds"
        self._groups = groups
        self._counters = counters
        self._measures = measures
        keys = ["window_date", "window_start", *groups]
        self.windows = VersionedTable(
            output / "windows", keys, partition="unix_date(window_date)"
        )

    def process(self, batch_df: DataFrame, number: int) -> None:
        pane_start = window(self._time, _SLIDE_DURATION)["start"].alias("pane")
        panes_df = batch_df.groupBy(pane_start, *self._groups).agg(*self._counters)
        window_start = window("pane", self._length, _SLIDE_DURATION)["start"].alias(
            "window_start"
        )
        counter_cols = panes_df.drop("pane", *self._groups).columns
        windows_df = (
            panes_df.groupBy(window_start, *self._groups)
            .agg(*[F.sum(name).alias(name) for name in counter_cols])
            .withColumn("window_date", date_of("window_start"))
        )
        add_to_totals(self.windows, number, windows_df, self._measures)

    def result(self) -> DataFrame:
        return self.windows.read().select(
            "window_start", *self._groups, *self._measures
        )


class RequestRate(SlidingWindowJob):
    """Compute requests per second by endpoint and status code (default window: one minute)."""

    def __init__(self, output: Folder, seconds: int = 60) -> None:
        super().__init__(
            output,
            time="called_at_utc",
            seconds=seconds,
            groups=["endpoint", "status_code"],
            counters=[count("*").alias("calls")],
            measures={
                "calls": col("calls"),
                "calls_per_second": col("calls") / seconds,
            },
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("called_at_utc", "endpoint", "status_code")


class LatencyQuantiles(SlidingWindowJob):
    """Estimate p95 and p99 latency per endpoint from a histogram (default window: five minutes)."""

    def __init__(self, output: Folder, seconds: int = 300) -> None:
        super().__init__(
            output,
            time="called_at_utc",
            seconds=seconds,
            groups=["endpoint"],
            counters=LATENCY_BUCKETS.count(col("latency_s")),
            measures={
                "calls": LATENCY_BUCKETS.total(),
                "p95_s": LATENCY_BUCKETS.quantile(0.95),
                "p99_s": LATENCY_BUCKETS.quantile(0.99),
            },
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("called_at_utc", "endpoint", "latency_s")


class ErrorQuantiles(SlidingWindowJob):
    """Estimate p50 and p90 absolute error from a histogram (default window: five minutes).

    Rows are windowed by feedback time.
    """

    def __init__(self, output: Folder, seconds: int = 300) -> None:
        super().__init__(
            output,
            time="feedback_at_utc",
            seconds=seconds,
            groups=[],
            counters=ERROR_BUCKETS.count(col("error")),
            measures={
                "labelled": ERROR_BUCKETS.total(),
                "p50_error_min": ERROR_BUCKETS.quantile(0.5),
                "p90_error_min": ERROR_BUCKETS.quantile(0.9),
            },
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return labelled(df).select("feedback_at_utc", absolute_error().alias("error"))
