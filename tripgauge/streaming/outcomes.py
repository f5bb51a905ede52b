"""Streaming jobs that join prediction writes with their feedback events.

Both jobs take two sources, prediction writes and feedback events, in either order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    lit,
    when,
)

from tripgauge.concurrency import run_concurrently
from tripgauge.functions.clock import date_of, wall_clock
from tripgauge.models.regressor import PREDICTION
from tripgauge.monitoring.signals import live_error
from tripgauge.operators.lookups import lookup_join
from tripgauge.operators.summaries import join_summary, materialize
from tripgauge.serving.feedback import (
    ACTUAL_DURATION,
    FEEDBACK_ORDER,
    WRITE_ORDER,
    is_valid_feedback,
    merge_log,
    with_match_flag,
    with_latest_feedback,
)
from tripgauge.settings import Settings
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import FEEDBACK_EVENTS, PREDICTION_WRITES
from tripgauge.streaming.job import StreamJob
from tripgauge.streaming.tables import RowFilter, VersionedTable, all_rows

_JOIN_WRITE_COLUMNS = ("request_id", *WRITE_ORDER, PREDICTION)


def _split_writes_and_feedback(
    df: DataFrame, write_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch into prediction writes and feedback events."""
    return (
        df.dropna(subset="write_seq").select(*write_columns),
        df.dropna(subset="feedback_seq").select(FEEDBACK_EVENTS.names),
    )


class FeedbackJoin(StreamJob):
    """Left-join each prediction write to the latest feedback within the wait window.

    A write is emitted immediately and upserted when a better match arrives. Spark's stream-stream
    join would delay it until the watermark, drop late rows, and cross-join all rows of a hot key.
    """

    def __init__(self, output: Folder, settings: Settings) -> None:
        super().__init__(output)
        self._serving = settings.serving
        daily_table = partial(VersionedTable, partition="unix_date(day)")
        self.joined = daily_table(output / "joined", ["write_seq"], FEEDBACK_ORDER)
        self.reports = daily_table(output / "reports", ["feedback_seq"], ["matched"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*_JOIN_WRITE_COLUMNS, *FEEDBACK_ORDER, ACTUAL_DURATION)

    def process(self, batch_df: DataFrame, number: int) -> None:
        writes_df, feedback_df = _split_writes_and_feedback(
            batch_df, _JOIN_WRITE_COLUMNS
        )
        writes_df = writes_df.withColumn("day", date_of("predicted_at_utc"))
        feedback_df = feedback_df.withColumn("day", date_of("feedback_at_utc"))
        if number > 0:
            filter_candidates = self._within_reach(batch_df)
            writes_df = writes_df.union(
                filter_candidates(self.joined.read(after=number - 1)).select(
                    writes_df.columns
                )
            )
            prior_feedback_df = filter_candidates(self.reports.read(after=number - 1))
            feedback_df = feedback_df.union(
                prior_feedback_df.select(feedback_df.columns)
            )
        # Both tables retain each row's best match, so joining a subset cannot undo an earlier one.
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.joined.apply(
                number,
                with_latest_feedback(writes_df.distinct(), feedback_df, self._serving),
            ),
            lambda: self.reports.apply(
                number,
                with_match_flag(feedback_df.distinct(), writes_df, self._serving),
            ),
        )

    def _within_reach(self, batch_df: DataFrame) -> RowFilter:
        """Build a filter on the batch's request IDs and date range, padded by the wait window."""
        event_date = date_of(coalesce("predicted_at_utc", "feedback_at_utc"))
        wait_days = math.ceil(self._serving.feedback_wait_hours / 24)
        start, end = batch_df.agg(
            date_sub(F.min(event_date), wait_days),
            date_add(F.max(event_date), wait_days),
        ).first()
        ids_df = batch_df.select("request_id").distinct()
        in_date_range = col("day").between(start, end)
        return lambda df: lookup_join(
            df.filter(in_date_range), ids_df, "request_id", "left_semi"
        )

    def report_counts(self) -> DataFrame:
        """Return one row counting the distinct, currently unmatched and invalid feedback events."""
        return self.reports.read().agg(
            count("*").alias("reports"),
            count_if(~col("matched")).alias("unmatched_reports"),
            count_if(~is_valid_feedback(self._serving)).alias("invalid_reports"),
        )

    def result(self) -> DataFrame:
        return self.joined.read().drop("day")


class LiveErrorJob(StreamJob):
    """Publish the live-error signal for a stored prediction log merged with streamed updates.

    The stored log is not copied. Only the latest write and latest valid feedback event per request
    ID are retained, since the merge needs nothing else.
    """

    def __init__(
        self, output: Folder, stored_log: DataFrame, settings: Settings
    ) -> None:
        super().__init__(output)
        self._stored_log = stored_log
        self._settings = settings
        self.writes = VersionedTable(output / "writes", ["request_id"], WRITE_ORDER)
        self.reports = VersionedTable(
            output / "reports", ["request_id"], FEEDBACK_ORDER
        )
        self.signals = VersionedTable(output / "signals")

    def process(self, batch_df: DataFrame, number: int) -> None:
        writes_df, feedback_df = _split_writes_and_feedback(
            batch_df, PREDICTION_WRITES.names
        )
        valid_feedback_df = feedback_df.filter(
            is_valid_feedback(self._settings.serving)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.writes.apply(number, writes_df),
            lambda: self.reports.apply(number, valid_feedback_df),
        )
        signal_df = self._signal(number).withColumn(
            "micro_batch", lit(number).cast("long")
        )
        self.signals.apply(number, signal_df)

    def _signal(self, number: int) -> DataFrame:
        """Compute the signal, with its earliest feedback time as ``full_since`` once it is full.

        The signal is full when it covers ``live_max_rows`` outcomes. Only request IDs with feedback
        since the previous ``full_since`` can contribute to the next signal, so only those are
        merged. Falls back to merging the whole log if cleared outcomes leave too few rows.
        """
        thresholds = self._settings.decision
        is_full = count("feedback_at_utc") == thresholds.live_max_rows
        full_since = when(is_full, F.min("feedback_at_utc")).alias("full_since")
        cutoff = self._signal_of(number - 1).first().full_since if number > 0 else None
        if cutoff is not None:
            signal_df = materialize(
                live_error(self._labelled_since(cutoff, number), thresholds, full_since)
            )
            if signal_df.first().full_since is not None:
                return signal_df
        return live_error(self.log(after=number), thresholds, full_since)

    def _labelled_since(self, cutoff: datetime, number: int) -> DataFrame:
        is_recent = col("feedback_at_utc") >= wall_clock(cutoff)
        feedback_df = self.reports.read(after=number).filter(is_recent)
        stored_df = self._stored_log.filter(is_recent)
        ids_df = materialize(
            feedback_df.select("request_id")
            .union(stored_df.select("request_id"))
            .distinct()
        )
        merged_df = self.log(
            number,
            only=lambda df: join_summary(df, ids_df, ["request_id"], "left_semi"),
        )
        return merged_df.filter(is_recent)

    def _signal_of(self, number: int) -> DataFrame:
        return self.signals.read(after=number).filter(col("micro_batch") == number)

    def log(self, after: int | None = None, only: RowFilter = all_rows) -> DataFrame:
        """Return the merged prediction log as of the given or last completed micro-batch."""
        after = self.signals.updates() - 1 if after is None else after
        change_dfs = (
            only(table.read(after=after)) for table in (self.writes, self.reports)
        )
        return merge_log(only(self._stored_log), *change_dfs, self._settings.serving)

    def result(self) -> DataFrame:
        """Return the latest signal. The ``signals`` table holds one per micro-batch."""
        return self._signal_of(self.signals.updates() - 1).drop(
            "full_since", "micro_batch"
        )
