"""Find the row at a given position in time order without a global sort or row numbering.

The result is that row's timestamp and ID. Comparing against them is a plain filter, so a table
can be split into exact proportions without shuffling its rows.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, substring

from tripgauge.concurrency import run_concurrently
from tripgauge.errors import SchemaError
from tripgauge.functions.clock import date_of, seconds_between, wall_clock
from tripgauge.operators.summaries import collect_records

# Maximum number of keys sorted in a single task.
MAX_SORT_ROWS = 100_000

_MAX_TIME_PARTS = 65_536


@dataclass(frozen=True)
class _ValueRange:
    """``rows`` consecutive rows with values from ``low`` to ``high``, at offset ``before``."""

    before: int
    rows: int
    low: Any
    high: Any


class TimeOrder:
    """A table ordered by a non-null timestamp, then by a unique string ID.

    One pass counts the rows per day. The day containing a position is then repeatedly bucketed,
    by time and then by ID prefix for ties, until the remaining rows are few enough to sort.
    """

    def __init__(self, rows: DataFrame, time: str, row_id: str) -> None:
        self._time, self._id = col(time), col(row_id)
        self._keys = rows.select(time, row_id)
        self._days = _count_rows_by_range(
            self._keys, self._time, date_of(time), before=0
        )
        if self._days and self._days[0].low is None:
            raise SchemaError(f"rows without a {time} have no place in time order")
        self.row_count = sum(day.rows for day in self._days)

    def first_rows(self, *counts: int) -> list[Column]:
        """For each count, return a predicate matching exactly that many of the earliest rows."""
        searches = [partial(self._first_rows, count) for count in counts]
        return run_concurrently(self._keys.sparkSession, *searches)

    def _first_rows(self, count: int) -> Column:
        if not 0 < count < self.row_count:
            return lit(count > 0)
        cutoff_time, cutoff_id = self._key_at(count)
        is_earlier = self._time < wall_clock(cutoff_time)
        if cutoff_id is None:
            return is_earlier
        has_lower_id = self._id.isNull() | (self._id < cutoff_id)
        return is_earlier | ((self._time == wall_clock(cutoff_time)) & has_lower_id)

    def _key_at(self, position: int) -> tuple[datetime, str | None]:
        rows, value_range = _narrow_range(
            self._keys, self._time, self._days, position, self._time_part
        )
        if value_range.rows > MAX_SORT_ROWS:
            id_ranges = _count_rows_by_range(
                rows, self._id, self._id.isNull(), value_range.before
            )
            rows, value_range = _narrow_range(
                rows, self._id, id_ranges, position, self._id_part
            )
        return tuple(
            rows.orderBy(self._time, self._id)
            .offset(position - value_range.before)
            .first()
        )

    def _time_part(self, value_range: _ValueRange) -> Column:
        num_buckets = min(16 * value_range.rows // MAX_SORT_ROWS, _MAX_TIME_PARTS)
        elapsed = seconds_between(wall_clock(value_range.low), self._time)
        return floor(
            elapsed / (value_range.high - value_range.low).total_seconds() * num_buckets
        )

    def _id_part(self, value_range: _ValueRange) -> Column:
        """Bucket IDs by their common prefix plus two bytes, giving at most about 65,536 buckets."""
        prefix_length = len(
            os.path.commonprefix([value_range.low.encode(), value_range.high.encode()])
        )
        return substring(self._id.cast("binary"), 1, prefix_length + 2)


def _narrow_range(
    rows: DataFrame,
    column: Column,
    ranges: Sequence[_ValueRange],
    position: int,
    bucket_fn: Callable[[_ValueRange], Column],
) -> tuple[DataFrame, _ValueRange]:
    """Split the range containing ``position`` until it is small enough to sort or has one value."""
    while True:
        value_range = ranges[
            bisect_right(ranges, position, key=lambda item: item.before) - 1
        ]
        in_range_df = rows.filter(_in_range(column, value_range))
        if value_range.rows <= MAX_SORT_ROWS or value_range.low == value_range.high:
            return in_range_df, value_range
        ranges = _count_rows_by_range(
            in_range_df, column, bucket_fn(value_range), value_range.before
        )


def _in_range(column: Column, value_range: _ValueRange) -> Column:
    if value_range.low is None:
        return column.isNull()
    to_literal = wall_clock if isinstance(value_range.low, datetime) else lit
    return column.between(to_literal(value_range.low), to_literal(value_range.high))


def _count_rows_by_range(
    rows: DataFrame, column: Column, bucket: Column, before: int
) -> list[_ValueRange]:
    counts_df = rows.groupBy(bucket).agg(
        F.count("*").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    bucket_stats = collect_records(
        counts_df.select("rows", "low", "high"), "the list of days"
    )
    ranges = []
    for stats in sorted(
        bucket_stats, key=lambda item: (item["low"] is not None, item["low"])
    ):
        ranges.append(_ValueRange(before, **stats))
        before += stats["rows"]
    return ranges
