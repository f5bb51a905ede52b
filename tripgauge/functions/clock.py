"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Spark's ``timestamp_diff`` and ``date_trunc`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, trunc

from tripgauge.functions.numeric import ColumnOrName, as_column


def wall_clock(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 60


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 86400


def add_minutes(moment: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Add a fractional number of minutes to a timestamp, rounded to the nearest microsecond."""
    microseconds = rint(as_column(minutes) * 60e6).try_cast("long")
    return as_column(moment) + lit(timedelta(microseconds=1)) * microseconds


def date_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(date_of(moment), "week")
