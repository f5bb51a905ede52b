"""Stateless features derived from a trip's coordinates, its pickup time and the calendar."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, radians, sin, when

from tripgauge.functions.clock import date_of
from tripgauge.functions.geo import (
    DROPOFF,
    PICKUP,
    bearing_deg,
    haversine_km,
    manhattan_km,
)
from tripgauge.functions.numeric import indicator
from tripgauge.operators.summaries import collect_records

_SATURDAY = 5
_NIGHT_FROM, _NIGHT_UNTIL = 22, 5


def holiday_dates(calendar_df: DataFrame) -> tuple[date, ...]:
    """Collect the distinct dates of a holiday table in ascending order."""
    records = collect_records(
        calendar_df.select("holiday_date").dropna().distinct(), "the holiday calendar"
    )
    return tuple(sorted(record["holiday_date"] for record in records))


def geometry_columns() -> dict[str, Column]:
    """Build distance and bearing features. Bearing is sin/cos encoded so 359 degrees is near 1."""
    bearing_rad = radians(bearing_deg(PICKUP, DROPOFF))
    return {
        "haversine_km": haversine_km(PICKUP, DROPOFF),
        "manhattan_km": manhattan_km(PICKUP, DROPOFF),
        "bearing_sin": sin(bearing_rad),
        "bearing_cos": cos(bearing_rad),
    }


def calendar_columns(
    holidays: Sequence[date], rush_hours: Sequence[int]
) -> dict[str, Column]:
    """Build cyclical hour, weekday and month encodings, plus four calendar flags.

    All features are null when ``pickup_datetime`` is null.
    """
    pickup_date = date_of("pickup_datetime")
    hour = F.hour("pickup_datetime")
    weekday = F.weekday(pickup_date)
    month = F.month(pickup_date)

    columns = {}
    for name, value, period in (
        ("hour", hour, 24),
        ("dow", weekday, 7),
        ("month", month - 1, 12),
    ):
        angle = 2 * math.pi * value / period
        columns[f"{name}_sin"], columns[f"{name}_cos"] = sin(angle), cos(angle)

    is_weekend = weekday >= _SATURDAY
    return {
        **columns,
        "is_weekend": is_weekend.cast("double"),
        "is_rush_hour": when(
            pickup_date.isNotNull(), indicator(hour.isin(*rush_hours) & ~is_weekend)
        ),
        "is_night": ((hour >= _NIGHT_FROM) | (hour < _NIGHT_UNTIL)).cast("double"),
        "is_holiday": when(
            pickup_date.isNotNull(), indicator(pickup_date.isin(*holidays))
        ),
    }
