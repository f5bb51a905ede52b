"""Distances and bearings between points given in degrees of latitude and longitude.

Each result is null when a coordinate is null, NaN or infinite.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
)

from tripgauge.functions.numeric import nan_to_null, null_to_nan

EARTH_RADIUS_KM = 6371.0088


class Point(NamedTuple):
    """Names of the latitude and longitude columns of a location."""

    latitude: str
    longitude: str


PICKUP = Point("pickup_latitude", "pickup_longitude")
DROPOFF = Point("dropoff_latitude", "dropoff_longitude")


def haversine_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance in kilometres."""
    start_lat, end_lat, delta_lon = _to_radians(start, end)
    lon_term = cos(start_lat) * cos(end_lat) * _haversine(delta_lon)
    return nan_to_null(_haversine_to_km(_haversine(end_lat - start_lat) + lon_term))


def manhattan_km(start: Point, end: Point) -> Column:
    """Return the Manhattan distance: along the start meridian, then east-west at the end latitude."""
    start_lat, end_lat, delta_lon = _to_radians(start, end)
    lon_term = F.pow(cos(end_lat), 2) * _haversine(delta_lon)
    return nan_to_null(
        _haversine_to_km(_haversine(end_lat - start_lat)) + _haversine_to_km(lon_term)
    )


def bearing_deg(start: Point, end: Point) -> Column:
    """Return the initial bearing in degrees clockwise from north, in the range [0, 360)."""
    start_lat, end_lat, delta_lon = _to_radians(start, end)
    east = sin(delta_lon) * cos(end_lat)
    north = cos(start_lat) * sin(end_lat) - sin(start_lat) * cos(end_lat) * cos(
        delta_lon
    )
    return nan_to_null((degrees(atan2(east, north)) + 360) % 360)


def _to_radians(start: Point, end: Point) -> tuple[Column, Column, Column]:
    """Return the start latitude, end latitude and longitude difference, in radians.

    Null coordinates become NaN, which propagates through every formula without a null check.
    """
    start_lat, start_lon, end_lat, end_lon = (
        radians(null_to_nan(name)) for name in (*start, *end)
    )
    return start_lat, end_lat, end_lon - start_lon


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)


def _haversine_to_km(haversine: Column) -> Column:
    clamped = -greatest(
        -F.abs(haversine), lit(-1.0)
    )  # Cap at 1; unlike F.least, this preserves NaN.
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM)
