"""Assign points to city zones by nearest centroid, using Euclidean distance in degrees."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, expr, get, struct, transform

from tripgauge.errors import TooFewRowsError
from tripgauge.functions.geo import DROPOFF, PICKUP, Point
from tripgauge.functions.numeric import collection_literal, indicator, null_to_nan
from tripgauge.operators.summaries import collect_records

# A zone's slot is its index in the list of zones, which is sorted by ID.
PICKUP_SLOT = "pickup_slot"
DROPOFF_SLOT = "dropoff_slot"

# Up to this many zones, distances are unrolled for codegen; above it, an array transform is used.
MAX_UNROLLED_ZONES = 64


class Zone(NamedTuple):
    zone_id: int
    latitude: float
    longitude: float


def collect_zones(centroids_df: DataFrame) -> tuple[Zone, ...]:
    """Collect a table of centroids into zones sorted by ID."""
    records = collect_records(
        centroids_df.select(*Zone._fields), "the table of zone centres"
    )
    if not records:
        raise TooFewRowsError("there are no zone centres")
    return tuple(sorted(Zone(**record) for record in records))


def with_nearest_slots(
    rows: DataFrame, zones: Sequence[Zone], **points: Point
) -> DataFrame:
    """Add one column per named point, containing the slot of its nearest zone.

    Ties and invalid coordinates resolve to the lowest slot. Centroids are inlined as literals, so
    no join is needed. The unrolled expression is built as a SQL string, which takes one JVM call
    instead of a dozen per zone.
    """

    def squared_diff_sql(axis: str, center: float) -> str:
        return f"(_{axis} - ({center!r}D)) * (_{axis} - ({center!r}D))"

    def nearest_slot_via_transform(point: Point) -> Column:
        def distance_with_slot(centroid: Column, slot: Column) -> Column:
            delta_lat, delta_lon = (
                col(f"_{axis}") - centroid[i] for i, axis in enumerate(point)
            )
            return struct(
                (delta_lat * delta_lat + delta_lon * delta_lon).alias("distance"),
                slot.alias("slot"),
            )

        centroids = collection_literal(
            [zone[1:] for zone in zones], "array<array<double>>"
        )
        return array_min(transform(centroids, distance_with_slot))["slot"]

    def nearest_slot(point: Point) -> Column:
        if len(zones) > MAX_UNROLLED_ZONES:
            return nearest_slot_via_transform(point)
        distances = ", ".join(
            f"{squared_diff_sql(point.latitude, zone.latitude)} + {squared_diff_sql(point.longitude, zone.longitude)}"
            for zone in zones
        )
        return expr(
            f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
        )

    # A missing coordinate makes every distance NaN, which Spark treats as a tie.
    coordinate_columns = {
        f"_{axis}": null_to_nan(axis) for point in points.values() for axis in point
    }
    slot_columns = {name: nearest_slot(point) for name, point in points.items()}
    return (
        rows.withColumns(coordinate_columns)
        .withColumns(slot_columns)
        .drop(*coordinate_columns)
    )


def with_zone_slots(trips: DataFrame, zones: Sequence[Zone]) -> DataFrame:
    return with_nearest_slots(
        trips, zones, **{PICKUP_SLOT: PICKUP, DROPOFF_SLOT: DROPOFF}
    )


def zone_id_at(zones: Sequence[Zone], slot_column: str) -> Column:
    return get(
        collection_literal([zone.zone_id for zone in zones], "array<long>"), slot_column
    )


def zone_columns(zones: Sequence[Zone]) -> dict[str, Column]:
    """Build pickup and dropoff zone features. Unlike IDs, centroids preserve spatial proximity."""
    latitudes = collection_literal([zone.latitude for zone in zones], "array<double>")
    longitudes = collection_literal([zone.longitude for zone in zones], "array<double>")
    return {
        "pickup_zone_lat": get(latitudes, PICKUP_SLOT),
        "pickup_zone_lon": get(longitudes, PICKUP_SLOT),
        "dropoff_zone_lat": get(latitudes, DROPOFF_SLOT),
        "dropoff_zone_lon": get(longitudes, DROPOFF_SLOT),
        "same_zone": indicator(col(PICKUP_SLOT) == col(DROPOFF_SLOT)),
    }
