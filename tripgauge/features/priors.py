"""Speed priors: median trip speeds by zone, hour and route.

Speeds are derived from the label, so to avoid target leakage they are fitted on training trips
only and looked up at transform time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tripgauge.errors import TooFewRowsError
from tripgauge.features.zones import (
    DROPOFF_SLOT,
    PICKUP_SLOT,
    Zone,
    with_zone_slots,
    zone_id_at,
)
from tripgauge.functions.geo import DROPOFF, PICKUP, haversine_km
from tripgauge.functions.numeric import collection_literal, is_finite
from tripgauge.operators.lookups import lookup_join
from tripgauge.operators.quantiles import exact_quantiles
from tripgauge.operators.summaries import Record, collect_records
from tripgauge.sources.schemas import LABEL
from tripgauge.sources.scratch import checkpoint

PRIOR_RANGE_KMPH = (1.0, 120.0)

# Above this many possible routes, route priors are joined instead of inlined as plan literals.
MAX_LITERAL_ROUTES = 10_000

_PRIOR_LEVELS = {
    "zone_hour": ("pickup_zone", "pickup_hour"),
    "route": ("pickup_zone", "dropoff_zone"),
    "zone": ("pickup_zone",),
    "global": (),
}
_DIMENSION_COLUMNS = ("pickup_zone", "dropoff_zone", "pickup_hour")
_GROUP_KEYS = ["prior_level", *_DIMENSION_COLUMNS]
_HOURS_PER_DAY = 24
_ROUTE_SPEED_COLUMN = "_route_speed"


class SpeedPriors(NamedTuple):
    """Output of ``compute_speed_priors``. Route priors remain a DataFrame if there may be many."""

    records: Sequence[Record]
    routes: DataFrame | None = None


def compute_speed_priors(train_df: DataFrame, zones: Sequence[Zone]) -> DataFrame:
    """Compute ``trip_count`` and the exact median ``speed_kmph`` per group at all four levels."""
    speeds_df = _explode_prior_levels(_speeds_with_zones(train_df, zones))
    trip_count = count("*").alias("trip_count")
    return exact_quantiles(
        speeds_df, _GROUP_KEYS, "speed", {"speed_kmph": 0.5}, trip_count
    )


def fit_priors(train_df: DataFrame, zones: Sequence[Zone]) -> SpeedPriors:
    """Fit the speed priors used by ``with_prior_inputs`` and ``prior_columns``."""
    priors_df = compute_speed_priors(train_df, zones)
    routes_df = None
    if len(zones) ** 2 > MAX_LITERAL_ROUTES:
        checkpointed_df = checkpoint(priors_df)
        is_route = col("prior_level") == "route"
        priors_df = checkpointed_df.filter(~is_route)
        routes_df = checkpointed_df.filter(is_route)
    max_rows = MAX_LITERAL_ROUTES + (_HOURS_PER_DAY + 2) * len(zones) + 1
    if not (
        records := collect_records(priors_df, "the table of speed priors", max_rows)
    ):
        raise TooFewRowsError("there are no train trips to learn speeds from")
    return SpeedPriors(records, routes_df)


def estimate_speed_priors(
    train_df: DataFrame, zones: Sequence[Zone], rank_error: float
) -> DataFrame:
    """Approximate ``compute_speed_priors`` in one pass, with each median within ``rank_error``."""
    median = percentile_approx("speed", 0.5, round(2 / rank_error))
    return (
        _explode_prior_levels(_speeds_with_zones(train_df, zones))
        .groupBy(*_GROUP_KEYS)
        .agg(count("*").alias("trip_count"), median.alias("speed_kmph"))
    )


def _speeds_with_zones(train_df: DataFrame, zones: Sequence[Zone]) -> DataFrame:
    if "avg_speed_kmph" in train_df.columns:
        speed = col("avg_speed_kmph")
    else:
        speed = try_divide(haversine_km(PICKUP, DROPOFF), col(LABEL)) * 60
    return with_zone_slots(train_df.filter(is_finite(speed)), zones).select(
        zone_id_at(zones, PICKUP_SLOT).alias("pickup_zone"),
        zone_id_at(zones, DROPOFF_SLOT).alias("dropoff_zone"),
        F.hour("pickup_datetime").alias("pickup_hour"),
        speed.alias("speed"),
    )


def _explode_prior_levels(speeds_df: DataFrame) -> DataFrame:
    """Emit each row once per prior level, setting the dimensions that level does not use to null."""

    def null_if_unused(dimension: str) -> Column:
        levels = [
            level
            for level, dimensions in _PRIOR_LEVELS.items()
            if dimension in dimensions
        ]
        return when(col("prior_level").isin(levels), col(dimension))

    exploded_df = speeds_df.withColumn("prior_level", explode(lit(list(_PRIOR_LEVELS))))
    return exploded_df.withColumns(
        {dimension: null_if_unused(dimension) for dimension in _DIMENSION_COLUMNS}
    )


def with_prior_inputs(
    trips: DataFrame, priors: SpeedPriors, zones: Sequence[Zone]
) -> DataFrame:
    """Add the inputs of ``prior_columns``: zone slots, plus the route speed if it needs a join."""
    zoned_df = with_zone_slots(trips, zones)
    if priors.routes is None:
        return zoned_df
    route_key = array([zone_id_at(zones, slot) for slot in (PICKUP_SLOT, DROPOFF_SLOT)])
    speeds_df = priors.routes.select(array(*_PRIOR_LEVELS["route"]), "speed_kmph")
    zoned_df = zoned_df.withColumn("_route", route_key)
    speeds_df = speeds_df.toDF("_route", _ROUTE_SPEED_COLUMN)
    if trips.isStreaming:
        return zoned_df.join(speeds_df, "_route", "left")
    return lookup_join(zoned_df, speeds_df, "_route")


def prior_columns(
    priors: SpeedPriors, zones: Sequence[Zone], distance_km: Column
) -> dict[str, Column]:
    """Build the zone-hour and route speed priors and the expected duration at each speed.

    Requires the columns added by ``with_prior_inputs``. An unseen hour or route falls back to the
    pickup zone's prior, and an unseen zone to the global prior. Fallbacks are resolved once on the
    driver, so each lookup is just an array index.
    """
    speeds = {
        tuple(prior[key] for key in _GROUP_KEYS): prior["speed_kmph"]
        for prior in priors.records
    }
    min_speed, max_speed = PRIOR_RANGE_KMPH

    def resolve_speed(
        level: str, pickup: int, dropoff: int | None, hour: int | None
    ) -> float:
        fallback = speeds.get(
            ("zone", pickup, None, None), speeds["global", None, None, None]
        )
        return min(
            max(speeds.get((level, pickup, dropoff, hour), fallback), min_speed),
            max_speed,
        )

    zone_ids = [zone.zone_id for zone in zones]
    hours = [*range(_HOURS_PER_DAY), None]
    by_hour = [
        resolve_speed("zone_hour", pickup, None, hour)
        for pickup in zone_ids
        for hour in hours
    ]
    pickup_slot = col(PICKUP_SLOT)
    hour_slot = coalesce(F.hour("pickup_datetime"), lit(_HOURS_PER_DAY))
    zone_hour_speed = get(
        collection_literal(by_hour, "array<double>"),
        pickup_slot * len(hours) + hour_slot,
    )
    if priors.routes is None:
        by_route = [
            resolve_speed("route", pickup, dropoff, None)
            for pickup in zone_ids
            for dropoff in zone_ids
        ]
        route_slot = pickup_slot * len(zone_ids) + col(DROPOFF_SLOT)
        route_speed = get(collection_literal(by_route, "array<double>"), route_slot)
    else:
        by_zone = collection_literal(
            [resolve_speed("zone", pickup, None, None) for pickup in zone_ids],
            "array<double>",
        )
        unclipped_speed = coalesce(_ROUTE_SPEED_COLUMN, get(by_zone, pickup_slot))
        route_speed = least(greatest(unclipped_speed, lit(min_speed)), lit(max_speed))
    return {
        "zone_hour_speed_prior": zone_hour_speed,
        "route_speed_prior": route_speed,
        "expected_duration_zone_hour": distance_km / zone_hour_speed * 60,
        "expected_duration_route": distance_km / route_speed * 60,
    }
