"""Fitted feature state, shared by training and scoring to prevent training-serving skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tripgauge.concurrency import run_concurrently
from tripgauge.errors import IncompatibleInputError
from tripgauge.features.imputation import condition_columns, fit_fill_values
from tripgauge.features.priors import (
    SpeedPriors,
    fit_priors,
    with_prior_inputs,
    prior_columns,
)
from tripgauge.features.stateless import calendar_columns, geometry_columns
from tripgauge.features.zones import Zone, zone_columns
from tripgauge.functions.numeric import finite_or_null
from tripgauge.operators.summaries import Record
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import COORDINATES, TRIP
from tripgauge.sources.tables import require_columns

STATE_VERSION = 1
_STATE_FILE = "feature_state.json"
_ROUTES_TABLE = "route_priors"

# Columns available at pickup time. To avoid leakage, features must not use any others.
INPUT_COLUMNS = tuple(
    name for name in TRIP.names if name not in ("trip_id", "dropoff_datetime")
)

# The feature contract: every model takes exactly these columns, in this order.
FEATURES = (
    "haversine_km",
    "manhattan_km",
    "bearing_sin",
    "bearing_cos",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
    "is_rush_hour",
    "is_night",
    "is_holiday",
    "traffic_index",
    "temperature_c",
    "precipitation_mm",
    "wind_kph",
    "weather_severity",
    "weather_clear",
    "weather_cloudy",
    "weather_rain",
    "weather_snow",
    "weather_fog",
    "passenger_count",
    "vendor_1",
    "vendor_2",
    "vendor_3",
    "store_and_fwd",
    "weather_imputed",
    "passenger_count_imputed",
    "pickup_zone_lat",
    "pickup_zone_lon",
    "dropoff_zone_lat",
    "dropoff_zone_lon",
    "same_zone",
    "zone_hour_speed_prior",
    "route_speed_prior",
    "expected_duration_zone_hour",
    "expected_duration_route",
)


@dataclass(frozen=True)
class FeatureState:
    """Zones, fill values, speed priors and calendar settings needed to compute features.

    The state grows with the number of zones, not the number of trips. It is inlined into the query
    plan as literals, so ``transform`` needs no join or shuffle and also supports streaming. The
    exception is with more than 100 zones, where route priors remain a DataFrame and are joined.
    """

    zones: Sequence[Zone]
    fills: Sequence[Record]
    priors: SpeedPriors
    holidays: Sequence[date]
    rush_hours: Sequence[int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        zones: Sequence[Zone],
        holidays: Sequence[date],
        rush_hours: Sequence[int],
    ) -> FeatureState:
        """Fit fill values and speed priors for the given zones. Pass training trips only."""
        require_columns(train_df, INPUT_COLUMNS, "the train trips")
        fills, priors = run_concurrently(
            train_df.sparkSession,
            lambda: fit_fill_values(train_df),
            lambda: fit_priors(train_df, zones),
        )
        return cls(zones, fills, priors, holidays, rush_hours)

    def transform(
        self, trips: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``passthrough_columns`` followed by ``FEATURES``. All feature values are finite."""
        require_columns(
            trips, [*passthrough_columns, *INPUT_COLUMNS], "the table of trips"
        )
        return with_prior_inputs(trips, self.priors, self.zones).select(
            *passthrough_columns, *self._columns
        )

    @cached_property
    def _columns(self) -> list[Column]:
        geometry = geometry_columns()
        feature_exprs = {
            **geometry,
            **{name: finite_or_null(name) for name in COORDINATES},
            **calendar_columns(self.holidays, self.rush_hours),
            **condition_columns(self.fills),
            **zone_columns(self.zones),
            **prior_columns(self.priors, self.zones, geometry["haversine_km"]),
        }
        return fill_nulls_with_zero({name: feature_exprs[name] for name in FEATURES})

    def save(self, folder: Folder) -> None:
        if self.priors.routes is not None:
            folder.write_table(_ROUTES_TABLE, self.priors.routes)
        folder.write_json(
            _STATE_FILE,
            {
                "version": STATE_VERSION,
                "features": FEATURES,
                "zones": [zone._asdict() for zone in self.zones],
                "fills": self.fills,
                "priors": self.priors.records,
                "holidays": self.holidays,
                "rush_hours": self.rush_hours,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> FeatureState:
        """Load saved state, raising an error if its version or feature list does not match."""
        payload = folder.read_json(_STATE_FILE)
        if payload.get("version") != STATE_VERSION:
            raise IncompatibleInputError(
                f"the state in {folder} is not of version {STATE_VERSION}"
            )
        require_same_features(payload, folder)
        routes_df = (
            folder.read_table(_ROUTES_TABLE) if folder.has(_ROUTES_TABLE) else None
        )
        return cls(
            zones=tuple(Zone(**zone) for zone in payload["zones"]),
            fills=payload["fills"],
            priors=SpeedPriors(payload["priors"], routes_df),
            holidays=tuple(map(date.fromisoformat, payload["holidays"])),
            rush_hours=tuple(payload["rush_hours"]),
        )


def require_same_features(payload: Mapping, folder: Folder) -> None:
    if tuple(payload.get("features", ())) != FEATURES:
        raise IncompatibleInputError(
            f"{folder} was saved for another feature list; fit it again"
        )


def fill_nulls_with_zero(columns: Mapping[str, Column]) -> list[Column]:
    """Replace nulls with 0 and alias each expression. Inputs must already be finite or null."""
    zero = lit(0.0)
    return [coalesce(value, zero).alias(name) for name, value in columns.items()]
