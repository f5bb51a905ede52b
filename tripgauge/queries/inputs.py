"""Access to a data directory's tables and the derived inputs that queries share."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripgauge.concurrency import run_concurrently
from tripgauge.datasets.splits import SPLIT_COLUMN, TRAIN, TimeSplit, split_by_time
from tripgauge.drift.baseline import Baseline
from tripgauge.features.state import FeatureState
from tripgauge.features.stateless import holiday_dates
from tripgauge.features.zones import Zone, collect_zones
from tripgauge.models.registry import DurationModel
from tripgauge.models.regressor import Params, Regressor
from tripgauge.models.ridge import DEFAULT_RIDGE_PARAMS, Ridge
from tripgauge.plans.preparation import publish_profile
from tripgauge.session import tune
from tripgauge.settings import DEFAULTS
from tripgauge.sources.folders import Folder, Version
from tripgauge.sources.schemas import LABEL, TABLE_SCHEMAS
from tripgauge.sources.scratch import new_scratch_folder
from tripgauge.sources.tables import read_stream, read_table

_NON_FEATURE_COLUMNS = ("trip_id", "pickup_datetime", LABEL)


class QueryInputs:
    """Inputs for a single query. Derived values are computed lazily and cached."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = tune(spark)
        self._data = Folder(spark, data_dir)

    def path(self, table_name: str) -> str:
        return (self._data / f"{table_name}.parquet").path

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.path(table_name), TABLE_SCHEMAS[table_name])

    def stream(self, table_name: str) -> DataFrame:
        return read_stream(self.spark, self.path(table_name), TABLE_SCHEMAS[table_name])

    @cached_property
    def split(self) -> TimeSplit:
        """Chronological train/validation/test split of the trip archive."""
        return split_by_time(self.table("trips_archive"), DEFAULTS.split)

    @property
    def train(self) -> DataFrame:
        return self.split.part(TRAIN)

    @cached_property
    def zones(self) -> tuple[Zone, ...]:
        return collect_zones(self.table("zone_centres"))

    @cached_property
    def holidays(self) -> tuple[date, ...]:
        return holiday_dates(self.table("holidays"))

    @cached_property
    def state(self) -> FeatureState:
        """Feature state fitted on the train split, using the predefined zones."""
        train_df, zones, holidays = run_concurrently(
            self.spark, lambda: self.train, lambda: self.zones, lambda: self.holidays
        )
        return FeatureState.fit(train_df, zones, holidays, DEFAULTS.features.rush_hours)

    @cached_property
    def features(self) -> DataFrame:
        """Archive features computed with ``state``, plus trip ID, pickup time, split and label."""
        return self.state.transform(
            self.split.trips, [*_NON_FEATURE_COLUMNS, SPLIT_COLUMN]
        )

    @property
    def train_features(self) -> DataFrame:
        return self.state.transform(self.train, _NON_FEATURE_COLUMNS)

    def fit(self, regressor_cls: type[Regressor], params: Params) -> Regressor:
        return regressor_cls.fit(self.train_features, params, DEFAULTS.seed)

    def register(self, regressor: Regressor, registry: Folder | None = None) -> Version:
        """Save the regressor and ``state`` to the model registry."""
        model = DurationModel(self.state, regressor)
        return model.register(registry or new_scratch_folder(self.spark))

    def saved_model(self, regressor: Regressor) -> DurationModel:
        return DurationModel.load(self.register(regressor))

    def deployed_model(self) -> DurationModel:
        """Fit, save and reload the default ridge model."""
        return self.saved_model(self.fit(Ridge, DEFAULT_RIDGE_PARAMS))

    def saved_baseline(self) -> Baseline:
        """Profile the full train split, then save and reload it as the drift baseline."""
        return Baseline.load(
            publish_profile(self.train, new_scratch_folder(self.spark), DEFAULTS)
        )
