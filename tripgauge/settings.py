"""All configurable thresholds and options, with their defaults.

The defaults suit trial runs. ``config/production.toml`` raises the minimum row count and the
hyperparameter search budgets to production values.
"""

from __future__ import annotations

import dataclasses
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tripgauge.errors import SettingsError

Range = tuple[float, float]
ParamGrid = Mapping[str, tuple]

MODEL_TYPES = ("baseline", "ridge", "random_forest", "boosted_trees")
METRICS = ("mae", "rmse", "r2", "mape", "p90_abs_error")


@dataclass(frozen=True)
class DomainSettings:
    """Valid ranges and allowed values for trip fields. Ranges are inclusive."""

    latitude: Range = (40.55, 40.95)
    longitude: Range = (-74.10, -73.70)
    trip_duration_min: Range = (1.0, 300.0)
    avg_speed_kmph: Range = (1.0, 120.0)
    passenger_count: Range = (1.0, 6.0)
    temperature_c: Range = (-25.0, 45.0)
    precipitation_mm: Range = (0.0, 80.0)
    wind_kph: Range = (0.0, 120.0)
    traffic_index: Range = (0.0, 1.0)
    weather: tuple[str, ...] = ("Clear", "Cloudy", "Rain", "Snow", "Fog")
    vendors: tuple[int, ...] = (1, 2, 3)
    forwarding_flags: tuple[str, ...] = ("Y", "N")
    wet_weather: tuple[str, ...] = ("Rain", "Snow")
    snow_max_temperature_c: float = 5.0
    stationary_max_km: float = 0.05
    stationary_max_minutes: float = 60.0

    def range_of(self, column: str) -> Range:
        """Return a numeric column's valid range. Pickup and dropoff share one bounding box."""
        return getattr(self, column.removeprefix("pickup_").removeprefix("dropoff_"))


@dataclass(frozen=True)
class QualityGateSettings:
    """Quality gates that a batch must pass before any of its rows are published."""

    min_rows: int = 100
    max_quarantine_rate: float = 0.15
    block_on_drift: bool = True


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the accuracy and timeliness data quality metrics."""

    plausible_speed_kmph: Range = (3.0, 90.0)
    recent_days: float = 30.0


@dataclass(frozen=True)
class SplitSettings:
    """Fractions of trips held out for validation and test, taken from the most recent."""

    val_fraction: float = 0.15
    test_fraction: float = 0.15

    def __post_init__(self) -> None:
        if min(self.val_fraction, self.test_fraction, self.train_fraction) <= 0:
            raise SettingsError(
                "the split fractions must leave a share to train, val and test"
            )

    @property
    def train_fraction(self) -> float:
        return 1 - (self.val_fraction + self.test_fraction)


@dataclass(frozen=True)
class FeatureSettings:
    """Number of zones to fit and the weekday hours that count as rush hours."""

    zones: int = 20
    rush_hours: tuple[int, ...] = (7, 8, 9, 16, 17, 18)


@dataclass(frozen=True)
class ProfileSettings:
    """Controls which values the baseline stores per numeric column for distribution tests.

    With ``keep_all_values``, every training value is stored and the tests are exact. Otherwise,
    the tests use the sample.
    """

    sample_size: int = 2000
    keep_all_values: bool = True


@dataclass(frozen=True)
class DriftSettings:
    """Warning and failure thresholds for a column's drift from the baseline."""

    ks_pvalue_warn: float = 0.01
    ks_statistic_warn: float = 0.05
    chi2_pvalue_warn: float = 0.01
    mean_shift_sd_warn: float = 1.0
    mean_shift_sd_fail: float = 2.0
    null_rate_increase_fail: float = 0.10
    category_shift_warn: float = 0.05
    category_shift_fail: float = 0.15


@dataclass(frozen=True)
class RandomSearchSettings:
    """Random search that samples ``draws`` distinct hyperparameter combinations from ``grid``."""

    draws: int
    grid: ParamGrid

    def __post_init__(self) -> None:
        if self.draws < 1 or not all(self.grid.values()):
            raise SettingsError(
                "a search needs a draw, and a value for every setting of its grid"
            )


@dataclass(frozen=True)
class ModelSelectionSettings:
    """The split and metric used to select the best model of a training run."""

    split: str = "val"
    metric: str = "mae"

    def __post_init__(self) -> None:
        if self.split == "test":
            raise SettingsError(
                "selecting on the test split would bias the reported test error"
            )
        if self.split not in ("train", "val") or self.metric not in METRICS:
            raise SettingsError(f"cannot select on {self.split} {self.metric}")

    @property
    def sign(self) -> int:
        """The multiplier that orients the metric so that lower is better."""
        return -1 if self.metric == "r2" else 1


_RIDGE_GRID = {"alpha": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)}
_FOREST_GRID = {
    "trees": (100, 150, 200),
    "max_depth": (10, 12),
    "min_leaf_rows": (1, 2, 4),
    "features_per_node": ("sqrt", "log2", 0.5),
}
_BOOSTING_GRID = {
    "trees": (100, 150),
    "learning_rate": (0.05, 0.1, 0.2),
    "max_depth": (3, 4, 5),
    "max_bins": (64,),
    "min_leaf_rows": (5, 10, 20, 40),
    "row_share": (0.7, 0.85, 1.0),
    "features_per_node": (0.7, 0.85, 1.0),
}


@dataclass(frozen=True)
class TrainingSettings:
    """Candidate models, their hyperparameter searches and the model selection criterion."""

    candidates: tuple[str, ...] = MODEL_TYPES
    folds: int = 3
    parallel_fits: int = 8
    selection: ModelSelectionSettings = field(default_factory=ModelSelectionSettings)
    ridge: RandomSearchSettings = field(
        default_factory=lambda: RandomSearchSettings(12, _RIDGE_GRID)
    )
    random_forest: RandomSearchSettings = field(
        default_factory=lambda: RandomSearchSettings(2, _FOREST_GRID)
    )
    boosted_trees: RandomSearchSettings = field(
        default_factory=lambda: RandomSearchSettings(2, _BOOSTING_GRID)
    )

    def __post_init__(self) -> None:
        if not self.candidates or not set(self.candidates) <= set(MODEL_TYPES):
            raise SettingsError(f"candidates must be some of {', '.join(MODEL_TYPES)}")
        if min(self.folds, self.parallel_fits) < 1:
            raise SettingsError("folds and parallel_fits must be at least 1")


@dataclass(frozen=True)
class ServingSettings:
    """Limits on prediction requests, predicted durations and feedback."""

    max_batch_trips: int = 500
    min_prediction_min: float = 0.5
    max_actual_min: float = 1440.0
    feedback_wait_hours: float = 24.0


@dataclass(frozen=True)
class MonitoringSettings:
    """Warning and failure thresholds for a drift report's performance and feature signals."""

    mae_ratio_warn: float = 1.15
    mae_ratio_fail: float = 1.30
    mae_warn: float = 6.0
    mae_fail: float = 8.0
    flagged_columns_warn: int = 1
    flagged_columns_fail: int = 2


@dataclass(frozen=True)
class DecisionSettings:
    """Live error signal thresholds and the number of failing signals that triggers retraining."""

    use_live_feedback: bool = True
    live_min_rows: int = 50
    live_max_rows: int = 5000
    live_mae_warn: float = 6.0
    live_mae_fail: float = 8.0
    failing_signals_to_retrain: int = 1


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and rate limit settings for streaming queries.

    If ``trigger_every`` is set, such as "1 minute", a query keeps running at that interval.
    Otherwise, it stops after processing all available input. ``files_per_trigger`` limits the
    micro-batch size; 0 means no limit.
    """

    trigger_every: str = ""
    files_per_trigger: int = 0


@dataclass(frozen=True)
class Settings:
    """Top-level settings shared by all jobs."""

    seed: int = 42
    domain: DomainSettings = field(default_factory=DomainSettings)
    gates: QualityGateSettings = field(default_factory=QualityGateSettings)
    quality: QualitySettings = field(default_factory=QualitySettings)
    split: SplitSettings = field(default_factory=SplitSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    profile: ProfileSettings = field(default_factory=ProfileSettings)
    drift: DriftSettings = field(default_factory=DriftSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    serving: ServingSettings = field(default_factory=ServingSettings)
    monitoring: MonitoringSettings = field(default_factory=MonitoringSettings)
    decision: DecisionSettings = field(default_factory=DecisionSettings)
    streaming: StreamSettings = field(default_factory=StreamSettings)

    def updated(self, **overrides: Any) -> Settings:
        """Return a copy with nested overrides, as in ``updated(gates={"min_rows": 10000})``."""
        return _apply_overrides(self, overrides, "")

    def updated_from_toml(self, text: str) -> Settings:
        """Return a copy with overrides from a TOML document or a line like ``gates.min_rows=5``."""
        try:
            return self.updated(**tomllib.loads(text))
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(f"settings are not valid TOML: {error}") from error


def _apply_overrides(section: Any, overrides: Mapping[str, Any], prefix: str) -> Any:
    known_keys = {item.name for item in dataclasses.fields(section)}
    if unknown_keys := sorted(set(overrides) - known_keys):
        raise SettingsError(
            "unknown settings: " + ", ".join(prefix + name for name in unknown_keys)
        )
    values = {
        name: _coerce_setting(getattr(section, name), value, prefix + name)
        for name, value in overrides.items()
    }
    return dataclasses.replace(section, **values)


def _coerce_setting(current: Any, value: Any, name: str) -> Any:
    """Coerce ``value`` to the type of the setting it overrides."""
    if dataclasses.is_dataclass(current) and isinstance(value, Mapping):
        return _apply_overrides(current, value, f"{name}.")
    if isinstance(current, Mapping) and isinstance(value, Mapping):
        return {
            key: _coerce_setting((), choices, f"{name}.{key}")
            for key, choices in value.items()
        }
    if isinstance(current, tuple) and isinstance(value, list):
        return tuple(value)
    if isinstance(current, float) and type(value) is int:
        return float(value)
    if type(value) is not type(current):
        raise SettingsError(
            f"{name} must be of type {type(current).__name__}, not {value!r}"
        )
    return value


DEFAULTS = Settings()
