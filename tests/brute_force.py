"""Brute-force reference implementations for checking Spark logic that SQL cannot express."""

from __future__ import annotations

import json
import re
from datetime import datetime

import numpy as np
import pandas as pd

from tests.compare import run_sql
from tripgauge.features.state import FEATURES
from tripgauge.queries.features_sql import FEATURE_STATE, all_features_sql

_RANGES = {
    "pickup_latitude": (40.55, 40.95),
    "pickup_longitude": (-74.10, -73.70),
    "dropoff_latitude": (40.55, 40.95),
    "dropoff_longitude": (-74.10, -73.70),
    "passenger_count": (1, 6),
    "vendor_id": (1, 3),
    "temperature_c": (-25, 45),
    "precipitation_mm": (0, 80),
    "wind_kph": (0, 120),
    "traffic_index": (0, 1),
}
_ALLOWED_CATEGORIES = {
    "store_and_fwd_flag": ["Y", "N"],
    "weather_condition": ["Clear", "Cloudy", "Rain", "Snow", "Fog"],
}
_WEATHER_FIELDS = ["weather_condition", "temperature_c", "precipitation_mm", "wind_kph"]
_OPTIONAL_DEFAULTS = {
    "vendor_id": 1,
    "store_and_fwd_flag": "N",
    "passenger_count": None,
}
_OPTIONAL_DEFAULTS |= dict.fromkeys(_WEATHER_FIELDS)
_REQUEST_FIELDS = ["pickup_datetime", *_RANGES, *_ALLOWED_CATEGORIES]


def validate_api_request(
    endpoint: str, body: str | None
) -> tuple[list[dict], set[tuple]]:
    """Return a request's parsed trips and its validation errors as (trip index, field, error)."""
    raw_trips = _extract_trips(endpoint, body)
    if raw_trips is None:
        return [], {(-1, "body", "malformed")}
    results = [_validate_trip(raw_trip) for raw_trip in raw_trips]
    errors = {
        (index, *error)
        for index, (_, trip_errors) in enumerate(results)
        for error in trip_errors
    }
    return [values for values, _ in results], errors


def _extract_trips(endpoint: str, body: str | None) -> list[dict] | None:
    try:
        parsed = json.loads(
            body, parse_constant=int
        )  # int("NaN") raises, as standard JSON requires.
    except (TypeError, ValueError):
        return None
    if endpoint == "/predict":
        parsed = {"trips": [parsed]}
    match parsed:
        case {"trips": [_, *_] as trips} if len(parsed) == 1 and len(trips) <= 500:
            return trips if all(isinstance(item, dict) for item in trips) else None
    return None


def _validate_trip(raw_trip: dict) -> tuple[dict, list[tuple]]:
    values = dict(_OPTIONAL_DEFAULTS)
    errors = [(key, "unknown") for key in raw_trip if key not in _REQUEST_FIELDS]
    for key in _REQUEST_FIELDS:
        if key not in raw_trip:
            errors += [] if key in _OPTIONAL_DEFAULTS else [(key, "missing")]
        elif (
            raw_trip[key] is not None
            or _OPTIONAL_DEFAULTS.get(key, "required") is not None
        ):
            values[key] = _coerce_field(key, raw_trip[key])
            errors += [(key, "invalid")] if values[key] is None else []
    if errors:
        return values, errors
    if 0 < sum(values[key] is None for key in _WEATHER_FIELDS) < 4:
        return values, [("weather", "partial")]
    if values["precipitation_mm"] and values["weather_condition"] not in (
        "Rain",
        "Snow",
    ):
        return values, [("weather", "contradiction")]
    return values, []


def _coerce_field(key: str, value):
    if key in _ALLOWED_CATEGORIES:
        return value if value in _ALLOWED_CATEGORIES[key] else None
    if key == "pickup_datetime":
        try:
            return (
                datetime.fromisoformat(value).replace(tzinfo=None)
                if "T" in value
                else None
            )
        except (TypeError, ValueError):
            return None
    if isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value):
        value = float(value)
    if (
        type(value) not in (int, float)
        or not _RANGES[key][0] <= value <= _RANGES[key][1]
    ):
        return None
    return None if key in ("vendor_id", "passenger_count") and value % 1 else value


def ks_distance(first, second) -> float | None:
    samples = np.array(first, float), np.array(second, float)
    first, second = (np.sort(sample[np.isfinite(sample)]) for sample in samples)
    if not (len(first) and len(second)):
        return None
    points = np.concatenate([first, second])
    ecdfs = [
        sample.searchsorted(points, "right") / len(sample) for sample in (first, second)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


def archive_features(data_dir: str) -> pd.DataFrame:
    """Compute the archive's features in SQL and return them in time order, with split and label."""
    query = f"""WITH {FEATURE_STATE} SELECT f.*, split_name, trip_duration_min
        FROM {all_features_sql("splits", "trip_id")} f JOIN splits USING (trip_id) ORDER BY place"""
    return run_sql(query, data_dir).to_pandas()


class ReferenceRidge:
    """Ridge regression solved by least squares on the design matrix augmented with L2 penalty rows."""

    def __init__(self, train: pd.DataFrame, alpha: float = 10.0) -> None:
        self.used = [name for name in FEATURES if train[name].nunique() > 1]
        self._mean, self._deviation = train[self.used].mean(), train[self.used].std(
            ddof=0
        )
        target = np.log1p(train["trip_duration_min"])
        self._intercept = target.mean()
        augmented_matrix = np.vstack(
            [self._scaled(train), np.sqrt(alpha) * np.eye(len(self.used))]
        )
        augmented_target = np.append(target - self._intercept, np.zeros(len(self.used)))
        self.weights = np.linalg.lstsq(augmented_matrix, augmented_target)[0]

    def _scaled(self, df: pd.DataFrame) -> np.ndarray:
        return ((df[self.used] - self._mean) / self._deviation).to_numpy()

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return np.expm1(self._scaled(df) @ self.weights + self._intercept)

    def mae(self, df: pd.DataFrame) -> float:
        return float(np.abs(self.predict(df) - df["trip_duration_min"]).mean())


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def converged_kmeans_error(points: np.ndarray, num_clusters: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < num_clusters:
        sq_distances = nearest_centroids(points, centroids)[1]
        centroids = np.vstack(
            [centroids, rng.choice(points, 1, p=sq_distances / sq_distances.sum())]
        )
    while True:
        assignments, sq_distances = nearest_centroids(points, centroids)
        means = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        if np.array_equal(means, centroids):
            return float(sq_distances.sum())
        centroids = means


def is_within_rank_error(
    estimate: float, values, quantile: float, rank_error: float
) -> bool:
    sorted_values = np.sort(values)
    max_rank = len(sorted_values) - 1
    low = np.floor((quantile - rank_error) * max_rank)
    high = np.ceil((quantile + rank_error) * max_rank)
    return (
        sorted_values[int(max(low, 0))]
        <= estimate
        <= sorted_values[int(min(high, max_rank))]
    )
