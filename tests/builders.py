"""Builders for valid synthetic rows, with fields that tests can override as needed."""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripgauge.operators.summaries import from_records
from tripgauge.settings import DEFAULTS
from tripgauge.sources import schemas

NOON = datetime(2025, 12, 23, 12)
NAN, INF = float("nan"), float("inf")
NULL_WEATHER = dict.fromkeys(schemas.WEATHER_FIELDS)

# Small hyperparameter searches, for tests that cover the logic around model fitting.
FAST_TRAINING_TOML = """
training.random_forest = {draws = 2, grid = {trees = [3], max_depth = [2, 4]}}
training.boosted_trees = {draws = 2, grid = {trees = [2], max_depth = [2, 3]}}
"""
FAST_SETTINGS = DEFAULTS.updated_from_toml(FAST_TRAINING_TOML)


def noon_plus(**offset) -> datetime:
    return NOON + timedelta(**offset)


def trip(minutes: float = 20, **changes) -> dict:
    pickup = changes.get("pickup_datetime") or NOON
    return {
        "batch_id": 1,
        "vendor_id": 2,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 2.0,
        "pickup_latitude": 40.75,
        "pickup_longitude": -73.98,
        "dropoff_latitude": 40.70,
        "dropoff_longitude": -73.92,
        "store_and_fwd_flag": "N",
        "weather_condition": "Clear",
        "temperature_c": 12.0,
        "precipitation_mm": 0.0,
        "wind_kph": 9.0,
        "traffic_index": 0.4,
        "trip_duration_min": float(minutes),
        "avg_speed_kmph": 22.0,
        **changes,
    }


def feed(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of raw trips in arrival order, generating a unique id where none is given."""
    rows = [
        {"feed_seq": seq, "trip_id": f"t{seq}", **row} for seq, row in enumerate(trips)
    ]
    return from_records(spark, rows, schemas.TRIPS_RAW)


def make_archive_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    rows = [{"trip_id": f"t{seq:05d}", **row} for seq, row in enumerate(trips)]
    return from_records(spark, rows, schemas.TRIPS_VALIDATED)


def make_request_trip(without: Iterable[str] = (), **changes) -> dict:
    keys = set(schemas.TRIP.names) - {"trip_id", "dropoff_datetime", *without}
    defaults = {**trip(), "pickup_datetime": NOON.isoformat()}
    return {**{key: value for key, value in defaults.items() if key in keys}, **changes}


def call(body, endpoint: str = "/predict", **changes) -> dict:
    """Build an API request row. ``body`` is either JSON text or a value to serialize as JSON."""
    body_json = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "request_id": "r",
        "received_at_utc": NOON,
        "endpoint": endpoint,
        "body": body_json,
    }
    return defaults | changes


def calls(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    records = [{"request_seq": seq, **row} for seq, row in enumerate(rows)]
    return from_records(spark, records, schemas.TRIP_REQUESTS)


def make_prediction(
    request_id: str, minutes: float = 10.0, when: datetime = NOON, **changes
) -> dict:
    return {
        "request_id": request_id,
        "predicted_at_utc": when,
        "pickup_datetime": NOON,
        "model_name": "example",
        "model_version": "1",
        "predicted_duration_min": minutes,
        "distance_km": 3.0,
        "weather_imputed": False,
        "features_json": "{}",
        **changes,
    }


def report(
    seq: int, request_id: str | None, minutes: float | None, when: datetime
) -> dict:
    return {
        "feedback_seq": seq,
        "request_id": request_id,
        "actual_duration_min": minutes,
        "feedback_at_utc": when,
    }


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as Parquet, generating sequence numbers and trip ids where none are given."""
    for name, rows in tables.items():
        schema = to_arrow_schema(schemas.TABLE_SCHEMAS[name])
        records = [
            {schema.names[0]: n, "trip_id": f"t{n:05d}", **row}
            for n, row in enumerate(rows)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def copy_tables(source_dir: str, target_dir: str, *names: str) -> None:
    for name in names:
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), Path(target_dir, f"{name}.parquet")
        )


def index_by_key(df: DataFrame, key: str, value: str | None = None) -> dict:
    """Collect the rows, or just the ``value`` column, into a dict by ``key``, which must be unique."""
    rows = (df if value is None else df.select(key, value)).collect()
    result = {row[key]: row if value is None else row[value] for row in rows}
    assert len(result) == len(rows)
    return result
