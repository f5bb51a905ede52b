"""Input table schemas and the column groups shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripgauge.settings import METRICS

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_WEATHER_TYPES = {
    "weather_condition": _TEXT,
    "temperature_c": _DOUBLE,
    "precipitation_mm": _DOUBLE,
    "wind_kph": _DOUBLE,
}
_COORDINATE_TYPES = {
    "pickup_latitude": _DOUBLE,
    "pickup_longitude": _DOUBLE,
    "dropoff_latitude": _DOUBLE,
    "dropoff_longitude": _DOUBLE,
}
_TRIP_TYPES = {
    "trip_id": _TEXT,
    "vendor_id": _INT,
    "pickup_datetime": _TIME,
    "dropoff_datetime": _TIME,
    "passenger_count": _DOUBLE,
    **_COORDINATE_TYPES,
    "store_and_fwd_flag": _TEXT,
    **_WEATHER_TYPES,
    "traffic_index": _DOUBLE,
}
_PREDICTION_TYPES = {
    "request_id": _TEXT,
    "predicted_at_utc": _TIME,
    "pickup_datetime": _TIME,
    "model_name": _TEXT,
    "model_version": _TEXT,
    "predicted_duration_min": _DOUBLE,
    "distance_km": _DOUBLE,
    "traffic_index": _DOUBLE,
    "weather_condition": _TEXT,
    "weather_imputed": BooleanType(),
    "latency_ms": _DOUBLE,
    "features_json": _TEXT,
}
_OUTCOME_TYPES = {"actual_duration_min": _DOUBLE, "feedback_at_utc": _TIME}
_METRICS_STRUCT = _struct(**dict.fromkeys(METRICS, _DOUBLE))

TRIP = _struct(**_TRIP_TYPES)
TRIPS_RAW = _struct(feed_seq=_LONG, batch_id=_LONG, **_TRIP_TYPES)
TRIPS_VALIDATED = _struct(
    **_TRIP_TYPES, trip_duration_min=_DOUBLE, avg_speed_kmph=_DOUBLE
)
TRIPS_TEXT = _struct(line_seq=_LONG, **dict.fromkeys(_TRIP_TYPES, _TEXT))
WEATHER_DAILY = _struct(report_seq=_LONG, weather_date=_DATE, **_WEATHER_TYPES)
HOLIDAYS = _struct(holiday_date=_DATE)
ZONE_CENTRES = _struct(zone_id=_LONG, latitude=_DOUBLE, longitude=_DOUBLE)
TRIP_REQUESTS = _struct(
    request_seq=_LONG,
    request_id=_TEXT,
    received_at_utc=_TIME,
    endpoint=_TEXT,
    body=_TEXT,
)
PREDICTION_LOG = _struct(**_PREDICTION_TYPES, **_OUTCOME_TYPES)
PREDICTION_WRITES = _struct(write_seq=_LONG, **_PREDICTION_TYPES)
FEEDBACK_EVENTS = _struct(feedback_seq=_LONG, request_id=_TEXT, **_OUTCOME_TYPES)
HTTP_CALLS = _struct(
    call_id=_LONG,
    called_at_utc=_TIME,
    http_method=_TEXT,
    endpoint=_TEXT,
    status_code=_INT,
    latency_s=_DOUBLE,
    trip_count=_INT,
)
MODEL_RUNS = _struct(
    run_id=_TEXT,
    training_id=_LONG,
    model_type=_TEXT,
    started_at_utc=_TIME,
    params=ArrayType(_struct(param_name=_TEXT, param_value=_TEXT)),
    cv_mae=_DOUBLE,
    fit_seconds=_DOUBLE,
    train_metrics=_METRICS_STRUCT,
    val_metrics=_METRICS_STRUCT,
    test_metrics=_METRICS_STRUCT,
    data_hash=_TEXT,
    rerun_of=_TEXT,
)

TABLE_SCHEMAS = {
    "trips_raw": TRIPS_RAW,
    "trips_archive": TRIPS_VALIDATED,
    "trips_text": TRIPS_TEXT,
    "weather_daily": WEATHER_DAILY,
    "holidays": HOLIDAYS,
    "zone_centres": ZONE_CENTRES,
    "trip_requests": TRIP_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "prediction_writes": PREDICTION_WRITES,
    "feedback_events": FEEDBACK_EVENTS,
    "http_calls": HTTP_CALLS,
    "model_runs": MODEL_RUNS,
}

LABEL = "trip_duration_min"
COORDINATES = tuple(_COORDINATE_TYPES)
WEATHER_FIELDS = tuple(_WEATHER_TYPES)
PREDICTION_FIELDS = tuple(_PREDICTION_TYPES)

# A trip is invalid without the required fields; missing repairable fields are imputed downstream.
REQUIRED_FIELDS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *COORDINATES,
    "traffic_index",
)
REPAIRABLE_FIELDS = ("passenger_count", *WEATHER_FIELDS)

NUMERIC_INPUT_COLUMNS = tuple(
    name for name, data_type in _TRIP_TYPES.items() if data_type == _DOUBLE
)
NUMERIC_COLUMNS = (*NUMERIC_INPUT_COLUMNS, LABEL, "avg_speed_kmph")
CATEGORICAL_COLUMNS = ("weather_condition", "vendor_id", "store_and_fwd_flag")
