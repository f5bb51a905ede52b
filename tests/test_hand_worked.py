"""Test queries on small synthetic inputs against hand-computed expected results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from tests.builders import (
    NAN,
    NOON,
    noon_plus,
    make_prediction,
    report,
    trip,
    write_tables,
)
from tripgauge.queries import (
    datasets,
    drift,
    features,
    ingestion,
    serving,
    streams,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that collects sorted rows, with doubles rounded to nine decimals."""

    def round_floats(row) -> tuple:
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    def run_query(query, **tables) -> list[tuple]:
        result_df = query(spark, write_tables(tmp_path, **tables))
        return list(
            map(round_floats, result_df.orderBy(*result_df.columns[:3]).collect())
        )

    return run_query


def make_run_record(
    run_id: str, mae: float | None, model_type: str = "ridge", **overrides
) -> dict:
    defaults = {
        "run_id": run_id,
        "training_id": 1,
        "model_type": model_type,
        "started_at_utc": NOON,
    }
    return defaults | {"val_metrics": {"mae": mae}} | overrides


def test_text_parsing_is_strict_and_blanks_are_not_failures(run):
    valid = {
        "trip_id": " a ",
        "vendor_id": "2.0",
        "pickup_datetime": " 2024-02-29T08:00:00.5 ",
    }
    valid |= {"passenger_count": "+1e1", "wind_kph": "  "}
    malformed = {
        "vendor_id": "2.5",
        "pickup_datetime": "2025-02-29 08:00:00",
        "wind_kph": "1e999",
    }
    malformed |= {
        "dropoff_datetime": "2025-02-28 08:00",
        "passenger_count": "1,5",
        "trip_id": None,
    }
    rows = run(ingestion.parse_text_trips, trips_text=[valid, malformed])
    assert [(*row[1:6], row[-1]) for row in rows] == [
        (" a ", 2, datetime(2024, 2, 29, 8, 0, 0, 500_000), None, 10.0, 0),
        (None, None, None, None, None, 5),
    ]


def test_weather_join_uses_latest_daily_record_without_coalescing(run):
    day = NOON.date()
    weather = [
        {"weather_date": day, "weather_condition": "Fog", "wind_kph": 3.0},
        {"weather_date": day, "temperature_c": -1.0},
    ]
    trips = [
        trip(),
        trip(pickup_datetime=noon_plus(hours=12)),
        trip(pickup_datetime=None),
    ]
    assert run(
        ingestion.attach_daily_weather, trips_raw=trips, weather_daily=weather
    ) == [
        (0, day, 1, None, -1.0, None, None),
        (1, date(2025, 12, 24), None, None, None, None, None),
        (2, None, None, None, None, None, None),
    ]


def test_quality_dimensions_count_only_first_violation_per_row(run):
    zero_distance = {"dropoff_latitude": 40.75, "dropoff_longitude": -73.98}
    trips = [
        trip(trip_id=None, **zero_distance),
        trip(trip_id=None, pickup_datetime=noon_plus(days=-30), **zero_distance),
        trip(-5, pickup_datetime=noon_plus(days=-31)),
        trip(pickup_datetime=noon_plus(days=-1), traffic_index=NAN),
    ]
    expected = (33 / 36, 0.25, 0.75, 0.75, 0.75, 2 / 3, 0.0, 15.5, 0.75)
    assert run(ingestion.quality_dimensions, trips_raw=trips) == [
        pytest.approx(expected)
    ]


def test_quality_counts_are_computed_per_batch(run):
    base_trips = [
        trip(trip_id=None),
        trip(trip_id=None, vendor_id=9),
        trip(-1),
        trip(400),
    ]
    trips = [
        *base_trips,
        trip(vendor_id=9),
        trip(vendor_id=9),
        trip(trip_id=None, batch_id=2),
    ]
    counts_by_rule = [
        ("INVALID_VENDOR", 2),
        ("DURATION_OUT_OF_RANGE", 1),
        ("INVALID_TIMESTAMP_ORDER", 1),
    ]
    assert run(ingestion.batch_quality_counts, trips_raw=trips) == [
        (1, 6, 5, 1, 3, 1, counts_by_rule),
        (2, 1, 1, 0, 0, 0, []),
    ]


def test_record_age_is_relative_to_latest_trip_in_batch(run):
    trips = [trip(pickup_datetime=noon_plus(days=-age)) for age in (0, 0.5, 30, 40)]
    trips += [trip(pickup_datetime=None, batch_id=batch_id) for batch_id in (1, 2)]
    assert run(ingestion.batch_timeliness, trips_raw=trips) == [
        (1, 4, NOON, noon_plus(days=-40), 40.0, 15.25, 0.75),
        (2, 0, None, None, None, None, None),
    ]


def test_leakage_check_counts_distinct_shared_ids_and_all_time_overlap_rows(run):
    archive = [
        trip(trip_id=f"a{hour}", pickup_datetime=noon_plus(hours=hour))
        for hour in range(10)
    ]
    raw_trips = [trip(trip_id="a0", pickup_datetime=noon_plus(hours=5))] * 2
    raw_trips += [
        trip(trip_id="A9", pickup_datetime=None),
        trip(pickup_datetime=noon_plus(hours=7)),
    ]
    assert run(
        datasets.split_leakage_check, trips_archive=archive, trips_raw=raw_trips
    ) == [
        ("test", "feed", 0, 3, False),
        ("train", "feed", 1, 0, False),
        ("train", "test", 0, 0, True),
        ("train", "val", 0, 0, True),
        ("val", "feed", 0, 2, False),
        ("val", "test", 0, 0, True),
    ]


def test_rush_hour_applies_on_holidays_but_not_weekends(run):
    timestamps = [
        datetime(2024, 1, 1, 18, 59),
        datetime(2024, 4, 6, 8),
        datetime(2024, 1, 2, 4, 59),
    ]
    trips = [trip(pickup_datetime=timestamp) for timestamp in [*timestamps, None]]
    holidays = [{"holiday_date": date(2024, 1, 1)}] * 2
    rows = run(features.calendar_features, trips_raw=trips, holidays=holidays)
    monday, saturday, night, null = rows
    assert monday == (0, -1, 0, 0, 1, 0, 1, 0, 1, 0, 1)
    assert (saturday[2], *saturday[5:]) == (-0.5, 1, 0, 1, 0, 0, 0)
    assert night[7:] == (0, 0, 1, 0)
    assert null == (3, *[None] * 10)


def test_feedback_joins_to_prediction_as_of_feedback_time(run):
    tables = {
        "prediction_log": [make_prediction("a", 10.0), make_prediction("unasked")],
        "prediction_writes": [
            make_prediction("a", minutes, noon_plus(hours=1))
            for minutes in (20.0, 30.0)
        ],
        "feedback_events": [
            report(0, "a", 12.0, noon_plus(seconds=-1)),
            *[report(1, "a", 12.0, NOON)] * 2,
            report(2, "a", 1440.0, noon_plus(hours=1)),
            report(3, "a", 0.0, noon_plus(hours=1)),
            report(4, "a ", 12.0, noon_plus(hours=1)),
        ],
    }
    assert run(serving.feedback_outcomes, **tables) == [
        (0, "a", "unknown", None, None),
        (1, "a", "recorded", 10.0, 2.0),
        (2, "a", "recorded", 30.0, 1410.0),
        (3, "a", "invalid", None, None),
        (4, "a ", "unknown", None, None),
    ]


def test_feedback_matches_within_24_hours_after_prediction_write(run):
    timestamps = [
        NOON,
        noon_plus(hours=24),
        noon_plus(hours=24, seconds=1),
        noon_plus(seconds=-1),
    ]
    feedback = [
        report(seq, "a", 5.0, timestamp) for seq, timestamp in enumerate(timestamps)
    ]
    feedback += [feedback[2], report(4, "a", NAN, NOON), report(5, None, 5.0, NOON)]
    tables = {"prediction_writes": [make_prediction("a")], "feedback_events": feedback}
    assert run(streams.unmatched_feedback_count, **tables) == [(6, 4, 2)]


def test_drift_is_signed_and_includes_batches_without_valid_trips(run):
    archive = [
        trip(traffic_index=0.4, vendor_id=1),
        trip(traffic_index=0.6),
        trip(),
        trip(),
    ]
    raw_trips = [
        trip(traffic_index=0.2, vendor_id=3),
        trip(traffic_index=NAN),
        trip(0, batch_id=2),
    ]
    rows = run(drift.drift_direction, trips_raw=raw_trips, trips_archive=archive)
    stddev = round(math.sqrt(0.02), 9)
    assert [row for row in rows if row[1] in ("traffic_index", "vendor_id")] == [
        (1, "traffic_index", None, 0.5, stddev, 0.2, -0.3, 0.0, 0.5),
        (1, "vendor_id", "1", 0.5, None, 0.0, -0.5, 0.0, 0.0),
        (1, "vendor_id", "2", 0.5, None, 0.5, 0.0, 0.0, 0.0),
        (1, "vendor_id", "3", 0.0, None, 0.5, 0.5, 0.0, 0.0),
        (2, "traffic_index", None, 0.5, stddev, None, None, 0.0, None),
        (2, "vendor_id", "1", 0.5, None, None, None, 0.0, None),
        (2, "vendor_id", "2", 0.5, None, None, None, 0.0, None),
    ]
