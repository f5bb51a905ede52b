from __future__ import annotations

import pytest

from tests.builders import INF, NAN, NULL_WEATHER, index_by_key, feed, trip
from tests.compare import run_sql
from tripgauge.ingest.rules import REASON_COLUMN, apply_validation_rules
from tripgauge.queries.drift_sql import COMPARE_BATCHES_TO_BASELINE
from tripgauge.queries.ingestion import admit_trip_batches, approx_batch_uniqueness
from tripgauge.settings import DEFAULTS

RELAXED_SETTINGS = DEFAULTS.updated(gates={"min_rows": 10})
ZERO_DISTANCE_DROPOFF = {"dropoff_latitude": 40.75, "dropoff_longitude": -73.98}

CASES = [
    (trip(), None),
    (trip(passenger_count=NAN, **NULL_WEATHER), None),
    (trip(pickup_latitude=40.95, minutes=300), None),
    (trip(weather_condition="Snow", temperature_c=5.0, precipitation_mm=3.0), None),
    (trip(pickup_longitude=NAN, vendor_id=9), "MISSING_GPS"),
    (trip(dropoff_datetime=None), "MISSING_TIMESTAMP"),
    (trip(0), "INVALID_TIMESTAMP_ORDER"),
    (trip(dropoff_latitude=INF), "GPS_OUT_OF_BOUNDS"),
    (trip(300.001), "DURATION_OUT_OF_RANGE"),
    (trip(2), "SPEED_OUT_OF_RANGE"),
    (trip(90, **ZERO_DISTANCE_DROPOFF), "SPEED_OUT_OF_RANGE"),
    (trip(passenger_count=0.0), "INVALID_PASSENGER_COUNT"),
    (trip(vendor_id=None), "INVALID_VENDOR"),
    (trip(weather_condition="clear"), "UNKNOWN_WEATHER_CATEGORY"),
    (trip(precipitation_mm=0.1), "BR_PRECIPITATION_WITHOUT_WET_WEATHER"),
    (trip(weather_condition="Snow"), "BR_SNOW_ABOVE_FREEZING"),
    (trip(weather_condition=None, precipitation_mm=4.0), "BR_PARTIAL_WEATHER_RECORD"),
]


def collect_quarantine_reasons(validated_df) -> list[str | None]:
    return [row[REASON_COLUMN] for row in validated_df.orderBy("feed_seq").collect()]


def test_quarantine_reason_is_first_violated_rule(spark):
    trips, expected = zip(*CASES)
    assert collect_quarantine_reasons(
        apply_validation_rules(feed(spark, trips), DEFAULTS.domain)
    ) == list(expected)


def test_long_stationary_trip_is_quarantined_when_min_speed_is_zero(spark):
    domain = DEFAULTS.updated(domain={"avg_speed_kmph": [0, 120]}).domain
    validated_df = apply_validation_rules(
        feed(
            spark,
            [trip(90, **ZERO_DISTANCE_DROPOFF), trip(60, **ZERO_DISTANCE_DROPOFF)],
        ),
        domain,
    )
    assert collect_quarantine_reasons(validated_df) == ["BR_STATIONARY_LONG_TRIP", None]


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_dir):
    exact_counts_sql = """
        SELECT b, count(*) FILTER (batch_id = b), count(*),
               count(DISTINCT [trip_id]) FILTER (batch_id = b), count(DISTINCT [trip_id])
        FROM trips_raw JOIN (SELECT DISTINCT batch_id AS b FROM trips_raw) ON batch_id <= b
        GROUP BY b"""
    estimates_by_batch = index_by_key(
        approx_batch_uniqueness(spark, awkward_dir), "batch_id"
    )
    for row in run_sql(exact_counts_sql, awkward_dir).to_pylist():
        expected = tuple(row.values())
        estimate = tuple(estimates_by_batch.pop(row["b"]))
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.02, abs=2)
    assert not estimates_by_batch
