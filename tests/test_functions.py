from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import INF, NAN, feed, trip
from tripgauge.functions.clock import (
    minutes_between,
    add_minutes,
    wall_clock,
    week_start,
)
from tripgauge.functions.geo import (
    DROPOFF,
    PICKUP,
    bearing_deg,
    haversine_km,
    manhattan_km,
)
from tripgauge.functions.numeric import round_half_even
from tripgauge.functions.parsing import parse_json
from tripgauge.operators.summaries import from_records
from tripgauge.sources.schemas import COORDINATES

ONE_DEGREE_KM = math.pi * 6371.0088 / 180


def evaluate(spark, expression, values, data_type="double") -> list:
    df = from_records(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


@pytest.mark.parametrize(
    ("coordinates", "direct", "grid", "bearing"),
    [
        ((0, 0, 1, 0), 1, 1, 0),
        ((0, 0, 0, 1), 1, 1, 90),
        ((1, 5, 0, 5), 1, 1, 180),
        ((0, -179.5, 0, 179.5), 1, 1, 270),
        ((90, 0, 0, 90), 90, 180, 90),
        ((40.7, -74, 40.7, -74), 0, 0, 0),
    ],
)
def test_distances_and_bearing_match_known_values(
    spark, coordinates, direct, grid, bearing
):
    trips_df = feed(spark, [trip(**dict(zip(COORDINATES, coordinates)))])
    result_df = trips_df.select(
        [f(PICKUP, DROPOFF) for f in (haversine_km, manhattan_km, bearing_deg)]
    )
    expected = (direct * ONE_DEGREE_KM, grid * ONE_DEGREE_KM, bearing)
    assert tuple(result_df.first()) == pytest.approx(expected)


def test_haversine_of_antipodal_points_is_half_circumference(spark):
    antipodal_pairs = [
        dict(zip(COORDINATES, (lat / 7, 10.0, -lat / 7, -170.0))) for lat in range(600)
    ]
    distances_df = feed(spark, [trip(**pair) for pair in antipodal_pairs]).select(
        haversine_km(PICKUP, DROPOFF)
    )
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        [180 * ONE_DEGREE_KM] * 600
    )


def test_null_or_non_finite_coordinate_returns_null(spark):
    trips_df = feed(
        spark,
        [
            trip(**{name: invalid})
            for name in COORDINATES
            for invalid in (None, NAN, INF)
        ],
    )
    result_df = trips_df.select(
        [f(PICKUP, DROPOFF) for f in (haversine_km, manhattan_km, bearing_deg)]
    )
    assert set(result_df.collect()) == {(None, None, None)}


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    before_dst = datetime(2025, 3, 9, 1, 45)
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 600)
    result_df = spark.range(1).select(
        minutes_between(wall_clock(before_dst), wall_clock(in_dst_gap)),
        add_minutes(wall_clock(before_dst), lit(45.00001)),
        week_start(wall_clock(in_dst_gap)),
    )
    assert tuple(result_df.first()) == (
        pytest.approx(45.00001, abs=1e-12),
        in_dst_gap,
        date(2025, 3, 3),
    )


@pytest.mark.parametrize("decimals", [2, 3])
def test_rounding_matches_python_on_exact_and_near_ties(spark, decimals):
    rng = random.Random(1)
    near_ties = [
        (rng.randrange(-(10**6), 10**6) + 0.5) / 10**decimals for _ in range(2000)
    ]
    values = [*near_ties, *(n / 16 for n in range(-40, 40)), 2.675, 1.005]
    rounded = evaluate(spark, lambda x: round_half_even(x, decimals), [*values, None])
    assert rounded == [*(round(value, decimals) for value in values), None]


def test_parse_json_returns_null_for_malformed_input(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}],"b":[]}',
        "{'a': 1}",
        '{"a": NaN}',
        "",
    ]
    json_strings = [' {"a": 1} ', *malformed, None]
    parsed = evaluate(
        spark, lambda x: parse_json(x, "map<string, double>"), json_strings, "string"
    )
    assert parsed == [{"a": 1.0}] + [None] * (len(json_strings) - 1)
