from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tests import brute_force
from tests.builders import (
    NULL_WEATHER,
    NOON,
    make_archive_df,
    index_by_key,
    copy_tables,
    feed,
    trip,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tripgauge.errors import IncompatibleInputError, MissingInputError, SchemaError
from tripgauge.features.imputation import condition_columns, fit_fill_values
from tripgauge.features.priors import compute_speed_priors
from tripgauge.features.state import FEATURES, FeatureState, fill_nulls_with_zero
from tripgauge.features.zones import PICKUP_SLOT, Zone, with_zone_slots
from tripgauge.queries import features, features_sql


def test_ties_and_null_coordinates_are_assigned_to_first_zone(spark):
    zones = [Zone(3, 1.0, 0.0), Zone(7, -1.0, 0.0)]
    trips_df = feed(
        spark,
        [trip(pickup_latitude=x, pickup_longitude=0.0) for x in (0.0, -0.1, None)],
    )
    assert index_by_key(with_zone_slots(trips_df, zones), "feed_seq", PICKUP_SLOT) == {
        0: 0,
        1: 1,
        2: 0,
    }


def test_imputation_uses_monthly_values_with_global_fallback(spark):
    def make_trip_in_month(
        month: int, temperature: float | None, weather: str | None
    ) -> dict:
        pickup = NOON.replace(month=month)
        return trip(
            pickup_datetime=pickup, temperature_c=temperature, weather_condition=weather
        )

    train = [
        make_trip_in_month(1, -4.0, "Snow"),
        make_trip_in_month(1, 0.0, "Fog"),
        *[make_trip_in_month(7, 30.0, "Rain")] * 3,
    ]
    columns = fill_nulls_with_zero(
        condition_columns(fit_fill_values(make_archive_df(spark, train)))
    )
    input_df = feed(
        spark,
        [
            make_trip_in_month(1, None, None),
            make_trip_in_month(3, None, None),
            make_trip_in_month(1, 9.0, "Clear"),
        ],
    )
    imputed_df = input_df.select(columns).select(
        "temperature_c", "weather_severity", "weather_imputed"
    )
    assert imputed_df.collect() == [(-2, 2, 1), (30, 3, 1), (9, 0, 0)]


def test_imputation_defaults_to_clear_when_training_weather_is_all_null(spark):
    columns = condition_columns(
        fit_fill_values(make_archive_df(spark, [trip(**NULL_WEATHER)]))
    )
    row = (
        feed(spark, [trip(**NULL_WEATHER)])
        .select(fill_nulls_with_zero(columns))
        .first()
    )
    assert (row.weather_clear, row.temperature_c) == (1, 0)


def test_priors_derive_speed_when_column_is_missing(inputs):
    derived_df = compute_speed_priors(inputs.train.drop("avg_speed_kmph"), inputs.zones)
    assert_same_rows(derived_df, compute_speed_priors(inputs.train, inputs.zones))


def test_approx_priors_are_within_rank_error(spark, inputs, medium_dir):
    trips_pdf = inputs.train.toPandas()
    zones = np.array(inputs.zones)
    for prefix in ("pickup", "dropoff"):
        points = trips_pdf[[f"{prefix}_latitude", f"{prefix}_longitude"]].to_numpy()
        trips_pdf[f"{prefix}_zone"] = zones[
            brute_force.nearest_centroids(points, zones[:, 1:])[0], 0
        ]
    trips_pdf["pickup_hour"] = trips_pdf["pickup_datetime"].dt.hour

    priors = features.approx_speed_priors(spark, medium_dir).collect()
    assert sum(prior.trip_count for prior in priors) == 4 * len(trips_pdf)
    for prior in priors:
        group = trips_pdf
        for key in ("pickup_zone", "dropoff_zone", "pickup_hour"):
            group = group if prior[key] is None else group[group[key] == prior[key]]
        assert prior.trip_count == len(group)
        assert brute_force.is_within_rank_error(
            prior.speed_kmph, group["avg_speed_kmph"], 0.5, 0.01
        )


def test_zone_queries_match_brute_force_sql_with_1000_zones(spark, small_dir, tmp_path):
    centroids = (
        np.random.default_rng(0)
        .uniform((40.6, -74.05), (40.9, -73.75), (999, 2))
        .tolist()
    )
    rows = [
        {"latitude": lat, "longitude": lon} for lat, lon in [*centroids, centroids[0]]
    ]
    data_dir = write_tables(tmp_path, zone_centres=rows)
    copy_tables(small_dir, data_dir, "trips_raw", "trips_archive", "holidays")
    for query in (
        features.assign_zones,
        features.speed_prior_features,
        features.transform_with_saved_state,
    ):
        statement = getattr(features_sql, query.__name__.upper())
        assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_feature_tables_match_reference_using_fitted_zones(spark, medium_dir, folder):
    features_df = features.build_feature_tables(spark, medium_dir)
    zone_dfs = [
        features_df.select(f"{prefix}_zone_lat", f"{prefix}_zone_lon")
        for prefix in ("pickup", "dropoff")
    ]
    centroids_df = (
        zone_dfs[0].union(zone_dfs[1]).toDF("latitude", "longitude").distinct()
    )
    folder.write_table(
        "zone_centres.parquet", centroids_df.withColumn("zone_id", xxhash64("*"))
    )
    copy_tables(medium_dir, folder.path, "trips_archive", "holidays")

    expected = brute_force.archive_features(folder.path).set_index("trip_id")
    actual = features_df.toPandas().set_index("trip_id").loc[expected.index]
    assert (centroids_df.count(), features_df.count()) == (20, len(expected))
    assert actual["split_name"].equals(expected["split_name"])
    np.testing.assert_allclose(
        actual[list(FEATURES)], expected[list(FEATURES)], atol=1e-9
    )


def test_features_are_independent_of_other_rows_and_dropoff_time(inputs):
    trips_df = inputs.table("trips_raw")
    batch_features = index_by_key(
        inputs.state.transform(trips_df, ["feed_seq"]), "feed_seq"
    )
    single_trip_df = trips_df.where(col("feed_seq") == max(batch_features)).drop(
        "dropoff_datetime"
    )
    assert inputs.state.transform(single_trip_df, ["feed_seq"]).collect() == [
        batch_features[max(batch_features)]
    ]


def test_is_holiday_is_zero_for_empty_calendar(spark, inputs):
    state = dataclasses.replace(inputs.state, holidays=())
    assert state.transform(feed(spark, [trip()])).first().is_holiday == 0


def test_feature_state_save_load_round_trip(inputs, folder):
    inputs.state.save(folder)
    assert FeatureState.load(folder) == inputs.state


@pytest.mark.parametrize("change", [{"features": FEATURES[::-1]}, {"version": 0}])
def test_load_rejects_stale_or_missing_state(inputs, folder, change):
    inputs.state.save(folder)
    stale_folder = folder / "stale"
    with pytest.raises(MissingInputError):
        FeatureState.load(stale_folder)
    stale_folder.write_json(
        "feature_state.json", folder.read_json("feature_state.json") | change
    )
    with pytest.raises(IncompatibleInputError):
        FeatureState.load(stale_folder)


def test_transform_reports_missing_columns(spark, inputs):
    with pytest.raises(SchemaError, match="vendor_id, traffic_index"):
        inputs.state.transform(feed(spark, [trip()]).drop("traffic_index", "vendor_id"))
