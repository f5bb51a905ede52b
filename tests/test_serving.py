from __future__ import annotations

import dataclasses
import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, udf

from tests.brute_force import ReferenceRidge, archive_features, validate_api_request
from tests.builders import (
    NULL_WEATHER,
    NOON,
    noon_plus,
    index_by_key,
    call,
    calls,
    copy_tables,
    make_prediction,
    report,
    make_request_trip,
)
from tests.compare import assert_same_rows, run_sql
from tripgauge.features.state import FEATURES
from tripgauge.models.regressor import PREDICTION, MedianBaseline
from tripgauge.operators.summaries import from_records
from tripgauge.plans import serving
from tripgauge.queries import serving as queries
from tripgauge.queries.features_sql import TRANSFORM_WITH_SAVED_STATE
from tripgauge.queries.inputs import QueryInputs
from tripgauge.serving.feedback import merge_log
from tripgauge.settings import DEFAULTS
from tripgauge.sources import schemas
from tripgauge.streaming.predictions import get_scoring_log_table


@pytest.fixture(scope="module")
def by_hand(awkward_dir):
    rows = pq.read_table(Path(awkward_dir, "trip_requests.parquet")).to_pylist()
    return [(row, *validate_api_request(row["endpoint"], row["body"])) for row in rows]


def test_validate_requests_reports_all_errors(spark, awkward_dir, by_hand):
    expected = [
        (row["request_seq"], *error) for row, _, errors in by_hand for error in errors
    ]
    assert sorted(queries.validate_requests(spark, awkward_dir).collect()) == sorted(
        expected
    )


def test_only_valid_requests_are_parsed_into_trips(spark, awkward_dir, by_hand):
    expected = {
        (row["request_seq"], index): {
            "request_id": row["request_id"] + (f"-{index}" if len(trips) > 1 else ""),
            **values,
        }
        for row, trips, errors in by_hand
        for index, values in enumerate([] if errors else trips)
    }
    actual = queries.parse_requests(spark, awkward_dir).toArrow().to_pylist()
    assert len(actual) == len(expected)
    assert {
        (row.pop("request_seq"), row.pop("trip_index")): row for row in actual
    } == expected


def test_predictions_match_reference_ridge_on_sql_features(spark, small_dir, folder):
    key = (col("request_seq") * 1000 + col("trip_index")).alias("feed_seq")
    trips_df = queries.parse_requests(spark, small_dir).select("*", key)
    folder.write_table("trips_raw.parquet", trips_df)
    copy_tables(small_dir, folder.path, "trips_archive", "zone_centres", "holidays")
    features_pdf = (
        run_sql(TRANSFORM_WITH_SAVED_STATE, folder.path).sort_by("feed_seq").to_pandas()
    )
    reference_model = ReferenceRidge(
        archive_features(small_dir).query("split_name == 'train'")
    )

    responses_pdf = queries.score_requests(spark, small_dir).orderBy(key).toPandas()
    np.testing.assert_allclose(
        responses_pdf[PREDICTION],
        np.maximum(reference_model.predict(features_pdf), 0.5),
    )
    np.testing.assert_allclose(
        responses_pdf["distance_km"], features_pdf["haversine_km"]
    )
    assert (
        responses_pdf["weather_imputed"].tolist()
        == features_pdf["weather_imputed"].tolist()
    )


def test_scoring_writes_responses_rejections_and_log_idempotently(spark, model, folder):
    requests_df = calls(
        spark,
        [
            call(
                make_request_trip(),
                request_id="retried",
                received_at_utc=noon_plus(seconds=1),
            ),
            call(make_request_trip(traffic_index=1), request_id="retried"),
            call(
                {"trips": [make_request_trip(**NULL_WEATHER), make_request_trip()]},
                "/predict/batch",
            ),
            call(make_request_trip(vendor_id=9), request_id="refused"),
        ],
    )
    for _ in range(2):
        version = serving.score_calls(
            requests_df, model, folder, folder / "log", DEFAULTS
        )

    responses_df, rejected_df = map(
        version.read_table, (serving.RESPONSES, serving.REJECTED)
    )
    single, high_traffic, null_weather, batched = sorted(responses_df.collect())
    assert single[PREDICTION] == batched[PREDICTION] < high_traffic[PREDICTION]
    assert single.predicted_dropoff_time == NOON + timedelta(minutes=single[PREDICTION])
    assert (
        null_weather.weather_imputed,
        null_weather.model_name,
        null_weather.model_version,
    ) == (True, "ridge", "1")
    assert index_by_key(rejected_df, "request_id", "field") == {"refused": "vendor_id"}

    logged = index_by_key(get_scoring_log_table(folder / "log").read(), "request_id")
    assert set(logged) == {"retried", "r-0", "r-1"}
    assert spark.read.parquet((folder / "log").path).count() == 3
    assert logged["retried"][PREDICTION] == single[PREDICTION]
    assert tuple(json.loads(logged["retried"].features_json)) == FEATURES


def test_each_trip_is_scored_exactly_once(spark, model, folder, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_udf(distance):
        scored_count.add(1)
        return distance

    def predict(_, features_df):
        return features_df.withColumn(PREDICTION, counting_udf("haversine_km"))

    monkeypatch.setattr(type(model.regressor), "predict", predict)
    requests_df = calls(
        spark, [call({"trips": [make_request_trip()] * 3}, "/predict/batch")]
    )
    serving.score_calls(requests_df, model, folder, folder / "log", DEFAULTS)
    assert (
        scored_count.value,
        get_scoring_log_table(folder / "log").read().count(),
    ) == (3, 3)


def test_responses_are_clipped_to_minimum_and_published_when_logging_fails(
    spark, model, folder, caplog
):
    folder.write_text("log", "a file where the log's folder should be")
    underpredicting_model = dataclasses.replace(
        model, regressor=MedianBaseline({}, 0, minutes=0.1)
    )
    requests_df = calls(spark, [call(make_request_trip())])
    version = serving.score_calls(
        requests_df, underpredicting_model, folder, folder / "log", DEFAULTS
    )
    assert version.read_table(serving.RESPONSES).first()[PREDICTION] == 0.5
    assert "could not be logged" in caplog.text


def test_log_upsert_resets_outcome_and_reports_unusable_feedback(spark, folder):
    outcome = {"actual_duration_min": 12.0, "feedback_at_utc": noon_plus(hours=9)}
    existing_log = [
        make_prediction(request_id, **outcome)
        for request_id in ("untouched", "rewritten", "corrected")
    ]
    writes = [make_prediction("rewritten", 20.0, noon_plus(hours=2), write_seq=1)]
    feedback = [
        report(1, "rewritten", 30.0, noon_plus(hours=1)),
        report(2, "corrected", 15.0, noon_plus(hours=1)),
        report(3, "corrected", 0.0, noon_plus(hours=2)),
        *[report(4, "stranger", 9.0, NOON)] * 2,
    ]
    version = serving.update_prediction_log(
        from_records(spark, existing_log, schemas.PREDICTION_LOG),
        from_records(spark, writes, schemas.PREDICTION_WRITES),
        from_records(spark, feedback, schemas.FEEDBACK_EVENTS),
        folder,
        DEFAULTS,
    )
    errors = index_by_key(
        version.read_table(serving.MERGED_LOG), "request_id", "absolute_error_min"
    )
    assert errors == {"untouched": 2, "rewritten": None, "corrected": 5}
    problems = index_by_key(
        version.read_table(serving.UNUSABLE_FEEDBACK), "feedback_seq", "problem"
    )
    assert problems == {3: "invalid", 4: "unknown"}


def test_merge_log_is_idempotent(spark, awkward_dir):
    table_names = ("prediction_log", "prediction_writes", "feedback_events")
    log_df, *change_dfs = map(QueryInputs(spark, awkward_dir).table, table_names)
    merged_df = merge_log(log_df, *change_dfs, DEFAULTS.serving)
    assert_same_rows(merge_log(merged_df, *change_dfs, DEFAULTS.serving), merged_df)
