"""Queries for prediction requests, the prediction log and feedback events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgauge.concurrency import spread
from tripgauge.models.regressor import PREDICTION
from tripgauge.plans.serving import (
    MERGED_LOG,
    RESPONSES,
    score_calls,
    update_prediction_log,
)
from tripgauge.queries.inputs import QueryInputs
from tripgauge.serving.feedback import (
    ACTUAL_DURATION,
    build_feedback_responses,
    get_unusable_feedback,
)
from tripgauge.serving.requests import accepted_trips, call_errors, check_calls
from tripgauge.serving.scoring import to_responses
from tripgauge.settings import DEFAULTS
from tripgauge.sources.scratch import new_scratch_folder


def _load_validated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_calls(
        spread(QueryInputs(spark, data_dir).table("trip_requests")), DEFAULTS
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request validation error, with its trip index and field."""
    checked_df = _load_validated_calls(spark, data_dir)
    return call_errors(checked_df).select("request_seq", "trip_index", "field", "error")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into one typed row per trip, applying defaults and assigning IDs."""
    checked_df = _load_validated_calls(spark, data_dir)
    return accepted_trips(checked_df).drop("received_at_utc")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with the saved ridge model, log them and return the responses."""
    inputs = QueryInputs(spark, data_dir)
    scratch_folder = new_scratch_folder(spark)
    requests_df = inputs.table("trip_requests")
    model = inputs.deployed_model()
    version = score_calls(
        requests_df,
        model,
        scratch_folder / "responses",
        scratch_folder / "log",
        DEFAULTS,
    )
    return version.read_table(RESPONSES).drop("model_name", "model_version")


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the API response for each logged prediction."""
    return to_responses(QueryInputs(spark, data_dir).table("prediction_log"))


def upsert_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new predictions into the log, join their feedback and publish the result."""
    inputs = QueryInputs(spark, data_dir)
    tables = map(
        inputs.table, ("prediction_log", "prediction_writes", "feedback_events")
    )
    merged_df = update_prediction_log(
        *tables, new_scratch_folder(spark), DEFAULTS
    ).read_table(MERGED_LOG)
    return merged_df.select(
        "request_id",
        "predicted_at_utc",
        "pickup_datetime",
        "model_version",
        PREDICTION,
        ACTUAL_DURATION,
        "absolute_error_min",
        "feedback_at_utc",
    )


def feedback_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each feedback event, using the prediction as of the feedback time."""
    inputs = QueryInputs(spark, data_dir)
    tables = map(
        inputs.table, ("feedback_events", "prediction_log", "prediction_writes")
    )
    return build_feedback_responses(*tables, DEFAULTS.serving)


def unusable_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feedback events that are invalid or whose request ID matches no prediction."""
    inputs = QueryInputs(spark, data_dir)
    logged_ids_df, written_ids_df = (
        inputs.table(name).select("request_id")
        for name in ("prediction_log", "prediction_writes")
    )
    known_ids_df = logged_ids_df.union(written_ids_df).distinct()
    return get_unusable_feedback(
        inputs.table("feedback_events"), known_ids_df, DEFAULTS.serving
    )
