"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgauge.ingest.rules import REASON_COLUMN
from tripgauge.models.regressor import PREDICTION
from tripgauge.queries.inputs import QueryInputs
from tripgauge.settings import DEFAULTS
from tripgauge.sources.scratch import new_scratch_folder
from tripgauge.streaming.outcomes import FeedbackJoin, LiveErrorJob
from tripgauge.streaming.predictions import (
    PredictionsServed,
    PredictionUpsert,
    RequestScoringJob,
)
from tripgauge.streaming.trips import BatchValidationJob, WeeklyDriftJob
from tripgauge.streaming.windows import ErrorQuantiles, LatencyQuantiles, RequestRate


def stream_validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming batches and return each admitted batch's rows with quarantine reasons."""
    inputs = QueryInputs(spark, data_dir)
    job = BatchValidationJob(
        new_scratch_folder(spark), inputs.saved_baseline(), DEFAULTS
    )
    validated_df = job.catch_up(inputs.stream("trips_raw")).result()
    return validated_df.select("feed_seq", "batch_id", "trip_id", REASON_COLUMN)


def stream_window_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift from the saved baseline in column means and category frequencies."""
    inputs = QueryInputs(spark, data_dir)
    job = WeeklyDriftJob(new_scratch_folder(spark), inputs.saved_baseline(), DEFAULTS)
    return job.catch_up(inputs.stream("trips_raw")).result()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with the saved ridge model and return one log row per request ID."""
    inputs = QueryInputs(spark, data_dir)
    job = RequestScoringJob(
        new_scratch_folder(spark), inputs.deployed_model(), DEFAULTS
    )
    log_df = job.catch_up(inputs.stream("trip_requests")).result()
    return log_df.select(
        "request_id",
        "request_seq",
        "predicted_at_utc",
        PREDICTION,
        "distance_km",
        "weather_imputed",
    )


def stream_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed writes into a table of the latest prediction for each request ID."""
    writes_df = QueryInputs(spark, data_dir).stream("prediction_writes")
    latest_df = PredictionUpsert(new_scratch_folder(spark)).catch_up(writes_df).result()
    return latest_df.select(
        "request_id",
        "write_seq",
        "predicted_at_utc",
        "pickup_datetime",
        "model_version",
        PREDICTION,
        "weather_condition",
    )


def stream_predictions_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of the predictions served by each model version."""
    writes_df = QueryInputs(spark, data_dir).stream("prediction_writes")
    return PredictionsServed(new_scratch_folder(spark)).catch_up(writes_df).result()


def _run_feedback_join(spark: SparkSession, data_dir: str) -> FeedbackJoin:
    sources = map(
        QueryInputs(spark, data_dir).stream, ("prediction_writes", "feedback_events")
    )
    return FeedbackJoin(new_scratch_folder(spark), DEFAULTS).catch_up(*sources)


def unmatched_feedback_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback events that are invalid or match no write in the preceding 24 hours."""
    return _run_feedback_join(spark, data_dir).report_counts()


def stream_feedback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each streamed write to the latest feedback from the following 24 hours."""
    joined_df = _run_feedback_join(spark, data_dir).result()
    return joined_df.select(
        "write_seq",
        "request_id",
        PREDICTION,
        "feedback_seq",
        "feedback_at_utc",
        "actual_duration_min",
        "absolute_error_min",
    )


def stream_live_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live error signal after merging streamed predictions and feedback into the log."""
    inputs = QueryInputs(spark, data_dir)
    job = LiveErrorJob(
        new_scratch_folder(spark), inputs.table("prediction_log"), DEFAULTS
    )
    return job.catch_up(
        *map(inputs.stream, ("prediction_writes", "feedback_events"))
    ).result()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by endpoint and status (1-minute window, 15-second slide)."""
    requests_df = QueryInputs(spark, data_dir).stream("http_calls")
    return RequestRate(new_scratch_folder(spark)).catch_up(requests_df).result()


def stream_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 and p99 latency per endpoint (5-minute window, 15-second slide)."""
    requests_df = QueryInputs(spark, data_dir).stream("http_calls")
    return LatencyQuantiles(new_scratch_folder(spark)).catch_up(requests_df).result()


def stream_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p90 prediction error (5-minute window, 15-second slide)."""
    log_df = QueryInputs(spark, data_dir).stream("prediction_log")
    return ErrorQuantiles(new_scratch_folder(spark)).catch_up(log_df).result()
