"""Join predictions to the feedback events that later report their actual durations.

Clients choose their own ``request_id``, so both writes and feedback can be heavily skewed on that
key. To avoid a many-to-many join, these functions either deduplicate each side to one row per ID
first or use an as-of join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tripgauge.models.regressor import PREDICTION
from tripgauge.operators.keyed import get_latest_per_key
from tripgauge.operators.lookups import lookup_join
from tripgauge.operators.ordering import best_as_of
from tripgauge.settings import ServingSettings
from tripgauge.sources.schemas import PREDICTION_FIELDS, PREDICTION_LOG

ACTUAL_DURATION = "actual_duration_min"
WRITE_ORDER = ("predicted_at_utc", "write_seq")
FEEDBACK_ORDER = ("feedback_at_utc", "feedback_seq")


def absolute_error() -> Column:
    return F.abs(col(PREDICTION) - col(ACTUAL_DURATION))


def is_valid_feedback(settings: ServingSettings) -> Column:
    """Check that feedback has a non-empty request ID and an in-range duration. Never null."""
    in_range = (col(ACTUAL_DURATION) > 0) & (
        col(ACTUAL_DURATION) <= settings.max_actual_min
    )
    return coalesce((col("request_id") != "") & in_range, lit(False))


def merge_log(
    log_df: DataFrame,
    writes_df: DataFrame,
    feedback_df: DataFrame,
    settings: ServingSettings,
) -> DataFrame:
    """Upsert writes and feedback into the prediction log and compute ``absolute_error_min``.

    The latest write for a request ID replaces its row and clears the stored feedback. The latest
    valid feedback is then applied, unless it predates the prediction. The merge is idempotent.
    The log is joined only once, against one row of changes per ID.
    """
    latest_writes_df = get_latest_per_key(writes_df, ["request_id"], WRITE_ORDER)
    latest_feedback_df = get_latest_per_key(
        feedback_df.filter(is_valid_feedback(settings)), ["request_id"], FEEDBACK_ORDER
    ).select("request_id", struct(ACTUAL_DURATION, "feedback_at_utc").alias("reported"))
    changes_df = latest_writes_df.join(latest_feedback_df, "request_id", "full")

    has_write = isnotnull("write_seq")
    retained_df = (
        log_df.select(PREDICTION_LOG.names)
        .join(
            changes_df.select("request_id", "write_seq", "reported"),
            "request_id",
            "left",
        )
        .filter(~has_write)
    )
    merged_df = retained_df.unionByName(
        changes_df.filter(has_write), allowMissingColumns=True
    )

    feedback_applies = col("reported.feedback_at_utc") >= col("predicted_at_utc")
    feedback_columns = [
        when(feedback_applies, col("reported")[name]).otherwise(col(name)).alias(name)
        for name in (ACTUAL_DURATION, "feedback_at_utc")
    ]
    return merged_df.select(*PREDICTION_FIELDS, *feedback_columns).select(
        *PREDICTION_FIELDS,
        ACTUAL_DURATION,
        absolute_error().alias("absolute_error_min"),
        "feedback_at_utc",
    )


def get_unusable_feedback(
    feedback_df: DataFrame, log_df: DataFrame, settings: ServingSettings
) -> DataFrame:
    """Return unusable feedback, with ``problem`` as ``invalid`` or ``unknown`` (ID not in the log)."""
    deduped_df = feedback_df.distinct()
    is_valid = is_valid_feedback(settings)
    unknown_ids_df = _get_feedback_request_ids(feedback_df, settings).join(
        log_df, "request_id", "left_anti"
    )
    unknown_df = lookup_join(
        deduped_df.filter(is_valid), unknown_ids_df, "request_id", "left_semi"
    )
    return (
        deduped_df.filter(~is_valid)
        .unionByName(unknown_df)
        .withColumn("problem", when(is_valid, "unknown").otherwise("invalid"))
    )


def _get_feedback_request_ids(
    feedback_df: DataFrame, settings: ServingSettings
) -> DataFrame:
    return (
        feedback_df.filter(is_valid_feedback(settings)).select("request_id").distinct()
    )


def build_feedback_responses(
    feedback_df: DataFrame,
    log_df: DataFrame,
    writes_df: DataFrame,
    settings: ServingSettings,
) -> DataFrame:
    """Classify each feedback event as ``invalid``, ``unknown`` or ``recorded``.

    Feedback is recorded against the latest write as of the feedback time, falling back to the log
    row if it was predicted by then. Predictions whose ID has no valid feedback are filtered out
    before sorting.
    """
    columns = ["request_id", "predicted_at_utc", PREDICTION]
    predictions_df = writes_df.select(*columns, "write_seq").unionByName(
        log_df.select(columns), allowMissingColumns=True
    )
    candidates_df = lookup_join(
        predictions_df,
        _get_feedback_request_ids(feedback_df, settings),
        "request_id",
        "left_semi",
    )
    joined_df = best_as_of(
        feedback_df.distinct(),
        candidates_df.withColumn("is_write", isnotnull("write_seq")),
        key="request_id",
        probe_id="feedback_seq",
        probe_time="feedback_at_utc",
        candidate_time="predicted_at_utc",
        fields=["is_write", *WRITE_ORDER, PREDICTION],
        name="in_force",
    )
    is_valid = is_valid_feedback(settings)
    outcome = (
        when(~is_valid, "invalid")
        .when(isnull("in_force"), "unknown")
        .otherwise("recorded")
    )
    return joined_df.withColumn(
        PREDICTION, when(is_valid, col("in_force")[PREDICTION])
    ).select(
        "feedback_seq",
        "request_id",
        outcome.alias("outcome"),
        PREDICTION,
        absolute_error().alias("absolute_error_min"),
    )


def with_latest_feedback(
    writes_df: DataFrame, feedback_df: DataFrame, settings: ServingSettings
) -> DataFrame:
    """Left join each write to the latest valid feedback for its ID within the feedback window."""
    fields = [*FEEDBACK_ORDER, ACTUAL_DURATION]
    joined_df = best_as_of(
        writes_df,
        feedback_df.filter(is_valid_feedback(settings)),
        key="request_id",
        probe_id="write_seq",
        probe_time=col("predicted_at_utc")
        + timedelta(hours=settings.feedback_wait_hours),
        candidate_time="feedback_at_utc",
        fields=fields,
        name="report",
    )
    feedback = when(
        col("report.feedback_at_utc") >= col("predicted_at_utc"), col("report")
    )
    return (
        joined_df.withColumns({name: feedback[name] for name in fields})
        .withColumn("absolute_error_min", absolute_error())
        .drop("report")
    )


def with_match_flag(
    feedback_df: DataFrame, writes_df: DataFrame, settings: ServingSettings
) -> DataFrame:
    """Flag valid feedback as ``matched`` if it falls within the feedback window of a write."""
    joined_df = best_as_of(
        feedback_df,
        writes_df,
        key="request_id",
        probe_id="feedback_seq",
        probe_time="feedback_at_utc",
        candidate_time="predicted_at_utc",
        fields=["predicted_at_utc"],
        name="write",
    )
    deadline = col("write.predicted_at_utc") + timedelta(
        hours=settings.feedback_wait_hours
    )
    in_window = coalesce(col("feedback_at_utc") <= deadline, lit(False))
    return joined_df.withColumn(
        "matched", is_valid_feedback(settings) & in_window
    ).drop("write")
