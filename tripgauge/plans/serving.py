"""Batch-score prediction requests and update the stored prediction log."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tripgauge.concurrency import spread
from tripgauge.errors import TripgaugeError
from tripgauge.models.registry import DurationModel
from tripgauge.operators.summaries import collect_records
from tripgauge.plans.reports import write_report
from tripgauge.serving.feedback import merge_log, get_unusable_feedback
from tripgauge.serving.requests import accepted_trips, call_errors, check_calls
from tripgauge.serving.scoring import RESPONSE_COLUMNS, answers, to_log_entries
from tripgauge.settings import Settings
from tripgauge.sources.folders import Folder, Version
from tripgauge.sources.schemas import PREDICTION_WRITES
from tripgauge.sources.scratch import staged
from tripgauge.sources.tables import read_table
from tripgauge.streaming.predictions import get_scoring_log_table

log = logging.getLogger(__name__)

RESPONSES, REJECTED = "responses", "rejected"
MERGED_LOG = "prediction_log"
UNUSABLE_FEEDBACK = "unusable_feedback"


def score_calls(
    calls: DataFrame,
    model: DurationModel,
    output: Folder,
    log_folder: Folder,
    settings: Settings,
) -> Version:
    """Publish the responses and the rejected calls, then log the predictions.

    Each trip is scored once. Responses are committed first, so that callers still receive them
    if writing to the prediction log fails.
    """
    with (
        staged(check_calls(spread(calls), settings)) as checked_calls,
        staged(
            answers(accepted_trips(checked_calls), model, settings.serving)
        ) as predictions,
    ):
        with output.publish() as version:
            responses = predictions.select(*RESPONSE_COLUMNS)
            version.write_tables(
                {RESPONSES: responses, REJECTED: call_errors(checked_calls)}
            )
        try:
            log_table = get_scoring_log_table(log_folder)
            log_table.apply(log_table.updates(), to_log_entries(predictions))
        except (OSError, Py4JJavaError, PySparkException, TripgaugeError):
            log.exception(
                "the responses in %s stand, but they could not be logged", version
            )
    return version


def read_prediction_writes(folder: Folder) -> DataFrame:
    """Read new predictions from the ``score_calls`` log, or else from a plain table of writes."""
    log_table = get_scoring_log_table(folder)
    if log_table.updates():
        return log_table.read().withColumnRenamed("request_seq", "write_seq")
    return read_table(folder.spark, folder.path, PREDICTION_WRITES)


def update_prediction_log(
    existing_log: DataFrame,
    writes: DataFrame,
    feedback: DataFrame,
    output: Folder,
    settings: Settings,
) -> Version:
    """Merge new predictions and feedback into the log, and publish it with unusable feedback."""
    limits = settings.serving
    with output.publish() as version:
        merged_log = version.write_table(
            MERGED_LOG, merge_log(existing_log, writes, feedback, limits)
        )
        unusable_df = version.write_table(
            UNUSABLE_FEEDBACK, get_unusable_feedback(feedback, merged_log, limits)
        )
        problem_counts = collect_records(
            unusable_df.groupBy("problem").count().orderBy("problem")
        )
        write_report(version, "merge_report", unusable_feedback=problem_counts)
    return version
