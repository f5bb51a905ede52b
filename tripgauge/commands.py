"""Job entry points. Each command reads its inputs, runs the job and logs the result.

Where a table path is expected, the output folder of the job that publishes the table may be passed
instead, in which case its latest version is read. Command docstrings are also the CLI help text.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripgauge.datasets.splits import SPLIT_COLUMN, TEST, TRAIN, VAL, select_split
from tripgauge.drift.baseline import Baseline
from tripgauge.errors import CheckFailedError, SettingsError
from tripgauge.features.state import FEATURES, FeatureState
from tripgauge.features.stateless import holiday_dates
from tripgauge.features.zones import collect_zones
from tripgauge.models.registry import DurationModel
from tripgauge.models.runs import TOLERANCE
from tripgauge.operators.summaries import collect_records
from tripgauge.plans import ingestion, monitoring, preparation, serving, training
from tripgauge.plans.rebuild import Rebuild, Sources
from tripgauge.queries.catalog import discover_queries
from tripgauge.settings import Settings
from tripgauge.sources import schemas
from tripgauge.sources.folders import Folder, Version
from tripgauge.sources.tables import (
    read_with_inferred_schema,
    read_stream,
    read_table,
    require_columns,
)
from tripgauge.streaming.job import StreamJob
from tripgauge.streaming.outcomes import FeedbackJoin, LiveErrorJob
from tripgauge.streaming.predictions import (
    PredictionsServed,
    PredictionUpsert,
    RequestScoringJob,
)
from tripgauge.streaming.trips import BatchValidationJob, WeeklyDriftJob
from tripgauge.streaming.windows import ErrorQuantiles, LatencyQuantiles, RequestRate

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@dataclass(frozen=True)
class Context:
    """The Spark session and settings for a command, with helpers for loading its inputs."""

    spark: SparkSession
    settings: Settings

    def folder(self, path: str) -> Folder:
        return Folder(self.spark, path)

    def newest(self, path: str, version_number: int | None = None) -> Version:
        return self.folder(path).published(version_number)

    def locate(self, path: str, table_name: str) -> str:
        """Return the table's path in the latest version under ``path``, or ``path`` if unversioned."""
        version = next(self.folder(path).versions(), None)
        return path if version is None else (version / table_name).path

    def table(self, path: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, path, schema)

    def validated(self, path: str, table_name: str) -> DataFrame:
        table_path = self.locate(path, table_name)
        return read_table(
            self.spark, table_path, schemas.TRIPS_VALIDATED, keep_others=True
        )

    def splits(self, path: str) -> DataFrame:
        trips_df = self.validated(path, preparation.SPLIT_TRIPS)
        require_columns(trips_df, [SPLIT_COLUMN], path)
        return trips_df

    def model(
        self, registry: str, version_number: int | None, holidays: str | None
    ) -> DurationModel:
        """Load a registered model, overriding its saved holiday calendar if ``holidays`` is given."""
        model = DurationModel.load(self.newest(registry, version_number))
        if holidays is None:
            return model
        dates = holiday_dates(self.table(holidays, schemas.HOLIDAYS))
        return dataclasses.replace(
            model, state=dataclasses.replace(model.state, holidays=dates)
        )

    def run_stream(self, job: StreamJob, *sources: tuple[str, StructType]) -> None:
        config = self.settings.streaming
        streams = [
            read_stream(self.spark, *source, config.files_per_trigger)
            for source in sources
        ]
        if config.trigger_every:
            job.start(*streams, every=config.trigger_every).awaitTermination()
        else:
            job.catch_up(*streams)


@command
def validate(run: Context, *, trips: str, output: str) -> None:
    """Validate an entire raw feed and publish it if it passes the quality gates."""
    ingestion.validate_feed(
        run.table(trips, schemas.TRIPS_RAW), run.folder(output), run.settings
    )


@command
def admit(
    run: Context, *, trips: str, output: str, baseline: str | None = None
) -> None:
    """Validate each batch of a raw feed independently and publish those that pass.

    The drift gate is skipped if no baseline has been published.
    """
    baseline_version = next(run.folder(baseline).versions(), None) if baseline else None
    if baseline_version is None:
        log.warning("there is no baseline profile, so the drift gate is skipped")
    raw_df = run.table(trips, schemas.TRIPS_RAW)
    baseline_profile = baseline_version and Baseline.load(baseline_version)
    version = ingestion.admit_batches(
        raw_df, baseline_profile, run.folder(output), run.settings
    )
    for row in collect_records(
        version.read_table(ingestion.OUTCOMES).groupBy("outcome").count()
    ):
        log.info("%(outcome)s: %(count)d batches", row)


@command
def split(run: Context, *, trips: str, output: str, admitted: bool = False) -> None:
    """Split validated trips into train, val and test sets by pickup time.

    With --admitted, TRIPS is the output of the admit command, and admitted trips are deduplicated.
    """
    if admitted:
        validated_df = ingestion.admitted_trips(run.folder(trips))
    else:
        validated_df = run.validated(trips, ingestion.VALIDATED)
    preparation.publish_splits(validated_df, run.folder(output), run.settings)


@command
def features(
    run: Context,
    *,
    splits: str,
    holidays: str,
    output: str,
    state: str | None = None,
    zones: str | None = None,
) -> None:
    """Fit the feature state on the train split and publish it with the features for all splits.

    If STATE is given, the feature state is also published there separately. ZONES is a table of
    precomputed zone centroids to use instead of fitting them.
    """
    dates = holiday_dates(run.table(holidays, schemas.HOLIDAYS))
    centroids = collect_zones(run.table(zones, schemas.ZONE_CENTRES)) if zones else None
    version = preparation.publish_features(
        run.splits(splits), dates, run.folder(output), run.settings, centroids
    )
    if state:
        with run.folder(state).publish() as state_version:
            FeatureState.load(version).save(state_version)


@command
def transform(run: Context, *, trips: str, state: str, output: str) -> None:
    """Apply a saved feature state to trips and publish the features with the other input columns."""
    feature_state = FeatureState.load(run.newest(state))
    trips_df = read_with_inferred_schema(run.spark, trips)
    features_df = feature_state.transform(
        trips_df, [name for name in trips_df.columns if name not in FEATURES]
    )
    with run.folder(output).publish() as version:
        version.write_table(preparation.FEATURE_TABLE, features_df)


@command
def profile(run: Context, *, splits: str, output: str) -> None:
    """Publish the train split's profile as the baseline for drift checks."""
    train_df = select_split(run.splits(splits), TRAIN)
    preparation.publish_profile(train_df, run.folder(output), run.settings)


@command
def train(run: Context, *, features: str, output: str, registry: str) -> None:
    """Tune each candidate model, record its run, and register the best model on the val split."""
    folders = run.newest(features), run.folder(output), run.folder(registry)
    selected = training.train_models(*folders, run.settings).selected
    log.info("selected %s (run %s)", selected.model_type, selected.run_id)


@command
def reproduce(
    run: Context,
    *,
    trainings: str,
    features: str,
    output: str,
    run_id: str | None = None,
    tolerance: float = TOLERANCE,
) -> None:
    """Refit a recorded run (default: the latest selected run) and fail if its metrics differ."""
    record = training.find_run(run.folder(trainings), run_id)
    features_df = training.read_features(run.newest(features))
    if not training.reproduce_run(
        record, features_df, run.folder(output), tolerance
    ).reproduced:
        raise CheckFailedError(
            f"run {record['run_id']} differs by more than {tolerance}"
        )


@command
def retrain(
    run: Context, *, archive: str, trips: str, registry: str, output: str
) -> None:
    """Retrain the deployed model on the archive plus new trips from a raw feed, and register it."""
    input_dfs = run.validated(archive, training.POOL), run.table(
        trips, schemas.TRIPS_RAW
    )
    metrics_df = training.retrain(
        *input_dfs, run.folder(output), run.folder(registry), run.settings
    )
    for row in collect_records(metrics_df):
        log.info(
            "%(model_role)s model on %(split_name)s: mean error %(mae).3f min", row
        )


@command
def score(
    run: Context,
    *,
    requests: str,
    registry: str,
    output: str,
    prediction_log: str,
    model_version: int | None = None,
    holidays: str | None = None,
) -> None:
    """Score a table of requests, by default with the latest model, and log the predictions."""
    model = run.model(registry, model_version, holidays)
    requests_df = run.table(requests, schemas.TRIP_REQUESTS)
    serving.score_calls(
        requests_df, model, run.folder(output), run.folder(prediction_log), run.settings
    )


@command
def merge_log(
    run: Context,
    *,
    writes: str,
    feedback: str,
    output: str,
    prediction_log: str | None = None,
) -> None:
    """Merge new predictions and feedback into the prediction log and publish it.

    WRITES may be the log written by the score command. Without PREDICTION_LOG, the log starts empty.
    """
    writes_df = serving.read_prediction_writes(run.folder(writes))
    if prediction_log is None:
        log_df = run.spark.createDataFrame([], schemas.PREDICTION_LOG)
    else:
        log_df = run.table(
            run.locate(prediction_log, serving.MERGED_LOG), schemas.PREDICTION_LOG
        )
    feedback_df = run.table(feedback, schemas.FEEDBACK_EVENTS)
    serving.update_prediction_log(
        log_df, writes_df, feedback_df, run.folder(output), run.settings
    )


@command
def drift(
    run: Context,
    *,
    splits: str,
    registry: str,
    baseline: str,
    output: str,
    trips: str | None = None,
    reference_split: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    model_version: int | None = None,
    holidays: str | None = None,
) -> None:
    """Publish a report of performance and feature drift.

    By default, each batch of the raw feed TRIPS is compared with the test split; without TRIPS, the
    test split is compared with val. SINCE and UNTIL filter the current trips by pickup time.
    """
    artifacts = run.model(registry, model_version, holidays), Baseline.load(
        run.newest(baseline)
    )
    splits_df = run.splits(splits)
    if trips:
        windows = monitoring.delivery_windows(
            run.table(trips, schemas.TRIPS_RAW), run.settings
        )
    else:
        windows = monitoring.single_window(select_split(splits_df, TEST))
    reference = select_split(splits_df, reference_split or (TEST if trips else VAL))
    current = monitoring.in_period(windows, since, until)
    monitoring.publish_drift_report(
        current, reference, *artifacts, run.folder(output), run.settings
    )


@command
def decide(
    run: Context, *, report: str, output: str, prediction_log: str | None = None
) -> None:
    """Publish a decision (observe or retrain) for each window of the latest drift report."""
    log_path = prediction_log and run.locate(prediction_log, serving.MERGED_LOG)
    version = monitoring.publish_decision(
        run.newest(report), log_path, run.folder(output), run.settings
    )
    for row in collect_records(
        version.read_table(monitoring.DECISIONS).groupBy("decision").count()
    ):
        log.info("%(decision)s: %(count)d windows", row)


@command
def rebuild(
    run: Context,
    *,
    trips: str,
    holidays: str,
    output: str,
    prediction_log: str | None = None,
) -> None:
    """Run all stages from raw feed to retraining decision, skipping those that are up to date."""
    log_path = prediction_log and run.locate(prediction_log, serving.MERGED_LOG)
    summary = Rebuild(
        Sources(trips, holidays, log_path), run.folder(output), run.settings
    ).run()
    if not summary["gates_passed"]:
        raise CheckFailedError("the feed failed a gate, so no later stage was run")
    log.info(
        "%(best_model)s, test error %(best_test_mae).3f min: %(decision)s", summary
    )


@command
def query(run: Context, *, name: str, tables: str, output: str | None = None) -> None:
    """Run a predefined query on a folder of tables and show or write the result."""
    queries = discover_queries()
    if name not in queries:
        raise SettingsError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](run.spark, tables)
    if output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output)


@command
def stream_validate(run: Context, *, trips: str, baseline: str, output: str) -> None:
    """Validate trip batches as they arrive, admitting or rejecting each one."""
    job = BatchValidationJob(
        run.folder(output), Baseline.load(run.newest(baseline)), run.settings
    )
    run.run_stream(job, (trips, schemas.TRIPS_RAW))


@command
def stream_drift(run: Context, *, trips: str, baseline: str, output: str) -> None:
    """Compute weekly drift of incoming trips against the baseline."""
    job = WeeklyDriftJob(
        run.folder(output), Baseline.load(run.newest(baseline)), run.settings
    )
    run.run_stream(job, (trips, schemas.TRIPS_RAW))


@command
def stream_score(
    run: Context,
    *,
    requests: str,
    registry: str,
    output: str,
    holidays: str | None = None,
) -> None:
    """Score prediction requests as they arrive, using the latest model as of startup."""
    job = RequestScoringJob(
        run.folder(output), run.model(registry, None, holidays), run.settings
    )
    run.run_stream(job, (requests, schemas.TRIP_REQUESTS))


@command
def stream_upsert(run: Context, *, writes: str, output: str) -> None:
    """Upsert predictions, keeping the latest one per request ID."""
    run.run_stream(
        PredictionUpsert(run.folder(output)), (writes, schemas.PREDICTION_WRITES)
    )


@command
def stream_served(run: Context, *, writes: str, output: str) -> None:
    """Maintain running totals of predictions per model version."""
    run.run_stream(
        PredictionsServed(run.folder(output)), (writes, schemas.PREDICTION_WRITES)
    )


@command
def stream_feedback(run: Context, *, writes: str, feedback: str, output: str) -> None:
    """Join predictions with their feedback events."""
    job = FeedbackJoin(run.folder(output), run.settings)
    run.run_stream(
        job, (writes, schemas.PREDICTION_WRITES), (feedback, schemas.FEEDBACK_EVENTS)
    )
    if job.reports.updates():
        log.info(
            "%d reports match no write", job.report_counts().first().unmatched_reports
        )


@command
def stream_live_error(
    run: Context, *, prediction_log: str, writes: str, feedback: str, output: str
) -> None:
    """Update the live error signal as predictions and feedback arrive."""
    log_df = run.table(
        run.locate(prediction_log, serving.MERGED_LOG), schemas.PREDICTION_LOG
    )
    job = LiveErrorJob(run.folder(output), log_df, run.settings)
    run.run_stream(
        job, (writes, schemas.PREDICTION_WRITES), (feedback, schemas.FEEDBACK_EVENTS)
    )


@command
def stream_rate(run: Context, *, calls: str, output: str) -> None:
    """Track requests per second over a one-minute sliding window."""
    run.run_stream(RequestRate(run.folder(output)), (calls, schemas.HTTP_CALLS))


@command
def stream_latency(run: Context, *, calls: str, output: str) -> None:
    """Track p95 and p99 latency over a five-minute sliding window."""
    run.run_stream(LatencyQuantiles(run.folder(output)), (calls, schemas.HTTP_CALLS))


@command
def stream_errors(run: Context, *, prediction_log: str, output: str) -> None:
    """Track median and p90 prediction error over a five-minute sliding window."""
    run.run_stream(
        ErrorQuantiles(run.folder(output)), (prediction_log, schemas.PREDICTION_LOG)
    )
