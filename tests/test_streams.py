"""Streaming results must not depend on micro-batch boundaries, arrival order or restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.builders import (
    noon_plus,
    index_by_key,
    make_prediction,
    report,
    write_tables,
)
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.running import run_queries_concurrently
from tripgauge.errors import IncompatibleInputError, MissingInputError
from tripgauge.operators.summaries import from_records
from tripgauge.queries import serving, streams, streams_sql
from tripgauge.queries.inputs import QueryInputs
from tripgauge.queries.monitoring_sql import LIVE_ERROR_SIGNAL
from tripgauge.queries.serving_sql import MERGE_PREDICTION_LOG
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import (
    FEEDBACK_EVENTS,
    PREDICTION_LOG,
    PREDICTION_WRITES,
    TABLE_SCHEMAS,
)
from tripgauge.sources.tables import read_stream
from tripgauge.streaming.outcomes import FeedbackJoin, LiveErrorJob
from tripgauge.streaming.predictions import (
    PredictionsServed,
    PredictionUpsert,
    RequestScoringJob,
)
from tripgauge.streaming.tables import VersionedTable
from tripgauge.streaming.trips import BatchValidationJob, WeeklyDriftJob
from tripgauge.streaming.windows import ErrorQuantiles, LatencyQuantiles, RequestRate

NUM_MICRO_BATCHES = 3


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Run a job on out-of-order micro-batches, injecting one mid-batch failure and restarting."""

    def create_source(data_dir: str, name: str):
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        source_dir = tmp_path / name
        if "batch_id" in table.column_names:
            file_ids = table["batch_id"].to_numpy() % NUM_MICRO_BATCHES
        else:
            file_ids = np.random.default_rng(len(name)).integers(
                NUM_MICRO_BATCHES, size=len(table)
            )
        source_dir.mkdir()
        for file_id in range(NUM_MICRO_BATCHES):
            pq.write_table(
                table.filter(file_ids == file_id), source_dir / f"{file_id}.parquet"
            )
        return read_stream(
            spark, str(source_dir), TABLE_SCHEMAS[name], files_per_trigger=1
        )

    original_apply = VersionedTable.apply
    failures = []

    def apply_and_fail_once(table, batch_id, df):
        original_apply(table, batch_id, df)
        if batch_id == 1 and not failures:
            failures.append(table)
            raise ConnectionError("simulated loss of the cluster")

    def run(job, data_dir: str, *table_names: str):
        sources = [create_source(data_dir, name) for name in table_names]
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "apply", apply_and_fail_once)
            with pytest.raises(StreamingQueryException, match="simulated"):
                job.catch_up(*sources)
        return job.catch_up(*sources)

    return run


def assert_matches_sql(result, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (RequestRate, "http_calls", streams_sql.STREAM_REQUEST_RATE),
        (LatencyQuantiles, "http_calls", streams_sql.STREAM_LATENCY_QUANTILES),
        (ErrorQuantiles, "prediction_log", streams_sql.STREAM_ERROR_QUANTILES),
        (PredictionUpsert, "prediction_writes", streams_sql.STREAM_PREDICTION_UPSERT),
        (PredictionsServed, "prediction_writes", streams_sql.STREAM_PREDICTIONS_SERVED),
    ],
    ids=["rate", "latency", "error", "upsert", "served"],
)
def test_single_source_streams(run_roughly, folder, awkward_dir, job, table, statement):
    assert_matches_sql(
        run_roughly(job(folder), awkward_dir, table).result(), statement, awkward_dir
    )


def test_each_batch_is_validated_exactly_once(
    run_roughly, folder, inputs, medium_dir, baseline
):
    job = run_roughly(
        BatchValidationJob(folder, baseline, DEFAULTS), medium_dir, "trips_raw"
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_VALIDATE_TRIPS, medium_dir)
    batch_ids_df = inputs.table("trips_raw").select("batch_id").distinct()
    assert_same_rows(job.outcomes.read().select("batch_id"), batch_ids_df)


def test_weekly_drift_aggregates_across_batches(
    run_roughly, folder, medium_dir, baseline
):
    job = run_roughly(
        WeeklyDriftJob(folder, baseline, DEFAULTS), medium_dir, "trips_raw"
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_WINDOW_DRIFT, medium_dir)


def test_feedback_join_handles_out_of_order_events(run_roughly, folder, awkward_dir):
    job = FeedbackJoin(folder, DEFAULTS)
    run_roughly(job, awkward_dir, "prediction_writes", "feedback_events")
    assert_matches_sql(job.result(), streams_sql.STREAM_FEEDBACK_JOIN, awkward_dir)
    assert_matches_sql(
        job.report_counts(), streams_sql.UNMATCHED_FEEDBACK_COUNT, awkward_dir
    )


def test_streamed_log_matches_batch_merge(spark, run_roughly, folder, awkward_dir):
    job = LiveErrorJob(
        folder, QueryInputs(spark, awkward_dir).table("prediction_log"), DEFAULTS
    )
    run_roughly(job, awkward_dir, "feedback_events", "prediction_writes")
    assert_matches_sql(job.log(), MERGE_PREDICTION_LOG, awkward_dir)
    assert_matches_sql(job.result(), streams_sql.STREAM_LIVE_ERROR, awkward_dir)
    assert job.signals.read().count() == NUM_MICRO_BATCHES


def test_live_error_falls_back_to_older_feedback_when_newer_is_cleared(spark, folder):
    def make_labelled(request_id: str, error: float, hour: int) -> dict:
        return make_prediction(
            request_id,
            actual_duration_min=10 + error,
            feedback_at_utc=noon_plus(hours=hour),
        )

    initial_log = [
        make_labelled("old", 1, 1),
        make_labelled("mid", 2, 2),
        make_labelled("new", 4, 3),
        make_prediction("open"),
    ]
    settings = DEFAULTS.updated(decision={"live_min_rows": 1, "live_max_rows": 2})
    job = LiveErrorJob(
        folder, from_records(spark, initial_log, PREDICTION_LOG), settings
    )
    steps = [
        ([], [], (2 + 4) / 2),
        ([], [report(1, "open", 18.0, noon_plus(hours=4))], (4 + 8) / 2),
        (
            [make_prediction("new", when=noon_plus(hours=5), write_seq=1)],
            [],
            (2 + 8) / 2,
        ),
        ([], [report(2, "mid", 26.0, noon_plus(minutes=1))], (1 + 8) / 2),
    ]
    for batch_id, (writes, feedback, expected_mae) in enumerate(steps):
        batch_df = from_records(spark, writes, PREDICTION_WRITES).unionByName(
            from_records(spark, feedback, FEEDBACK_EVENTS), allowMissingColumns=True
        )
        job.process(batch_df, batch_id)
        assert job.result().first().live_mae == expected_mae


def test_log_keeps_latest_prediction_per_request_id(
    spark, run_roughly, folder, inputs, medium_dir, model
):
    job = run_roughly(
        RequestScoringJob(folder, model, DEFAULTS), medium_dir, "trip_requests"
    )
    single_run_df = streams.stream_score_requests(spark, medium_dir)
    assert_same_rows(job.result().select(single_run_df.columns), single_run_df)

    predicted_at = col("received_at_utc").alias("predicted_at_utc")
    timestamps_df = inputs.table("trip_requests").select("request_seq", predicted_at)
    responses_df = serving.score_requests(spark, medium_dir).join(
        timestamps_df, "request_seq"
    )
    ordered_df = responses_df.select(single_run_df.columns).orderBy(
        "predicted_at_utc", "request_seq"
    )
    assert index_by_key(single_run_df, "request_id") == {
        row.request_id: row for row in ordered_df.collect()
    }
    errors_df = serving.validate_requests(spark, medium_dir)
    assert_same_rows(job.rejected.read().select(errors_df.columns), errors_df)


def test_source_directory_must_exist_but_may_be_empty(spark, folder, tmp_path):
    source_dir = tmp_path / "inbox"
    schema = TABLE_SCHEMAS["http_calls"]
    with pytest.raises(MissingInputError):
        read_stream(spark, str(source_dir), schema)
    source_dir.mkdir()
    job = RequestRate(folder).catch_up(read_stream(spark, str(source_dir), schema))
    assert (job.windows.updates(), job.result().count()) == (0, 0)
    write_tables(
        source_dir,
        http_calls=[
            {"called_at_utc": noon_plus(), "endpoint": "/", "status_code": 200}
        ],
    )
    assert (
        job.catch_up(read_stream(spark, str(source_dir), schema)).result().count() == 4
    )


def test_streams_handle_empty_sources(
    spark, folder, inputs, medium_dir, baseline, model
):
    def run_without_input(job, *table_names: str):
        source_dir = Path(f"{job.output}-inbox")
        source_dir.mkdir(parents=True)
        sources = [
            read_stream(spark, str(source_dir), TABLE_SCHEMAS[name])
            for name in table_names
        ]
        return job.catch_up(*sources).result()

    event_tables = ("prediction_writes", "feedback_events")
    join_job = FeedbackJoin(folder / "joined", DEFAULTS)
    live_error_job = LiveErrorJob(
        folder / "live", inputs.table("prediction_log"), DEFAULTS
    )
    tables_by_job = {
        join_job: event_tables,
        live_error_job: event_tables,
        BatchValidationJob(folder / "validation", baseline, DEFAULTS): ["trips_raw"],
        WeeklyDriftJob(folder / "drift", baseline, DEFAULTS): ["trips_raw"],
        RequestScoringJob(folder / "scoring", model, DEFAULTS): ["trip_requests"],
        PredictionUpsert(folder / "upsert"): event_tables[:1],
        PredictionsServed(folder / "served"): event_tables[:1],
        ErrorQuantiles(folder / "errors"): ["prediction_log"],
    }
    results = run_queries_concurrently(
        {
            job: partial(run_without_input, job, *names)
            for job, names in tables_by_job.items()
        }
    )
    assert_same_rows(
        results.pop(live_error_job).result(), run_sql(LIVE_ERROR_SIGNAL, medium_dir)
    )
    assert [len(result.result()) for result in results.values()] == [0] * 7
    assert join_job.report_counts().collect() == [(0, 0, 0)]


def test_resuming_without_checkpoint_raises(spark, inputs, folder):
    job = PredictionUpsert(folder)
    job.process(
        from_records(spark, [make_prediction("a", write_seq=1)], PREDICTION_WRITES), 0
    )
    with pytest.raises(IncompatibleInputError, match="no checkpoint"):
        job.catch_up(inputs.stream("prediction_writes"))


def test_micro_batch_without_labelled_rows_is_noop(spark, folder):
    labelled = make_prediction(
        "a", actual_duration_min=12.0, feedback_at_utc=noon_plus()
    )
    job = ErrorQuantiles(folder)
    for batch_id, records in enumerate([[], [labelled], [make_prediction("b")]]):
        job.process(job.prepare(from_records(spark, records, PREDICTION_LOG)), batch_id)
    assert [row.labelled for row in job.result().collect()] == [1] * 20


def test_repeated_upserts_leave_one_row_per_key_readable_without_shuffle(spark, folder):
    table = VersionedTable(folder, ["id"], partition="id div 4")
    with pytest.raises(MissingInputError):
        table.read()
    for batch_id in range(20):
        table.apply(
            batch_id,
            spark.range(batch_id, batch_id + 3).withColumn("by", lit(batch_id)),
        )
    table.apply(19, spark.range(99).withColumn("by", lit(-1)))

    def expected_rows(last_batch_id: int) -> list[tuple]:
        return [(key, min(key, last_batch_id)) for key in range(last_batch_id + 3)]

    assert sorted(table.read(after=18).collect()) == expected_rows(18)
    table.remove_superseded(keep_from=19)
    stored_df = VersionedTable(folder).read()
    assert sorted(stored_df.collect()) == expected_rows(19)
    assert "Exchange" not in physical_plan(stored_df)
    assert sorted(
        spark.read.parquet(folder.path).select("id", "by").collect()
    ) == expected_rows(19)
    assert len(folder.matching("table_update=*")) == 5
    assert len(folder.matching("_commit-*")) == 1


def test_cleanup_preserves_files_from_earlier_runs(spark, folder):
    for batch_id in range(3):
        table = VersionedTable(folder, ["id"], ["by"])
        table.apply(batch_id, spark.range(1).withColumn("by", lit(batch_id)))
        table.remove_superseded(keep_from=batch_id)
    assert table.read().collect() == [(0, 2)]
    assert spark.read.parquet(folder.path).count() == 3
