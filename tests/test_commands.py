"""End-to-end CLI tests in which each job reads the published output of the upstream job."""

from __future__ import annotations

from functools import partial

import pytest

from tests.builders import FAST_TRAINING_TOML, noon_plus, report
from tripgauge.cli import main
from tripgauge.commands import COMMANDS
from tripgauge.concurrency import run_concurrently
from tripgauge.operators.summaries import from_records
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import FEEDBACK_EVENTS
from tripgauge.streaming.tables import VersionedTable

CHANGE_FEED_ARGS = "--writes in/prediction_writes --feedback in/feedback_events"
STREAM_COMMANDS = [
    ("stream-validate", "--trips in/trips_raw --baseline out/baseline", "outcomes"),
    ("stream-drift", "--trips in/trips_raw --baseline out/baseline", "shifts"),
    ("stream-score", "--requests in/trip_requests --registry out/models", "log"),
    ("stream-upsert", "--writes in/prediction_writes", "predictions"),
    ("stream-served", "--writes in/prediction_writes", "totals"),
    ("stream-feedback", CHANGE_FEED_ARGS, "joined"),
    (
        "stream-live-error",
        f"{CHANGE_FEED_ARGS} --prediction-log in/prediction_log",
        "signals",
    ),
    ("stream-rate", "--calls in/http_calls", "windows"),
    ("stream-latency", "--calls in/http_calls", "windows"),
    ("stream-errors", "--prediction-log in/prediction_log", "windows"),
]


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    return Folder(spark, str(tmp_path_factory.mktemp("commands")))


@pytest.fixture(scope="module")
def run(work, small_dir):
    """Return a CLI runner that maps ``in/NAME`` to an input table and ``out/NAME`` to a work folder."""

    def resolve_path(arg: str) -> str:
        prefix, _, name = arg.partition("/")
        return {"in": f"{small_dir}/{name}.parquet", "out": (work / name).path}.get(
            prefix, arg
        )

    return lambda *parts: main(
        [resolve_path(arg) for part in parts for arg in part.split()]
    )


@pytest.fixture(scope="module")
def trained(run, work):
    work.write_text("quick.toml", FAST_TRAINING_TOML)
    for command in (
        "split --trips in/trips_archive --output out/splits",
        "features --splits out/splits --holidays in/holidays --output out/table --state out/state",
        "profile --splits out/splits --output out/baseline",
        "train --features out/table --output out/runs --registry out/models",
    ):
        assert run(command, "--settings out/quick.toml") == 0


def test_exit_code_distinguishes_quality_gate_failure_from_usage_error(run, work):
    validate_cmd = "validate --trips in/trips_raw --output out/validated"
    assert run(validate_cmd, "--set gates.min_rows=1000000") == 1
    assert run(validate_cmd, "--set gates.rows=1") == 2
    assert run("split --trips out/validated --output out/feed_splits") == 2
    assert run(validate_cmd) == 0
    assert run("split --trips out/validated --output out/feed_splits") == 0
    assert "feed_seq" in (work / "feed_splits").published().read_table("trips").columns


def test_admitted_batches_can_be_split(run):
    admit_cmd = "admit --trips in/trips_raw --baseline out/none --output out/admitted"
    assert run(admit_cmd, "--set gates.min_rows=5") == 0
    assert (
        run("split --admitted --trips out/admitted --output out/admitted_splits") == 0
    )


def test_reproduces_training_run_within_tolerance(run, trained):
    reproduce_cmd = (
        "reproduce --trainings out/runs --features out/table --output out/reproduced"
    )
    assert run(reproduce_cmd) == 0
    assert run(reproduce_cmd, "--tolerance -1") == 1


def test_transform_applies_saved_state_to_raw_trips(run, work, trained):
    assert (
        run("transform --trips in/trips_raw --state out/state --output out/transformed")
        == 0
    )
    assert (work / "transformed").published().read_table("features").count() == 1000


def test_predictions_and_feedback_drive_retraining_decision(spark, run, work, trained):
    score_cmd = "score --requests in/trip_requests --output out/answers --prediction-log out/scored"
    assert run(score_cmd, "--registry out/none") == 2
    assert run(score_cmd, "--registry out/models --holidays in/holidays") == 0

    responses = (work / "answers").published().read_table("responses").collect()
    slow_trip_feedback = [
        report(n, row.request_id, 900.0, noon_plus(days=30))
        for n, row in enumerate(responses)
    ]
    work.write_table(
        "feedback", from_records(spark, slow_trip_feedback, FEEDBACK_EVENTS)
    )
    assert (
        run("merge-log --writes out/scored --feedback out/feedback --output out/log")
        == 0
    )

    drift_cmd = (
        "drift --splits out/splits --registry out/models --baseline out/baseline"
    )
    assert (
        run(drift_cmd, "--trips in/trips_raw --since 2025-12-01 --output out/drift")
        == 0
    )
    assert (
        run("decide --report out/drift --prediction-log out/log --output out/decision")
        == 0
    )
    decisions = (work / "decision").published().read_table("decisions").collect()
    assert 0 < len(decisions) < 10
    assert {(row.live_status, row.decision) for row in decisions} == {
        ("fail", "retrain")
    }


def test_retraining_registers_next_model_version(run, work, trained):
    retrain_cmd = "retrain --archive in/trips_archive --trips in/trips_raw"
    assert run(retrain_cmd, "--registry out/models --output out/pool") == 0
    assert (work / "models").published().number == 2


def test_stream_commands_process_backlog_exactly_once(spark, run, work, trained):
    def assert_idempotent(name: str, options: str, table_name: str) -> None:
        assert [run(name, options, f"--output out/{name}") for _ in range(2)] == [
            0,
            0,
        ], name
        output_table = VersionedTable(work / name / table_name)
        assert (output_table.updates(), output_table.read().isEmpty()) == (
            1,
            False,
        ), name

    assert {name for name, *_ in STREAM_COMMANDS} == {
        name for name in COMMANDS if "stream" in name
    }
    run_concurrently(
        spark, *[partial(assert_idempotent, *stream) for stream in STREAM_COMMANDS]
    )


def test_queries_run_by_name(run, small_dir, capsys):
    assert run(f"query --name quarantine_reason_counts --tables {small_dir}") == 0
    assert "MISSING_GPS" in capsys.readouterr().out
    assert run(f"query --name nonsense --tables {small_dir}") == 2
