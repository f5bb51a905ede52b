"""Check that every query with a reference SQL statement matches the DuckDB result."""

from __future__ import annotations

from concurrent.futures import Future
from functools import partial
from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.running import run_queries_concurrently
from tripgauge.queries.catalog import discover_queries

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# One query per usage pattern of the operators that behave differently on large tables.
SIZE_DEPENDENT_QUERIES = [
    "attach_daily_weather",
    "batch_numeric_drift",
    "batch_timeliness",
    "build_baseline_profile",
    "categorical_drift",
    "compare_batches_to_baseline",
    "continuous_drift",
    "feedback_outcomes",
    "fit_imputation_values",
    "fit_speed_priors",
    "quality_dimensions",
    "rule_violation_counts",
    "stream_feedback_join",
    "time_series_folds",
    "unusable_feedback",
]


def run_selected_queries(request, test_func, spark, data_dir) -> dict[str, Future]:
    """Concurrently run the queries selected for ``test_func`` in this pytest session."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.obj is test_func
    ]
    return run_queries_concurrently(
        {name: partial(QUERIES[name], spark, data_dir) for name in names}
    )


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    return run_selected_queries(request, test_query_agrees_with_sql, spark, awkward_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_agrees_with_sql(results, awkward_dir, name):
    assert_same_rows(results[name].result(), run_sql(SQL_STATEMENTS[name], awkward_dir))
