from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import count

from tests.brute_force import ks_distance, is_within_rank_error
from tests.compare import assert_same_rows
from tripgauge.drift.baseline import Baseline, draw_sample
from tripgauge.plans.preparation import SAMPLE, publish_profile
from tripgauge.queries import drift
from tripgauge.queries.inputs import QueryInputs
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import NUMERIC_INPUT_COLUMNS, NUMERIC_COLUMNS


def test_reference_sample_is_uniform_and_deterministic(
    spark, inputs, medium_dir, baseline
):
    sample_df = drift.draw_reference_sample(spark, medium_dir)
    train_pdf = inputs.train.toPandas().set_index("trip_id")
    samples_by_column = (
        sample_df.toPandas()
        .sort_values(["sample_value", "trip_id"])
        .groupby("column_name")
    )
    assert set(samples_by_column.groups) == set(NUMERIC_COLUMNS)
    for name, column_sample in samples_by_column:
        assert column_sample["sample_position"].tolist() == list(range(1, 2001))
        assert column_sample["trip_id"].is_unique
        assert (
            train_pdf.loc[column_sample["trip_id"], name].tolist()
            == column_sample["sample_value"].tolist()
        )
        assert ks_distance(column_sample["sample_value"], train_pdf[name]) < 0.06

    counts = baseline.statistic("value_count")
    assert_same_rows(
        draw_sample(inputs.train.repartition(6), counts, 2000, seed=42), sample_df
    )
    assert (
        not draw_sample(inputs.train, counts, 2000, seed=43)
        .exceptAll(sample_df)
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("tables", "error"), [("small_dir", 1e-9), ("awkward_dir", 0.06)]
)
def test_sampled_ks_statistic_approximates_exact_value(spark, request, tables, error):
    data_dir = request.getfixturevalue(tables)
    inputs = QueryInputs(spark, data_dir)
    train_pdf = inputs.train.toPandas()
    batches = inputs.table("trips_raw").toPandas().groupby("batch_id")
    rows = drift.sampled_ks_drift(spark, data_dir).collect()
    assert len(rows) == len(batches) * len(NUMERIC_INPUT_COLUMNS)
    for row in rows:
        observed = batches.get_group(row.batch_id)[row.column_name]
        reference = train_pdf[row.column_name]
        assert row.observed_rows == np.isfinite(observed).sum()
        assert row.sample_rows == min(reference.count(), 2000)
        assert row.ks_statistic == pytest.approx(
            ks_distance(observed, reference), abs=error
        )


def test_approx_quantiles_are_within_rank_error(spark, inputs, medium_dir):
    train_pdf = inputs.train.toPandas()
    rows = drift.approx_baseline_quantiles(spark, medium_dir).collect()
    assert len(rows) == 5 * len(NUMERIC_COLUMNS)
    for row in rows:
        values = train_pdf[row.column_name].dropna()
        assert row.value_count == len(values)
        assert is_within_rank_error(
            row.quantile_value, values, row.percent_point / 100, 0.002
        )


def test_profile_stores_only_sample_when_keep_all_values_is_disabled(
    inputs, folder, baseline
):
    settings = DEFAULTS.updated(profile={"sample_size": 50, "keep_all_values": False})
    version = publish_profile(inputs.train, folder, settings)
    loaded_baseline = Baseline.load(version)
    assert_same_rows(loaded_baseline.categories, baseline.categories)
    assert loaded_baseline.statistic("q50") == baseline.statistic("q50")
    assert (
        loaded_baseline.values.agg(*map(count, NUMERIC_COLUMNS)).first() == (50,) * 11
    )
    assert version.read_table(SAMPLE).count() == sum(
        loaded_baseline.value_totals().values()
    )
    assert version.read_json("profile.json")["row_count"] == inputs.split.sizes["train"]
    assert "| traffic_index |" in version.read_text("profile_report.md")
