"""Queries that profile the train split and check later trips for drift against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgauge.datasets.splits import SPLIT_COLUMN, TRAIN
from tripgauge.drift import baseline as profile
from tripgauge.drift.baseline import Baseline
from tripgauge.drift.checks import DETAILS, category_checks, numeric_checks
from tripgauge.drift.direction import drift_directions
from tripgauge.ingest.admission import BATCH
from tripgauge.ingest.rules import is_valid_trip
from tripgauge.operators.summaries import from_records, materialize
from tripgauge.plans.monitoring import delivery_windows, publish_checks
from tripgauge.queries.inputs import QueryInputs
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import (
    CATEGORICAL_COLUMNS,
    NUMERIC_INPUT_COLUMNS,
    NUMERIC_COLUMNS,
)
from tripgauge.sources.scratch import cached, new_scratch_folder

_PROFILE_SCHEMA = (
    "column_name string, value_count long, null_rate double, mean_value double, std_value double, "
    "min_value double, max_value double, q01 double, q25 double, q50 double, q75 double, q99 double"
)


def _draw_train_sample(train: DataFrame, baseline: Baseline) -> DataFrame:
    value_counts = baseline.statistic("value_count")
    return profile.draw_sample(
        train, value_counts, DEFAULTS.profile.sample_size, DEFAULTS.seed
    )


def build_baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the train profile and return the moments and exact quantiles per numeric column."""
    baseline = QueryInputs(spark, data_dir).saved_baseline()
    return from_records(spark, baseline.moments, _PROFILE_SCHEMA)


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the profile's quantiles in a single pass, with a rank error of at most 0.002."""
    train = QueryInputs(spark, data_dir).train
    return profile.estimate_quantiles(train, NUMERIC_COLUMNS, rank_error=0.002)


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, frequencies and null rates for the train split's categorical columns."""
    return profile.category_profile(
        QueryInputs(spark, data_dir).train, CATEGORICAL_COLUMNS
    )


def draw_reference_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of up to 2000 train values per numeric column."""
    train = QueryInputs(spark, data_dir).train
    return _draw_train_sample(train, Baseline.measure(train, categorical=()))


def continuous_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare val and test with train per numeric column: mean shift, null rate, exact KS test."""
    split = QueryInputs(spark, data_dir).split
    baseline = Baseline.measure(split.part(TRAIN), categorical=())
    checks = numeric_checks(split.held_out(), [SPLIT_COLUMN], baseline, DEFAULTS.drift)
    return checks.drop(*DETAILS)


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw batch with train per categorical column.

    Reports unseen categories, the maximum frequency shift and a chi-squared test.
    """
    inputs = QueryInputs(spark, data_dir)
    baseline_counts = materialize(
        profile.count_categories(inputs.train, [], CATEGORICAL_COLUMNS)
    )
    batch_counts = profile.count_categories(
        inputs.table("trips_raw"), BATCH, CATEGORICAL_COLUMNS
    )
    return category_checks(batch_counts, BATCH, baseline_counts, DEFAULTS.drift).drop(
        "unseen_count", *DETAILS
    )


def sampled_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw batch's KS statistic against the baseline sample, per numeric column."""
    inputs = QueryInputs(spark, data_dir)
    full_baseline = Baseline.measure(
        inputs.train, NUMERIC_INPUT_COLUMNS, categorical=()
    )
    baseline = full_baseline.with_sample(
        _draw_train_sample(inputs.train, full_baseline), DEFAULTS.profile.sample_size
    )
    raw_trips = inputs.table("trips_raw")
    checks = numeric_checks(
        raw_trips, BATCH, baseline, DEFAULTS.drift, NUMERIC_INPUT_COLUMNS
    )
    sample_rows = col("baseline_rows").alias("sample_rows")
    return checks.select(
        *BATCH, "column_name", "observed_rows", sample_rows, "ks_statistic"
    )


def compare_batches_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all 14 drift checks on each batch's valid trips and return one status per batch."""
    inputs = QueryInputs(spark, data_dir)
    windows = delivery_windows(inputs.table("trips_raw"), DEFAULTS)
    baseline = Baseline.measure(inputs.train)
    output = new_scratch_folder(spark)
    batch_statuses = publish_checks(windows, baseline, output, DEFAULTS)
    return batch_statuses.withColumnRenamed("row_count", "batch_rows")


def batch_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric drift metrics behind each batch's status: valid trips versus train."""
    inputs = QueryInputs(spark, data_dir)
    valid_trips = delivery_windows(inputs.table("trips_raw"), DEFAULTS).filter(
        is_valid_trip()
    )
    baseline = Baseline.measure(inputs.train, categorical=())
    with cached(valid_trips.select(*BATCH, *NUMERIC_COLUMNS)) as numeric_df:
        checks = numeric_checks(numeric_df, BATCH, baseline, DEFAULTS.drift)
        return materialize(checks.drop(*DETAILS))


def drift_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch's valid trips shifted from train in mean, frequency and null rate."""
    inputs = QueryInputs(spark, data_dir)
    windows = delivery_windows(inputs.table("trips_raw"), DEFAULTS)
    return drift_directions(windows, BATCH, inputs.train, only=is_valid_trip())
