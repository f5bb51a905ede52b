"""Prepare training inputs from validated trips: splits, feature tables and the drift baseline."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, desc, stddev_samp

from tripgauge.concurrency import run_concurrently
from tripgauge.datasets.splits import (
    SPLIT_COLUMN,
    SPLITS,
    TRAIN,
    split_manifest_aggregates,
    split_by_time,
    select_split,
)
from tripgauge.drift.baseline import Baseline, draw_sample, numeric_quantiles
from tripgauge.features.clustering import learn_zones
from tripgauge.features.state import FEATURES, INPUT_COLUMNS, FeatureState
from tripgauge.features.zones import Zone, collect_zones
from tripgauge.operators.summaries import Record, collect_records
from tripgauge.plans.reports import write_report
from tripgauge.settings import Settings
from tripgauge.sources.folders import Folder, Version
from tripgauge.sources.schemas import LABEL, NUMERIC_COLUMNS
from tripgauge.sources.tables import require_columns

SPLIT_TRIPS = "trips"
FEATURE_TABLE = "features"
SAMPLE = "sample"
FEATURE_SUMMARY = "feature_summary"

# Applies only to the report; the profile's table contains every category.
MAX_REPORTED_CATEGORIES = 100

# Non-feature columns included in the feature table.
FEATURE_TABLE_EXTRAS = (LABEL, "pickup_datetime", "trip_id", SPLIT_COLUMN)


def publish_splits(
    validated_trips: DataFrame, output: Folder, settings: Settings
) -> Version:
    """Write train, val and test in a single pass, partitioned by split, along with a manifest."""
    split = split_by_time(validated_trips, settings.split).require_all_parts()
    with output.publish() as version:
        written_df = version.write_table(
            SPLIT_TRIPS, split.trips, partition_by=[SPLIT_COLUMN]
        )
        manifest = _collect_in_split_order(
            written_df.groupBy(SPLIT_COLUMN).agg(*split_manifest_aggregates())
        )
        write_report(version, "manifest", splits=manifest)
    return version


def publish_features(
    split_trips: DataFrame,
    holidays: Sequence[date],
    output: Folder,
    settings: Settings,
    zones: Sequence[Zone] | None = None,
) -> Version:
    """Fit the feature state on the train split, and publish it with the features of every split.

    Zones are learned unless provided. Features are computed with the state reloaded from storage,
    so training and scoring use the same state.
    """
    require_columns(
        split_trips, sorted({*INPUT_COLUMNS, *FEATURE_TABLE_EXTRAS}), "the split table"
    )
    train = select_split(split_trips, TRAIN)
    zones = zones or collect_zones(
        learn_zones(train, settings.features.zones, settings.seed)
    )
    with output.publish() as version:
        FeatureState.fit(train, zones, holidays, settings.features.rush_hours).save(
            version
        )
        features = FeatureState.load(version).transform(
            split_trips, FEATURE_TABLE_EXTRAS
        )
        written_df = version.write_table(
            FEATURE_TABLE,
            features.select(*FEATURES, *FEATURE_TABLE_EXTRAS),
            partition_by=[SPLIT_COLUMN],
        )
        summary = written_df.groupBy(SPLIT_COLUMN).agg(
            count("*").alias("row_count"),
            avg(LABEL).alias("label_mean"),
            stddev_samp(LABEL).alias("label_std"),
        )
        write_report(version, FEATURE_SUMMARY, splits=_collect_in_split_order(summary))
    return version


def publish_profile(train: DataFrame, output: Folder, settings: Settings) -> Version:
    """Profile the train split, and publish the baseline, its reference sample and a report."""
    with output.publish() as version:
        baseline, quantiles = run_concurrently(
            train.sparkSession,
            lambda: _build_baseline_with_sample(train, version, settings),
            lambda: collect_records(numeric_quantiles(train, NUMERIC_COLUMNS)),
        )
        quantiles_by_column = {row["column_name"]: row for row in quantiles}
        numeric_stats = [
            {**row, **quantiles_by_column[row["column_name"]]}
            for row in baseline.moments
        ]
        dataclasses.replace(baseline, moments=numeric_stats).save(version)
        sorted_categories = baseline.categories.orderBy(
            desc("value_count"), "column_name", "category"
        )
        top_categories = collect_records(
            sorted_categories.limit(MAX_REPORTED_CATEGORIES)
        )
        write_report(
            version,
            "profile_report",
            numbers=numeric_stats,
            largest_categories=top_categories,
        )
    return version


def _build_baseline_with_sample(
    train: DataFrame, version: Version, settings: Settings
) -> Baseline:
    baseline = Baseline.measure(train)
    sample_size = settings.profile.sample_size
    sample = draw_sample(
        train, baseline.statistic("value_count"), sample_size, settings.seed
    )
    saved_sample = version.write_table(SAMPLE, sample)
    return (
        baseline
        if settings.profile.keep_all_values
        else baseline.with_sample(saved_sample, sample_size)
    )


def _collect_in_split_order(summary: DataFrame) -> list[Record]:
    return sorted(
        collect_records(summary), key=lambda row: SPLITS.index(row[SPLIT_COLUMN])
    )
