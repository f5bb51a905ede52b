"""Queries on the time-based splits and the training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripgauge.datasets import inspection, splits
from tripgauge.datasets.splits import SPLIT_COLUMN, SPLITS
from tripgauge.errors import TooFewRowsError
from tripgauge.features.state import FEATURES
from tripgauge.operators.fingerprints import fingerprints
from tripgauge.operators.histograms import equal_width_histograms
from tripgauge.plans.ingestion import QUARANTINE, VALIDATED, write_judged
from tripgauge.plans.preparation import SPLIT_TRIPS, publish_splits
from tripgauge.queries.inputs import QueryInputs
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import LABEL, NUMERIC_COLUMNS
from tripgauge.sources.scratch import new_scratch_folder


def split_trips_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as train, val and test, and return each trip's split.

    The result is empty if any split is empty.
    """
    archive = QueryInputs(spark, data_dir).table("trips_archive")
    try:
        trips = publish_splits(archive, new_scratch_folder(spark), DEFAULTS).read_table(
            SPLIT_TRIPS
        )
    except TooFewRowsError:
        trips = archive.filter(lit(False)).withColumn(
            SPLIT_COLUMN, lit(None).cast("string")
        )
    return trips.select("trip_id", "pickup_datetime", SPLIT_COLUMN)


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, row share, time range and label distribution of each split."""
    return splits.describe_splits(
        QueryInputs(spark, data_dir).split.trips, DEFAULTS.split
    )


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the splits and the raw feed share no trips and are in chronological order."""
    inputs = QueryInputs(spark, data_dir)
    columns = ["trip_id", "pickup_datetime", SPLIT_COLUMN]
    feed = inputs.table("trips_raw").withColumn(SPLIT_COLUMN, lit("feed"))
    all_trips = inputs.split.trips.select(columns).union(feed.select(columns))
    return splits.detect_split_leakage(all_trips, (*SPLITS, "feed"))


def split_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per split and pickup date."""
    return splits.daily_coverage(QueryInputs(spark, data_dir).split.trips)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train trips to the fit and score sets of three expanding-window folds."""
    return splits.assign_fold_membership(
        QueryInputs(spark, data_dir).train, DEFAULTS.training.folds
    )


def dataset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint per split, used to detect changes to a run's data."""
    return fingerprints(QueryInputs(spark, data_dir).split.trips, [SPLIT_COLUMN])


def stage_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's validated, quarantined and split tables, and return their sizes.

    Row, column and byte counts are reported for each table and for the raw feed.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = new_scratch_folder(spark)
    validated_trips, _ = write_judged(
        inputs.table("trips_raw"), folder, DEFAULTS.domain
    )
    split = splits.split_by_time(validated_trips, DEFAULTS.split)
    folder.write_tables({name: split.part(name) for name in SPLITS})
    stage_tables = {"validated": VALIDATED, "quarantined": QUARANTINE} | {
        name: name for name in SPLITS
    }
    stage_paths = {
        stage: (folder / table).path for stage, table in stage_tables.items()
    }
    return inspection.describe_table_sizes(
        spark, {"raw": inputs.path("trips_raw"), **stage_paths}
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column of the train split."""
    return equal_width_histograms(
        QueryInputs(spark, data_dir).train, NUMERIC_COLUMNS, bins=50
    )


def feature_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each train feature's invalid value count, whether it varies, and its variance rank."""
    return inspection.feature_health(
        QueryInputs(spark, data_dir).train_features, FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the train feature table's 15 highest-variance columns."""
    return inspection.top_correlations(
        QueryInputs(spark, data_dir).train_features, [*FEATURES, LABEL]
    )
