"""Direction of drift from the training data per group. The drift checks only report magnitude."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sqrt, try_divide, when

from tripgauge.concurrency import run_concurrently
from tripgauge.drift.baseline import count_categories
from tripgauge.drift.checks import paired_categories
from tripgauge.operators.metrics import compute_column_moments
from tripgauge.operators.summaries import join_summary, materialize
from tripgauge.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def drift_directions(
    df: DataFrame, keys: Sequence[str], train_df: DataFrame, only: Column
) -> DataFrame:
    """Compare baseline and observed means and null rates per group and numeric column or category.

    A category's mean is its share of the non-null values. Rows that do not match ``only`` are
    excluded from the statistics, but their groups still appear. Undefined statistics are null.
    The inputs are read eagerly, so actions on the result do not rescan them.
    """
    filtered_df = df.filter(only)
    groups_df, baseline_moments, observed_moments, baseline_counts, observed_counts = (
        run_concurrently(
            df.sparkSession,
            lambda: materialize(df.select(*keys).distinct()),
            lambda: materialize(_prefixed_moments(train_df, [], "baseline")),
            lambda: materialize(_prefixed_moments(filtered_df, keys, "observed")),
            lambda: materialize(count_categories(train_df, [], CATEGORICAL_COLUMNS)),
            lambda: materialize(
                count_categories(filtered_df, keys, CATEGORICAL_COLUMNS)
            ),
        )
    )

    def expand_groups(columns: Sequence[str]) -> DataFrame:
        return groups_df.withColumn("column_name", explode(lit(list(columns))))

    numeric_df = join_summary(
        expand_groups(NUMERIC_COLUMNS), baseline_moments, ["column_name"]
    )
    numeric_df = join_summary(numeric_df, observed_moments, [*keys, "column_name"])
    zero_counts = expand_groups(CATEGORICAL_COLUMNS).withColumn("value_count", lit(0))
    paired_df = paired_categories(
        observed_counts.unionByName(zero_counts, allowMissingColumns=True),
        keys,
        baseline_counts,
    )
    categorical_df = paired_df.dropna(subset="category").withColumns(
        {
            "baseline_mean": try_divide("baseline", "baseline_rows"),
            "observed_mean": try_divide("observed", "observed_rows"),
            "baseline_null_rate": _null_rate("baseline_rows", "baseline_row_count"),
            "observed_null_rate": _null_rate("observed_rows", "row_count"),
        }
    )
    return numeric_df.unionByName(categorical_df, allowMissingColumns=True).select(
        *keys,
        "column_name",
        "category",
        "baseline_mean",
        "baseline_std",
        "observed_mean",
        (col("observed_mean") - col("baseline_mean")).alias("mean_change"),
        "baseline_null_rate",
        "observed_null_rate",
    )


def _prefixed_moments(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    stddev = when(col("value_count") == 1, 0.0).otherwise(sqrt("sample_variance"))
    return compute_column_moments(df, keys, NUMERIC_COLUMNS).select(
        *keys,
        "column_name",
        col("mean_value").alias(f"{prefix}_mean"),
        stddev.alias(f"{prefix}_std"),
        _null_rate("value_count", "row_count").alias(f"{prefix}_null_rate"),
    )


def _null_rate(non_null_column: str, total_column: str) -> Column:
    return try_divide(col(total_column) - col(non_null_column), total_column)
