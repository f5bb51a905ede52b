"""Baseline profile of the training data: moments, category counts and value distributions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from tripgauge.concurrency import run_concurrently
from tripgauge.errors import IncompatibleInputError, TooFewRowsError
from tripgauge.functions.numeric import collection_literal, finite_or_null
from tripgauge.operators.ks import DistributionSketch
from tripgauge.operators.metrics import compute_column_moments
from tripgauge.operators.quantiles import exact_quantiles
from tripgauge.operators.reshape import unpivot_finite_values, aggregate_and_stack
from tripgauge.operators.summaries import Record, materialize, collect_records
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

PROFILE_VERSION = 2
PERCENTILES = (1, 25, 50, 75, 99)

_PROFILE_FILE = "profile.json"
_VALUES_TABLE = "values"
_CATEGORIES_TABLE = "categories"


@dataclass(frozen=True)
class Baseline:
    """Training data profile used as the reference for drift checks.

    ``moments`` holds the rows of ``numeric_moments``. ``categories`` is the ``category_profile``,
    or None if there are no categorical columns. ``values`` holds the numeric columns, with either
    all training values or a sample of ``sample_size`` per column. ``categories`` and ``values``
    remain DataFrames, so they can be arbitrarily large.
    """

    moments: Sequence[Record]
    categories: DataFrame | None
    values: DataFrame
    category_columns: Sequence[str] = CATEGORICAL_COLUMNS
    sample_size: int | None = None

    @classmethod
    def measure(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_COLUMNS,
        categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> Baseline:
        """Compute the exact baseline for the given columns."""
        moments, categories = run_concurrently(
            train_df.sparkSession,
            lambda: collect_records(numeric_moments(train_df, numeric)),
            lambda: (
                materialize(category_profile(train_df, categorical))
                if categorical
                else None
            ),
        )
        if not moments:
            raise TooFewRowsError("there are no train trips to profile")
        return cls(moments, categories, train_df.select(*numeric), categorical)

    def statistic(self, name: str) -> dict[str, float]:
        return {record["column_name"]: record[name] for record in self.moments}

    def value_totals(self) -> dict[str, int]:
        """Return the number of finite values per column in ``values``."""
        counts = self.statistic("value_count")
        return {
            name: min(count, self.sample_size or count)
            for name, count in counts.items()
        }

    def outlines(self) -> dict[str, DistributionSketch]:
        means = self.statistic("mean_value")
        stddevs = self.statistic("std_value")
        return {
            name: DistributionSketch(count, means[name], stddevs[name] or 1.0)
            for name, count in self.value_totals().items()
        }

    def with_sample(self, sample_df: DataFrame, size: int) -> Baseline:
        """Return a copy of this baseline with ``values`` replaced by the ``draw_sample`` output."""
        column_name = col("column_name")
        value = col("sample_value")
        sample_columns = [
            when(column_name == name, value).alias(name) for name in self.value_totals()
        ]
        return replace(self, values=sample_df.select(sample_columns), sample_size=size)

    def save(self, folder: Folder) -> None:
        tables = {_VALUES_TABLE: self.values, _CATEGORIES_TABLE: self.categories}
        folder.write_tables({name: df for name, df in tables.items() if df is not None})
        folder.write_json(
            _PROFILE_FILE,
            {
                "version": PROFILE_VERSION,
                "row_count": max(self.statistic("row_count").values()),
                "moments": self.moments,
                "category_columns": self.category_columns,
                "sample_size": self.sample_size,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> Baseline:
        profile = folder.read_json(_PROFILE_FILE)
        if profile.get("version") != PROFILE_VERSION:
            raise IncompatibleInputError(
                f"{folder} holds no profile of version {PROFILE_VERSION}"
            )
        return cls(
            moments=profile["moments"],
            categories=(
                folder.read_table(_CATEGORIES_TABLE)
                if profile["category_columns"]
                else None
            ),
            values=folder.read_table(_VALUES_TABLE),
            category_columns=profile["category_columns"],
            sample_size=profile["sample_size"],
        )


def lookup_by_column_name(
    mapping: Mapping[str, object], data_type: str = "double"
) -> Column:
    """Look up each row's ``column_name`` in ``mapping``, returning null for missing keys."""
    return collection_literal(mapping, f"map<string, {data_type}>")[col("column_name")]


def count_categories(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows per group, ``column_name`` and ``category`` (cast to string), including nulls."""
    string_df = df.select(*keys, *[col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot(
        list(keys), list(columns), "column_name", "category"
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("value_count")
    )


def numeric_moments(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, null rate, mean, stddev and range for each column with any finite value."""
    row_count = col("row_count")
    value_count = col("value_count")
    return (
        compute_column_moments(train_df, [], columns)
        .filter(value_count > 0)
        .select(
            "column_name",
            row_count,
            value_count,
            ((row_count - value_count) / row_count).alias("null_rate"),
            "mean_value",
            coalesce(sqrt("sample_variance"), lit(0.0)).alias("std_value"),
            "min_value",
            "max_value",
        )
    )


def numeric_quantiles(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``q01``, ``q25``, ``q50``, ``q75`` and ``q99`` of each column."""
    probabilities = {
        f"q{percentile:02d}": percentile / 100 for percentile in PERCENTILES
    }
    return exact_quantiles(
        unpivot_finite_values(train_df, [], columns),
        ["column_name"],
        "value",
        probabilities,
    )


def estimate_quantiles(
    train_df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Approximate ``PERCENTILES`` to within ``rank_error`` in a single pass, in long format."""
    probabilities = lit([percentile / 100 for percentile in PERCENTILES])
    estimates_df = aggregate_and_stack(
        train_df.select(
            [finite_or_null(name).alias(name) for name in columns]
        ).groupBy(),
        [
            {
                "column_name": lit(name),
                "value_count": F.count(name),
                "estimates": percentile_approx(
                    name, probabilities, round(2 / rank_error)
                ),
            }
            for name in columns
        ],
    )
    return estimates_df.select(
        "*", posexplode("estimates").alias("index", "quantile_value")
    ).select(
        "column_name",
        get(lit(list(PERCENTILES)), "index").alias("percent_point"),
        "value_count",
        "quantile_value",
    )


def category_totals(
    counts_df: DataFrame, keys: Sequence[str], total_alias: str, non_null_alias: str
) -> DataFrame:
    """Sum ``count_categories`` output into total and non-null row counts per group and column."""
    non_null_count = when(isnotnull("category"), col("value_count")).otherwise(0)
    totals = [
        F.sum("value_count").alias(total_alias),
        F.sum(non_null_count).alias(non_null_alias),
    ]
    return counts_df.groupBy(*keys, "column_name").agg(*totals)


def category_profile(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and frequency of each category, along with its column's null rate."""
    counts_df = materialize(count_categories(train_df, [], columns))
    totals_df = broadcast(
        category_totals(counts_df, [], "rows", "present")
    )  # Only one row per column.
    return (
        counts_df.dropna(subset="category")
        .join(totals_df, "column_name")
        .withColumn("frequency", expr("value_count / present"))
        .withColumn("null_rate", expr("(rows - present) / rows"))
        .drop("rows", "present")
    )


def draw_sample(
    train_df: DataFrame, value_counts: Mapping[str, int], size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``size`` finite values per column, numbered in value order.

    The trips with the lowest seeded hashes are selected, so the same trips and seed give the same
    sample regardless of partitioning. ``value_counts`` determines the expected hash cutoff; a
    threshold about twelve standard deviations above it filters out other trips before the shuffle.
    """
    oversample_size = size + 12 * math.sqrt(size) + 100
    thresholds = {name: oversample_size / count for name, count in value_counts.items()}
    uniform_hash = shiftrightunsigned(xxhash64("trip_id", lit(seed)), 11) / 2.0**53
    candidates_df = train_df.withColumn("draw", uniform_hash).filter(
        col("draw") <= max(thresholds.values())
    )
    values_df = unpivot_finite_values(
        candidates_df, ["trip_id", "draw"], list(thresholds)
    )

    column_window = Window.partitionBy("column_name")
    return (
        values_df.filter(col("draw") <= lookup_by_column_name(thresholds))
        .withColumn(
            "drawn", row_number().over(column_window.orderBy("draw", "trip_id"))
        )
        .filter(col("drawn") <= size)
        .select(
            "column_name",
            row_number()
            .over(column_window.orderBy("value", "trip_id"))
            .alias("sample_position"),
            "trip_id",
            col("value").alias("sample_value"),
        )
    )
