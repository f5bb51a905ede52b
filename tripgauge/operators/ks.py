"""Exact two-sample Kolmogorov-Smirnov statistics for many groups against one baseline.

Between two consecutive values of a group, its empirical CDF is flat while the baseline's can only
rise, so the maximum difference occurs at or just below one of the group's values. The baseline is
therefore merged once with all groups rather than replicated per group. Differences are scaled by
both sample sizes, which keeps them integers and makes the result independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit

from tripgauge.functions.numeric import finite_or_null
from tripgauge.operators.ks_cells import compare_in_cells
from tripgauge.operators.summaries import has_at_most_rows

# Maximum number of values per column, from either sample, sorted in a single task.
MAX_SORT_VALUES = 1_000_000


class DistributionSketch(NamedTuple):
    """A baseline column's size, approximate center and spread. Poor estimates only affect speed."""

    size: int
    centre: float
    spread: float


def compute_ks_distances(
    df: DataFrame,
    keys: Sequence[str],
    baseline_df: DataFrame,
    sketches: Mapping[str, DistributionSketch],
) -> DataFrame:
    """Compute ``ks_statistic`` per group and ``column_name`` where both tables have finite values.

    Small tables are compared in one task per column. For larger ones, a histogram first prunes
    most of each column's range, and only the remaining values are shuffled.
    """
    max_baseline_size = max(sketch.size for sketch in sketches.values())
    if max_baseline_size <= MAX_SORT_VALUES and has_at_most_rows(df, MAX_SORT_VALUES):
        return _compare_whole_columns(df, keys, baseline_df, list(sketches))
    scales = {name: (sketch.centre, sketch.spread) for name, sketch in sketches.items()}
    return compare_in_cells(df, keys, baseline_df, scales)


def _compare_whole_columns(
    df: DataFrame, keys: Sequence[str], baseline_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column in a single task, using one array per group and one for the baseline."""

    def compute_statistics(observed: pa.Table, expected: pa.Table) -> pa.Table:
        baseline = np.sort(expected["values"].combine_chunks().flatten())
        distances = []
        for group_values in observed["values"]:
            sample = np.sort(group_values.values)
            scaled_ecdf = np.arange(len(sample) + 1) * len(baseline)
            d_plus = scaled_ecdf[1:] - baseline.searchsorted(sample, "right") * len(
                sample
            )
            d_minus = (
                baseline.searchsorted(sample, "left") * len(sample) - scaled_ecdf[:-1]
            )
            size_product = len(sample) * len(baseline)
            distances.append(
                max(d_plus.max(), d_minus.max()) / size_product
                if size_product
                else None
            )
        return observed.drop("values").append_column(
            "ks_statistic", pa.array(distances, "double")
        )

    def collect_finite_values(
        source_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        values_df = source_df.unpivot(
            list(group_keys), list(columns), "column_name", "value"
        )
        finite_values = collect_list(finite_or_null("value")).alias("values")
        return values_df.groupBy(*group_keys, "column_name").agg(finite_values)

    observed_df = collect_finite_values(df, keys)
    expected_df = collect_finite_values(baseline_df, [])
    schema = (
        observed_df.drop("values")
        .withColumn("ks_statistic", lit(None).cast("double"))
        .schema
    )
    cogrouped = observed_df.groupBy("column_name").cogroup(
        expected_df.groupBy("column_name")
    )
    return cogrouped.applyInArrow(compute_statistics, schema).dropna(
        subset="ks_statistic"
    )
