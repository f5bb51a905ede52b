"""Regression error metrics and descriptive statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tripgauge.functions.numeric import ColumnOrName, finite_or_null
from tripgauge.operators.quantiles import exact_quantiles

_EPSILON = 1e-9


def compute_error_metrics(
    df: DataFrame, keys: Sequence[str], actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute regression error metrics per group.

    These are ``row_count``, ``mae``, ``rmse``, ``r2``, ``mape`` and an exact ``p90_abs_error``.
    ``r2`` is null when all actuals are equal, and ``mape`` excludes actuals of zero. The input is
    scanned several times, so cache expensive predictions first.
    """
    actual = col(actual_col)
    abs_error = F.abs(actual - col(predicted_col))
    mse = avg(abs_error * abs_error)
    r2 = 1 - try_divide(mse, var_pop(actual))
    aggs = [
        count("*").alias("row_count"),
        avg(abs_error).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), r2).alias("r2"),
        avg(when(F.abs(actual) > _EPSILON, 100 * abs_error / F.abs(actual))).alias(
            "mape"
        ),
    ]
    return exact_quantiles(df, keys, abs_error, {"p90_abs_error": 0.9}, *aggs)


def describe_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    prefix: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs``, then the value's mean, stddev and five-number summary, per group."""
    quartiles = {f"{prefix}_q{percent}": percent / 100 for percent in (25, 50, 75)}
    agg_fns = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    aggs = [agg_fn(value).alias(f"{prefix}_{name}") for name, agg_fn in agg_fns.items()]
    stats_df = exact_quantiles(df, keys, value, quartiles, *extra_aggs, *aggs)
    return stats_df.select(*stats_df.drop(f"{prefix}_max").columns, f"{prefix}_max")


def compute_column_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and the moments of the finite values per group and ``column_name``.

    These are ``value_count``, ``mean_value``, ``sample_variance``, ``min_value`` and ``max_value``.
    """
    values_df = df.unpivot(list(keys), list(columns), "column_name", "value")
    value = finite_or_null("value")
    min_value, max_value = F.min(value), F.max(value)
    return values_df.groupBy(*keys, "column_name").agg(
        count("*").alias("row_count"),
        count(value).alias("value_count"),
        # Floating-point summation could make a constant column's mean differ from that constant.
        when(min_value == max_value, min_value)
        .otherwise(avg(value))
        .alias("mean_value"),
        var_samp(value).alias("sample_variance"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )
