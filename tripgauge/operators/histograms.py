"""Histograms with fixed buckets or with equal-width bins over the range of the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tripgauge.operators.reshape import unpivot_finite_values, stack_records
from tripgauge.operators.summaries import join_summary, materialize


@dataclass(frozen=True)
class HistogramBuckets:
    """Buckets defined by ascending upper bounds, followed by an unbounded overflow bucket.

    A histogram is one row with a cumulative count per bucket, in the columns named by
    ``counters``. Histograms can be merged by summing their counters.
    """

    bounds: tuple[float, ...]

    @property
    def counters(self) -> list[str]:
        return [f"up_to_bucket_{index}" for index in range(1, len(self.bounds) + 2)]

    def count(self, value: Column) -> list[Column]:
        """Return the aggregate expressions that build a histogram of the non-null values."""
        counts = [*(count_if(value <= bound) for bound in self.bounds), F.count(value)]
        return [
            count.alias(name) for count, name in zip(counts, self.counters, strict=True)
        ]

    def total(self) -> Column:
        return col(self.counters[-1])

    def quantile(self, fraction: float) -> Column:
        """Estimate a quantile by interpolating within its bucket, capped at the last bound."""
        rank = self.total() * fraction
        estimates, lower, count_below = [], 0.0, lit(0)
        for upper, counter in zip(self.bounds, map(col, self.counters), strict=False):
            interpolated = lower + (upper - lower) * try_divide(
                rank - count_below, counter - count_below
            )
            estimates.append(when(counter >= rank, interpolated))
            lower, count_below = upper, counter
        return coalesce(*estimates, when(self.total() > 0, float(self.bounds[-1])))

    def as_rows(self, histograms_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot each histogram to one row per bucket, with per-bucket and cumulative counts."""
        cumulative = [lit(0), *map(col, self.counters)]
        buckets = [
            {
                "bucket_index": lit(index),
                "upper_bound": lit(bound).cast("double"),
                "bucket_count": cumulative[index] - cumulative[index - 1],
                "cumulative_count": cumulative[index],
            }
            for index, bound in enumerate([*self.bounds, None], start=1)
        ]
        return stack_records(histograms_df, keys, buckets)


def equal_width_histograms(
    df: DataFrame, columns: Sequence[str], bins: int
) -> DataFrame:
    """Count each column's finite values in ``bins`` equal-width bins between its min and max."""
    values_df = unpivot_finite_values(df, [], columns)
    ranges_df = materialize(
        values_df.groupBy("column_name").agg(
            F.min("value").alias("_low"),
            (F.max("value") - F.min("value")).alias("_width"),
        )
    )

    low = col("_low")
    width = col("_width")
    index = col("bin_index")
    normalized = coalesce(try_divide(col("value") - low, width), lit(0.0))
    assigned_bin = least(floor(normalized * bins), lit(bins - 1)).cast("int")
    counts_df = (
        join_summary(values_df, ranges_df, ["column_name"])
        .groupBy("column_name", assigned_bin.alias("bin_index"))
        .count()
    )
    all_bins_df = ranges_df.withColumn(
        "bin_index", explode(sequence(lit(0), lit(bins - 1)))
    )
    return all_bins_df.join(counts_df, ["column_name", "bin_index"], "left").select(
        "column_name",
        index,
        (low + index * width / bins).alias("bin_start"),
        (low + (index + 1) * width / bins).alias("bin_end"),
        coalesce("count", lit(0)).alias("value_count"),
    )
