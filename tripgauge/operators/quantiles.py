"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. This module does so only for
small tables. Otherwise, each pass counts values in ordered cells (value ranges), keeps the few that
contain a target position, and subdivides them until each holds one distinct value. Only counts are
shuffled, so a heavily repeated value causes no skew. Typical data takes one to three passes, and
any set of doubles takes at most five.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log2,
    rint,
    signum,
    sort_array,
    when,
)

from tripgauge.functions.numeric import ColumnOrName, any_of, as_column
from tripgauge.operators.lookups import join_summary_salted
from tripgauge.operators.summaries import join_summary, has_at_most_rows, materialize

# Maximum number of values sorted in a single task.
MAX_SORT_VALUES = 1_000_000

_BANDS_PER_DOUBLING = 64
_PARTS_PER_CELL = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    fractions: Mapping[str, float],
    *extra_aggs: Column,
    interpolate: bool = True,
) -> DataFrame:
    """Compute ``extra_aggs``, then one quantile column per entry of ``fractions``, per group.

    For n sorted values, quantile p is linearly interpolated at zero-based position p * (n - 1).
    With ``interpolate=False`` it is the value at position floor(p * n). Nulls are ignored; without
    ``extra_aggs``, a group containing only nulls produces no row.

    The input is scanned several times and must be deterministic.
    """
    size = col("_size")
    positions = {
        name: (
            (size - 1) * fraction
            if interpolate
            else least(floor(size * fraction), size - 1)
        )
        for name, fraction in fractions.items()
    }
    df = df.withColumn("_value", as_column(value).cast("double"))
    values_df = df.select(*keys, "_value").filter(isnotnull("_value"))
    if has_at_most_rows(df, MAX_SORT_VALUES):
        return _quantiles_by_sorting(
            df if extra_aggs else values_df, keys, positions, extra_aggs
        )
    quantiles_df = _quantiles_by_narrowing(values_df, keys, positions)
    return (
        join_summary(df.groupBy(*keys).agg(*extra_aggs), quantiles_df, keys)
        if extra_aggs
        else quantiles_df
    )


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sorted_values = sort_array(collect_list("_value")).alias("_sorted")
    grouped_df = df.groupBy(*keys).agg(
        *extra_aggs, count("_value").alias("_size"), sorted_values
    )
    quantiles = _interpolate_quantiles(
        positions, lambda position: get("_sorted", position)
    )
    return grouped_df.select("*", *quantiles).drop("_size", "_sorted")


def _quantiles_by_narrowing(
    values_df: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Compute quantiles by repeatedly splitting the cells that contain a target position.

    A cell holds ``_rows`` values from ``_low`` to ``_high``, preceded by ``_before`` smaller ones.
    """
    has_target = any_of(
        _contains_position(floor(pos)) | _contains_position(ceil(pos))
        for pos in positions.values()
    )
    values_df = values_df.withColumn("_band", _band(col("_value")))
    cells_df = materialize(_build_initial_cells(values_df, keys).filter(has_target))
    while not cells_df.filter("_low < _high").isEmpty():
        subcells_df = _split_unresolved_cells(values_df, cells_df, keys).filter(
            has_target
        )
        cells_df = materialize(subcells_df.unionByName(cells_df.filter("_low = _high")))
    quantiles = _interpolate_quantiles(
        positions, lambda pos: F.max(when(_contains_position(pos), col("_low")))
    )
    return cells_df.groupBy(*keys, "_size").agg(*quantiles).drop("_size")


def _build_initial_cells(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    bands_df = values_df.groupBy(*keys, "_band").agg(*_cell_aggregates())
    return bands_df.withColumns(
        {"_size": F.sum("_rows").over(window), "_before": _count_preceding_rows(window)}
    )


def _split_unresolved_cells(
    values_df: DataFrame, cells_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value = col("_value")
    low = col("_low")
    high = col("_high")
    in_band_df = join_summary_salted(values_df, cells_df, [*keys, "_band"], "inner")
    in_cell_df = in_band_df.filter((low < high) & value.between(low, high))
    equal_width_bin = rint((value - low) / (high - low) * _PARTS_PER_CELL)
    subcell = when(col("_rows") <= MAX_SORT_VALUES, value).otherwise(equal_width_bin)
    cell_keys = [*keys, "_band", "_size", "_before"]
    subcells_df = (
        in_cell_df.groupBy(*cell_keys, subcell.alias("_part"))
        .agg(*_cell_aggregates())
        .drop("_part")
    )
    return subcells_df.withColumn(
        "_before",
        col("_before") + _count_preceding_rows(Window.partitionBy(*cell_keys)),
    )


def _band(value: Column) -> Column:
    """Assign a data-independent log-scale band. All doubles fit in fewer than 270,000 bands."""
    shifted_log2 = log2(F.abs(value)) + 1075
    band = signum(value) * rint(shifted_log2 * _BANDS_PER_DOUBLING)
    return coalesce(band, lit(0.0))


def _cell_aggregates() -> list[Column]:
    return [
        count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window.orderBy("_low")) - col("_rows")


def _contains_position(position: Column) -> Column:
    return (position - col("_before")).between(0, col("_rows") - 1)


def _interpolate_quantiles(
    positions: Mapping[str, Column], value_at: Callable[[Column], Column]
) -> list[Column]:
    """Return the value at each position, linearly interpolating at fractional positions."""
    quantiles = []
    for name, position in positions.items():
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        interpolated = lower + (upper - lower) * (position % 1)
        quantiles.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return quantiles
