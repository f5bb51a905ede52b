"""Impute missing weather values and passenger counts with training medians and modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    struct,
)

from tripgauge.concurrency import run_concurrently
from tripgauge.functions.numeric import (
    collection_literal,
    finite_or_null,
    indicator,
    nan_to_null,
)
from tripgauge.operators.quantiles import exact_quantiles
from tripgauge.operators.summaries import Record, collect_records

FILL_SCHEMA = (
    "column_name string, pickup_month int, fill_text string, fill_number double"
)
ALL_MONTHS = 0

# The encodings below are part of the feature contract: changing one requires retraining.
WEATHER_CATEGORIES = ("Clear", "Cloudy", "Rain", "Snow", "Fog")
WEATHER_SEVERITY = {"Clear": 0, "Cloudy": 1, "Fog": 2, "Rain": 3, "Snow": 4}
DEFAULT_WEATHER = "Clear"
VENDORS = (1, 2, 3)

_SEASONAL_NUMERIC_COLUMNS = ("temperature_c", "precipitation_mm", "wind_kph")
_NUMERIC_COLUMNS = (*_SEASONAL_NUMERIC_COLUMNS, "passenger_count")
_GROUP_KEYS = ["column_name", "pickup_month"]


def fit_fill_values(train_df: DataFrame) -> list[Record]:
    """Compute the weather condition mode and the numeric medians as ``FILL_SCHEMA`` records.

    Weather values are fitted per pickup month and overall; passenger count is only fitted overall.
    """
    medians, modes = run_concurrently(
        train_df.sparkSession,
        lambda: collect_records(_numeric_medians(train_df)),
        lambda: collect_records(_most_frequent_weather(train_df)),
    )
    fallbacks = [{"column_name": name} for name in _NUMERIC_COLUMNS]
    fallbacks.append({"column_name": "weather_condition", "fill_text": DEFAULT_WEATHER})
    defaults = {"pickup_month": ALL_MONTHS, "fill_text": None, "fill_number": None}
    fills = [{**defaults, **fill} for fill in (*fallbacks, *medians, *modes)]
    fills_by_key = {(fill["column_name"], fill["pickup_month"]): fill for fill in fills}
    return [fills_by_key[key] for key in sorted(fills_by_key)]


def _explode_month_groups(df: DataFrame) -> DataFrame:
    months = array("pickup_month", lit(ALL_MONTHS))
    return df.withColumn("pickup_month", explode(months)).dropna(subset="pickup_month")


def _numeric_medians(train_df: DataFrame) -> DataFrame:
    with_month_df = train_df.withColumn("pickup_month", F.month("pickup_datetime"))
    values_df = with_month_df.unpivot(
        "pickup_month", list(_NUMERIC_COLUMNS), "column_name", "value"
    )
    needs_median = col("column_name").isin(*_SEASONAL_NUMERIC_COLUMNS) | (
        col("pickup_month") == ALL_MONTHS
    )
    exploded_df = _explode_month_groups(values_df).filter(needs_median)
    return exact_quantiles(
        exploded_df, _GROUP_KEYS, nan_to_null("value"), {"fill_number": 0.5}
    )


def _most_frequent_weather(train_df: DataFrame) -> DataFrame:
    """Compute the weather condition mode per month and overall, breaking ties alphabetically."""
    monthly_counts_df = (
        train_df.dropna(subset="weather_condition")
        .groupBy(F.month("pickup_datetime").alias("pickup_month"), "weather_condition")
        .count()
    )
    grouped_counts = _explode_month_groups(monthly_counts_df).groupBy(
        "pickup_month", "weather_condition"
    )
    mode = F.min(struct(-col("trips"), "weather_condition"))["weather_condition"]
    return (
        grouped_counts.agg(F.sum("count").alias("trips"))
        .groupBy("pickup_month")
        .agg(lit("weather_condition").alias("column_name"), mode.alias("fill_text"))
    )


def condition_columns(fills: Sequence[Record]) -> dict[str, Column]:
    """Build traffic, weather, passenger, vendor and store-and-forward features.

    Weather and passenger count are imputed, and each has a flag that marks imputed rows.
    """
    imputed_numeric = {
        name: finite_or_null(
            coalesce(
                nan_to_null(name),
                _lookup_fill_value(fills, name, "fill_number", "double"),
            )
        )
        for name in _NUMERIC_COLUMNS
    }
    weather = coalesce(
        "weather_condition",
        _lookup_fill_value(fills, "weather_condition", "fill_text", "string"),
    )
    vendor = col("vendor_id")
    return {
        "traffic_index": finite_or_null("traffic_index"),
        **{name: imputed_numeric[name] for name in _SEASONAL_NUMERIC_COLUMNS},
        "weather_severity": collection_literal(WEATHER_SEVERITY, "map<string, double>")[
            weather
        ],
        **{
            f"weather_{name.lower()}": indicator(weather == name)
            for name in WEATHER_CATEGORIES
        },
        "passenger_count": imputed_numeric["passenger_count"],
        **{f"vendor_{code}": indicator(vendor == code) for code in VENDORS},
        "store_and_fwd": indicator(col("store_and_fwd_flag") == "Y"),
        "weather_imputed": indicator(isnull("weather_condition")),
        "passenger_count_imputed": indicator(nan_to_null("passenger_count").isNull()),
    }


def _lookup_fill_value(
    fills: Sequence[Record], column: str, field: str, data_type: str
) -> Column:
    """Look up the pickup month's fill value, using the overall value for null or unseen months."""
    fitted_values = {
        fill["pickup_month"]: fill[field]
        for fill in fills
        if fill["column_name"] == column
    }
    values_by_month = [
        fitted_values.get(month, fitted_values[ALL_MONTHS]) for month in range(13)
    ]
    month = coalesce(F.month("pickup_datetime"), lit(ALL_MONTHS))
    return get(collection_literal(values_by_month, f"array<{data_type}>"), month)
