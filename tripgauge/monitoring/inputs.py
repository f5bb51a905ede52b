"""Drift and training-serving skew checks on logged features. Neither requires labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tripgauge.concurrency import spread
from tripgauge.drift.checks import mean_shift
from tripgauge.features.stateless import calendar_columns, geometry_columns
from tripgauge.functions.clock import date_of
from tripgauge.functions.parsing import parse_json
from tripgauge.functions.status import grade_level
from tripgauge.operators.metrics import compute_column_moments
from tripgauge.operators.reshape import aggregate_and_stack
from tripgauge.operators.summaries import Record
from tripgauge.settings import DriftSettings
from tripgauge.sources.schemas import COORDINATES, NUMERIC_INPUT_COLUMNS

# Features are logged to six decimal places, so even correct values differ slightly when recomputed.
_SKEW_TOLERANCE = 0.0001


def _parse_logged_numbers(names: Sequence[str]) -> Column:
    """Parse the given ``features_json`` keys into a struct of doubles; non-numbers become null."""
    fields = ", ".join(f"{name}: double" for name in names)
    return parse_json(col("features_json"), f"struct<{fields}>")


def daily_input_drift(
    log_df: DataFrame, train_moments: Sequence[Record], thresholds: DriftSettings
) -> DataFrame:
    """Compute the shift of the logged mean from the training mean per day and numeric input."""
    parsed_df = spread(log_df).withColumn(
        "logged", _parse_logged_numbers(NUMERIC_INPUT_COLUMNS)
    )
    inputs_df = parsed_df.select(
        date_of("predicted_at_utc").alias("log_date"), "logged.*"
    )
    shift = mean_shift(col("mean_value"), train_moments)
    status = grade_level(
        shift,
        warn_from=thresholds.mean_shift_sd_warn,
        fail_from=thresholds.mean_shift_sd_fail,
    )
    return compute_column_moments(
        inputs_df, ["log_date"], NUMERIC_INPUT_COLUMNS
    ).select(
        "log_date",
        col("column_name").alias("feature"),
        col("value_count").alias("observed_rows"),
        col("mean_value").alias("observed_mean"),
        shift.alias("mean_shift_sd"),
        status.alias("status"),
    )


def serving_skew(
    log_df: DataFrame, holidays: Sequence[date], rush_hours: Sequence[int]
) -> DataFrame:
    """Count logged values that differ from recomputed ones per model version and stateless feature.

    The features are recomputed with the same expressions used in training.
    """
    recomputed = {**geometry_columns(), **calendar_columns(holidays, rush_hours)}
    logged = col("logged")
    diffs_df = (
        spread(log_df)
        .withColumn("logged", _parse_logged_numbers([*COORDINATES, *recomputed]))
        .withColumns({name: logged[name] for name in COORDINATES})
        .select(
            "model_version",
            *[
                F.abs(logged[name] - value).alias(name)
                for name, value in recomputed.items()
            ],
        )
    )
    return aggregate_and_stack(
        diffs_df.groupBy("model_version"),
        [
            {
                "feature": lit(name),
                "compared_rows": count(name),
                "missing_rows": count("*") - count(name),
                "mismatched_rows": count_if(col(name) > _SKEW_TOLERANCE),
            }
            for name in recomputed
        ],
    )
