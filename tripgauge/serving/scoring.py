"""Score validated trips with a saved model and format the results as responses and log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, struct, to_json

from tripgauge.features.state import FEATURES
from tripgauge.functions.clock import add_minutes
from tripgauge.functions.numeric import round_half_even
from tripgauge.models.registry import DurationModel
from tripgauge.models.regressor import PREDICTION
from tripgauge.settings import ServingSettings
from tripgauge.sources.schemas import PREDICTION_FIELDS

RESPONSE_COLUMNS = (
    "request_seq",
    "trip_index",
    "request_id",
    PREDICTION,
    "distance_km",
    "predicted_dropoff_time",
    "weather_imputed",
    "model_name",
    "model_version",
)


def score_trips(
    trips_df: DataFrame, model: DurationModel, settings: ServingSettings
) -> DataFrame:
    """Score the output of ``accepted_trips`` and add all response and log columns."""
    passthrough_columns = [name for name in trips_df.columns if name not in FEATURES]
    duration_min = greatest(PREDICTION, lit(settings.min_prediction_min))
    return model.predict(trips_df, passthrough_columns).withColumns(
        {
            PREDICTION: duration_min,
            "predicted_dropoff_time": add_minutes("pickup_datetime", duration_min),
            "predicted_at_utc": col("received_at_utc"),
            "distance_km": col("haversine_km"),
            "weather_imputed": isnull("weather_condition"),
            "model_name": lit(model.regressor.model_type),
            "model_version": lit(str(model.version)),
            "latency_ms": lit(None).cast("double"),
            "features_json": to_json(struct(*FEATURES)),
        }
    )


def answers(
    trips_df: DataFrame, model: DurationModel, settings: ServingSettings
) -> DataFrame:
    """Run ``score_trips`` and select only the response and log columns."""
    columns = dict.fromkeys([*RESPONSE_COLUMNS, *PREDICTION_FIELDS])
    return score_trips(trips_df, model, settings).select(*columns)


def to_log_entries(scored_df: DataFrame) -> DataFrame:
    """Select the log columns, plus ``request_seq`` as a tiebreaker for equal timestamps."""
    return scored_df.select("request_seq", *PREDICTION_FIELDS)


def to_responses(log_df: DataFrame) -> DataFrame:
    """Format logged predictions as client responses, with rounded values and the dropoff time."""
    return log_df.select(
        "request_id",
        round_half_even(PREDICTION, 2).alias(PREDICTION),
        add_minutes("pickup_datetime", PREDICTION).alias("predicted_dropoff_time"),
        round_half_even("distance_km", 3).alias("distance_km"),
        "model_name",
        "model_version",
        round_half_even("latency_ms", 3).alias("latency_ms"),
        "weather_imputed",
    )
