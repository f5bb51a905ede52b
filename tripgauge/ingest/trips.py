"""Parse, deduplicate and enrich raw trips and compute their metrics, without validating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, length, min_by, trim, when
from pyspark.sql.types import StructField

from tripgauge.functions.clock import date_of, minutes_between
from tripgauge.functions.geo import DROPOFF, PICKUP, haversine_km
from tripgauge.functions.numeric import finite_or_null, nan_to_null
from tripgauge.functions.parsing import parse_number, parse_plain_time, int_or_null
from tripgauge.operators.keyed import get_latest_per_key
from tripgauge.operators.summaries import join_summary, materialize
from tripgauge.sources.schemas import NUMERIC_INPUT_COLUMNS, LABEL, TRIP
from tripgauge.sources.tables import require_columns

_PARSERS = {
    "double": lambda text: finite_or_null(parse_number(text)),
    "int": lambda text: int_or_null(parse_number(text)),
    "timestamp_ntz": parse_plain_time,
}


def parse_text_delivery(raw_trips: DataFrame) -> DataFrame:
    """Parse all-string input into the types of the trip schema. Other columns pass through.

    Unparseable values become null and are counted in ``unparsed_fields`` unless they were blank.
    """
    require_columns(raw_trips, TRIP.names, "the text delivery")
    fields = [field for field in TRIP if field.dataType.simpleString() in _PARSERS]
    non_blank = array(*[length(trim(field.name)) > 0 for field in fields])
    parsed = raw_trips.withColumns(
        {"_filled": non_blank, **{field.name: _parse_field(field) for field in fields}}
    )
    parse_failures = [
        when(col("_filled")[index] & isnull(field.name), 1).otherwise(0)
        for index, field in enumerate(fields)
    ]
    return parsed.select(
        *raw_trips.columns, sum(parse_failures).alias("unparsed_fields")
    )


def _parse_field(field: StructField) -> Column:
    return _PARSERS[field.dataType.simpleString()](trim(field.name))


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Replace NaN with null, and add the duration, ``straight_line_km`` and ``avg_speed_kmph``."""
    minutes = col(LABEL)
    return trips.withColumns(
        {
            **{name: nan_to_null(name) for name in NUMERIC_INPUT_COLUMNS},
            LABEL: minutes_between("pickup_datetime", "dropoff_datetime"),
            "straight_line_km": haversine_km(PICKUP, DROPOFF),
        }
    ).withColumn(
        "avg_speed_kmph", when(minutes > 0, col("straight_line_km") / minutes * 60)
    )


def first_deliveries(trips: DataFrame) -> DataFrame:
    """Return the earliest row per ``trip_id``, with its ``copies`` and ``batches`` counts."""

    def earliest_values(*names: str) -> list[Column]:
        return [min_by(name, "feed_seq").alias(name) for name in names]

    timestamp_columns = ("pickup_datetime", "dropoff_datetime")
    per_batch = trips.groupBy("trip_id", "batch_id").agg(
        *earliest_values("feed_seq", *timestamp_columns), count("*").alias("copies")
    )
    per_trip = per_batch.groupBy("trip_id").agg(
        *earliest_values("feed_seq", "batch_id", *timestamp_columns),
        F.sum("copies").alias("copies"),
        count("*").alias("batches"),
    )
    return per_trip.select(
        "feed_seq", "trip_id", "batch_id", *timestamp_columns, "copies", "batches"
    )


def with_daily_weather(trips: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and ``day_*`` columns, all taken from that date's latest weather report."""
    latest_reports = get_latest_per_key(
        reports.dropna(subset="weather_date"), ["weather_date"], ["report_seq"]
    )
    daily_weather = latest_reports.select(
        col("weather_date").alias("pickup_date"),
        "report_seq",
        col("weather_condition").alias("day_condition"),
        col("temperature_c").alias("day_temperature_c"),
        col("precipitation_mm").alias("day_precipitation_mm"),
        col("wind_kph").alias("day_wind_kph"),
    )
    trips_with_date = trips.withColumn("pickup_date", date_of("pickup_datetime"))
    return join_summary(trips_with_date, materialize(daily_weather), ["pickup_date"])
