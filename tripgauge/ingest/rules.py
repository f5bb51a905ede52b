"""Row-level validation rules that decide whether a trip is valid or quarantined, and why.

Level 2 rules validate individual fields. Level 4 business rules, whose codes start with ``BR_``,
check cross-field consistency. Each row's ``quarantine_reason`` is the first rule it violates, or
null if the row is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tripgauge.functions.numeric import any_of
from tripgauge.ingest.trips import with_trip_metrics
from tripgauge.operators.keyed import mark_repeats
from tripgauge.operators.rules import RejectionRule, first_violated_rule
from tripgauge.settings import DomainSettings
from tripgauge.sources.schemas import COORDINATES, LABEL, TRIP, WEATHER_FIELDS
from tripgauge.sources.tables import require_schema

REASON_COLUMN = "quarantine_reason"
DUPLICATE_REASON = "DUPLICATE_TRIP_ID"
BUSINESS_RULE_PREFIX = "BR_"


def field_rules(domain: DomainSettings) -> list[RejectionRule]:
    """Return the rules that depend only on a single row and its metrics, in order of precedence."""
    duration_minutes = col(LABEL)
    weather = col("weather_condition")

    def is_out_of_range(column: str) -> Column:
        return ~col(column).between(*domain.range_of(column))

    def is_null_or_out_of_range(column: str) -> Column:
        return coalesce(is_out_of_range(column), lit(True))

    weather_null_count = sum(isnull(name).cast("int") for name in WEATHER_FIELDS)
    return [
        RejectionRule("MISSING_GPS", any_of(map(isnull, COORDINATES))),
        RejectionRule(
            "MISSING_TIMESTAMP", isnull("pickup_datetime") | isnull("dropoff_datetime")
        ),
        RejectionRule("INVALID_TIMESTAMP_ORDER", duration_minutes <= 0),
        RejectionRule(
            "GPS_OUT_OF_BOUNDS", any_of(map(is_null_or_out_of_range, COORDINATES))
        ),
        RejectionRule("DURATION_OUT_OF_RANGE", is_null_or_out_of_range(LABEL)),
        RejectionRule("SPEED_OUT_OF_RANGE", is_null_or_out_of_range("avg_speed_kmph")),
        RejectionRule("INVALID_PASSENGER_COUNT", is_out_of_range("passenger_count")),
        RejectionRule(
            "INVALID_VENDOR",
            isnull("vendor_id") | ~col("vendor_id").isin(*domain.vendors),
        ),
        RejectionRule("UNKNOWN_WEATHER_CATEGORY", ~weather.isin(*domain.weather)),
        RejectionRule(
            "BR_PRECIPITATION_WITHOUT_WET_WEATHER",
            (col("precipitation_mm") > 0) & ~weather.isin(*domain.wet_weather),
        ),
        RejectionRule(
            "BR_SNOW_ABOVE_FREEZING",
            (weather == "Snow")
            & (col("temperature_c") > domain.snow_max_temperature_c),
        ),
        RejectionRule(
            "BR_PARTIAL_WEATHER_RECORD",
            weather_null_count.between(1, len(WEATHER_FIELDS) - 1),
        ),
        RejectionRule(
            "BR_STATIONARY_LONG_TRIP",
            (duration_minutes > domain.stationary_max_minutes)
            & (col("straight_line_km") < domain.stationary_max_km),
        ),
    ]


def apply_field_rules(trips: DataFrame, domain: DomainSettings) -> DataFrame:
    """Add trip metrics and the quarantine reason. Skips the duplicate check, so needs no shuffle."""
    require_schema(trips, TRIP, "the trip feed")
    return with_trip_metrics(trips).withColumn(
        REASON_COLUMN, first_violated_rule(field_rules(domain))
    )


def flag_duplicates(checked_trips: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Flag all but the first row per ``trip_id``, valid or not, overriding any existing reason."""
    flagged = mark_repeats(checked_trips, [*within, "trip_id"], "feed_seq", "_repeat")
    reason = when(col("_repeat"), DUPLICATE_REASON).otherwise(col(REASON_COLUMN))
    return flagged.withColumn(REASON_COLUMN, reason).drop("_repeat")


def apply_validation_rules(
    trips: DataFrame, domain: DomainSettings, within: Sequence[str] = ()
) -> DataFrame:
    """Apply all rules. If ``within`` is given, detect duplicates per group of those columns."""
    return flag_duplicates(apply_field_rules(trips, domain), within)


def is_valid_trip() -> Column:
    return isnull(REASON_COLUMN)


def validated_trips(checked_trips: DataFrame) -> DataFrame:
    """Return the valid rows with their duration and speed. Imputable nulls are left unchanged."""
    return checked_trips.filter(is_valid_trip()).drop("straight_line_km", REASON_COLUMN)


def quarantined_trips(checked_trips: DataFrame) -> DataFrame:
    return checked_trips.filter(~is_valid_trip())
