"""Validate JSON prediction requests against a strict schema and parse them into typed trips.

Each request is validated within its own row using array functions. This way the body is parsed
once, one invalid trip can reject its whole request without a shuffle, and the same plan runs on
a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    transform,
    when,
)

from tripgauge.functions.parsing import (
    parse_iso_wall_clock,
    parse_json,
    parse_number,
    int_or_null,
)
from tripgauge.operators.reshape import record
from tripgauge.settings import DomainSettings, Settings
from tripgauge.sources.schemas import COORDINATES, TRIP_REQUESTS, WEATHER_FIELDS
from tripgauge.sources.tables import require_columns

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"

_TRIP_MAP_TYPE = "map<string, string>"
_TRIP_ARRAY_TYPE = f"array<{_TRIP_MAP_TYPE}>"


@dataclass(frozen=True)
class _FieldSpec:
    """Parser, validator and missing-value handling for one trip field."""

    name: str
    read: Callable[[Column], Column]
    accept: Callable[[Column], Column]
    required: bool = False
    default: Any = None

    @property
    def nullable(self) -> bool:
        return not self.required and self.default is None


def _build_field_specs(domain: DomainSettings) -> list[_FieldSpec]:
    """Build the field specs. Each ``accept`` returns the typed value, or null if it is invalid."""

    def in_range(name: str) -> Callable[[Column], Column]:
        return lambda value: when(value.between(*domain.range_of(name)), value)

    def one_of(choices: Sequence) -> Callable[[Column], Column]:
        return lambda value: when(value.isin(*choices), value)

    def as_int(validator: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda value: int_or_null(validator(value))

    def identity(value: Column) -> Column:
        return value

    return [
        _FieldSpec("pickup_datetime", parse_iso_wall_clock, identity, required=True),
        *(
            _FieldSpec(name, parse_number, in_range(name), required=True)
            for name in COORDINATES
        ),
        _FieldSpec(
            "passenger_count", parse_number, as_int(in_range("passenger_count"))
        ),
        _FieldSpec(
            "vendor_id", parse_number, as_int(one_of(domain.vendors)), default=1
        ),
        _FieldSpec(
            "store_and_fwd_flag", identity, one_of(domain.forwarding_flags), default="N"
        ),
        _FieldSpec("weather_condition", identity, one_of(domain.weather)),
        *(
            _FieldSpec(name, parse_number, in_range(name))
            for name in WEATHER_FIELDS[1:]
        ),
        _FieldSpec(
            "traffic_index", parse_number, in_range("traffic_index"), required=True
        ),
    ]


def check_calls(requests_df: DataFrame, settings: Settings) -> DataFrame:
    """Validate requests, replacing ``body`` with a ``trips`` array of ``values`` and ``errors``.

    The array is null if the body cannot be parsed or has the wrong structure.
    """
    require_columns(requests_df, TRIP_REQUESTS.names, "the table of calls")
    specs = _build_field_specs(settings.domain)
    trips = _parse_trip_maps(settings.serving.max_batch_trips)
    for step in (
        _reverse_map_entries,
        lambda trip: _extract_raw_fields(trip, specs),
        lambda trip: _with_values(
            trip, {s.name: s.read(trip["texts"][s.name]) for s in specs}
        ),
        lambda trip: _with_values(
            trip, {s.name: s.accept(trip["values"][s.name]) for s in specs}
        ),
        lambda trip: _with_field_errors(trip, specs),
        lambda trip: _with_weather_error(trip, settings.domain),
    ):
        trips = transform(trips, step)
    return requests_df.withColumn("trips", trips).drop("body")


def call_errors(checked: DataFrame) -> DataFrame:
    """Return one row per error, with the request columns, ``trip_index``, ``field`` and ``error``.

    A malformed body is reported with a ``trip_index`` of -1.
    """
    request_columns = checked.drop("trips").columns
    trips_df = checked.select(
        *request_columns, posexplode_outer("trips").alias("trip_index", "trip")
    )
    errors = coalesce("trip.errors", array(_error(lit("body"), lit("malformed"))))
    return trips_df.select(*request_columns, "trip_index", inline(errors)).fillna(
        {"trip_index": -1}
    )


def accepted_trips(checked: DataFrame) -> DataFrame:
    """Explode valid requests into typed trip rows, adding the trip index to multi-trip request IDs."""
    is_valid = size(flatten(col("trips")["errors"])) == 0
    trips_df = checked.select(
        "request_seq",
        "request_id",
        "received_at_utc",
        (size("trips") > 1).alias("shared"),
        posexplode(when(is_valid, col("trips")["values"])).alias("trip_index", "trip"),
    )
    trip_id = concat_ws("-", "request_id", when(col("shared"), col("trip_index")))
    return trips_df.select(
        "request_seq",
        "trip_index",
        trip_id.alias("request_id"),
        "received_at_utc",
        "trip.*",
    )


def _parse_trip_maps(max_trips: int) -> Column:
    """Parse the body into an array of string maps, one per trip, or null if it is malformed."""
    body = col("body")

    def extract_trips(payload: Column) -> Column:
        has_only_trips_key = array_distinct(map_keys(payload)) == array(lit("trips"))
        return when(has_only_trips_key, element_at(map_values(payload), -1))

    def is_well_formed(trips: Column) -> Column:
        return size(trips).between(1, max_trips) & forall(trips, isnotnull)

    def parse_last_value(value_type: str) -> Column:
        return transform(
            array(parse_json(body, f"map<string, {value_type}>")), extract_trips
        )[0]

    # Earlier values of a duplicate key may have any type, so fall back to reading the last value as
    # a string. It is a JSON array, not a quoted one, only if the body ends with its closing bracket.
    trips_json = when(body.rlike(r"\]\s*\}\s*\z"), parse_last_value("string"))
    batch = coalesce(
        parse_last_value(_TRIP_ARRAY_TYPE), from_json(trips_json, _TRIP_ARRAY_TYPE)
    )
    single = array(parse_json(body, _TRIP_MAP_TYPE))
    candidate = array(when(col("endpoint") == SINGLE_ENDPOINT, single).otherwise(batch))
    return get(F.filter(candidate, is_well_formed), 0)


def _reverse_map_entries(trip: Column) -> Column:
    """Reverse the entries so lookups find the last value of a duplicate key (Spark keeps all)."""
    return record({"keys": reverse(map_keys(trip)), "texts": reverse(map_values(trip))})


def _extract_raw_fields(trip: Column, specs: Sequence[_FieldSpec]) -> Column:
    keys, raw_values = trip["keys"], trip["texts"]
    by_name = {
        spec.name: get(raw_values, array_position(keys, spec.name) - 1)
        for spec in specs
    }
    return record({"keys": keys, "texts": record(by_name)})


def _with_values(trip: Column, values: dict[str, Column]) -> Column:
    return record(
        {"keys": trip["keys"], "texts": trip["texts"], "values": record(values)}
    )


def _with_field_errors(trip: Column, specs: Sequence[_FieldSpec]) -> Column:
    keys = trip["keys"]
    raw_values = trip["texts"]
    values = trip["values"]

    def build_field_error(spec: _FieldSpec) -> Column:
        is_present = (
            raw_values[spec.name].isNotNull()
            if spec.nullable
            else array_contains(keys, spec.name)
        )
        error_type = when(is_present, "invalid").otherwise(
            "missing" if spec.required else None
        )
        return _error(lit(spec.name), when(values[spec.name].isNull(), error_type))

    unknown_keys = array_except(keys, lit([spec.name for spec in specs]))
    errors = concat(
        F.filter(
            array(*map(build_field_error, specs)),
            lambda item: item["error"].isNotNull(),
        ),
        transform(unknown_keys, lambda key: _error(key, lit("unknown"))),
    )
    with_defaults = {
        spec.name: coalesce(values[spec.name], lit(spec.default)) for spec in specs
    }
    return record({"values": record(with_defaults), "errors": errors})


def _with_weather_error(trip: Column, domain: DomainSettings) -> Column:
    """Flag partial weather data or precipitation in dry weather. Field errors take precedence."""
    values, errors = trip["values"], trip["errors"]
    non_null_count = sum(
        values[name].isNotNull().cast("int") for name in WEATHER_FIELDS
    )
    is_dry = ~values["weather_condition"].isin(*domain.wet_weather)
    error_type = when(
        non_null_count.between(1, len(WEATHER_FIELDS) - 1), "partial"
    ).when((values["precipitation_mm"] > 0) & is_dry, "contradiction")
    weather_error = when(
        (size(errors) == 0) & error_type.isNotNull(),
        array(_error(lit("weather"), error_type)),
    )
    return record({"values": values, "errors": coalesce(weather_error, errors)})


def _error(field: Column, error_type: Column) -> Column:
    return record({"field": field, "error": error_type})
