"""Strict parsers for numbers, timestamps and JSON. Malformed input becomes null.

Spark's built-in casts are lenient: they accept ``2f`` and ``inf`` as numbers and ``2025`` as a
timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_add,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    rpad,
    size,
    substring,
    substring_index,
    transform,
    translate,
    weekday,
    weekofyear,
    when,
    xxhash64,
    year,
)

_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_HOUR = "(?:[01][0-9]|2[0-3])"
_SIXTY = "[0-5][0-9]"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = f"{_HOUR}:{_SIXTY}:{_SIXTY}"
_UTC_OFFSET_PATTERN = f"(?:Z|[+-]{_HOUR}(?::?{_SIXTY})?)?"
_PLAIN_TIMESTAMP_PATTERN = rf"\A({_DATE}[T ]{_CLOCK}(?:\.[0-9]{{1,6}})?)\z"
_COMMON_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_DATE}T{_CLOCK}(?:\.[0-9]++)?){_UTC_OFFSET_PATTERN}\z"
)
# A calendar, week or ordinal date, then a time to the hour or finer, with or without separators.
_GENERAL_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}(-?)(?:[0-9]{2}\2[0-9]{2}|W[0-9]{2}\2[1-7]|[0-9]{3})"
    rf"T{_HOUR}(?:(:?){_SIXTY}(?:\3{_SIXTY}(?:[.,][0-9]++)?)?)?){_UTC_OFFSET_PATTERN}\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign and exponent. Overflow yields infinity."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def int_or_null(number: Column) -> Column:
    """Cast to a 32-bit integer, or return null if the number is fractional or out of range."""
    return when(number == rint(number), number.try_cast("int"))


def parse_plain_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, with a space or T separator and up to six fractional digits."""
    return regexp_extract(text, _PLAIN_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_iso_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as wall-clock time. Any UTC offset is dropped, not applied."""
    common_timestamp = regexp_extract(text, _COMMON_ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    compact_text = translate(
        regexp_extract(text, _GENERAL_ISO_TIMESTAMP_PATTERN, 1), ",-:", "."
    )
    return coalesce(
        common_timestamp,
        transform(array(compact_text), _parse_compact_iso_timestamp)[0],
    )


def _parse_compact_iso_timestamp(text: Column) -> Column:
    """Parse forms like ``20240715T0830``, ``2024W291T08`` or ``2024197T083000.5``; null if invalid."""
    date_part = substring_index(text, "T", 1)
    time_part = substring_index(text, "T", -1)

    def extract_int(start: int, length: int) -> Column:
        return substring(date_part, start, length).try_cast("int")

    def make_date(month: Column, day: Column) -> Column:
        return concat_ws("-", substring(date_part, 1, 4), month, day).try_cast("date")

    jan_4 = make_date(lit(1), lit(4))  # January 4 is always in ISO week 1.
    week_date = date_add(
        jan_4, 7 * (extract_int(6, 2) - 1) + extract_int(8, 1) - 1 - weekday(jan_4)
    )
    ordinal_date = date_add(jan_4, extract_int(5, 3) - 4)
    parsed_date = (
        when(
            date_part.contains("W"),
            when(weekofyear(week_date) == extract_int(6, 2), week_date),
        )
        .when(
            F.length(date_part) == 7,
            when(year(ordinal_date) == extract_int(1, 4), ordinal_date),
        )
        .when(F.length(date_part) == 8, make_date(extract_int(5, 2), extract_int(7, 2)))
    )
    padded_time = rpad(time_part, greatest(F.length(time_part), lit(6)), "0")
    formatted_time = regexp_replace(padded_time, "^(..)(..)", " $1:$2:")
    return concat(parsed_date.cast("string"), formatted_time).try_cast("timestamp_ntz")


def parse_json(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, or return null unless it is exactly one standard JSON value.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an object whose last key is a sentinel, the text's own hash. The parser reaches
    that key only if the text has no trailing content and does not close the object early.
    """
    sentinel_key = xxhash64(text).cast("string")
    wrapped = concat(lit('{"value":['), text, lit('],"'), sentinel_key, lit('":[]}'))
    parsed = from_json(
        wrapped, f"map<string, array<{data_type}>>", _STRICT_JSON_OPTIONS
    )

    def is_well_formed(envelope: Column) -> Column:
        has_sentinel = (size(envelope) == 2) & envelope[sentinel_key].isNotNull()
        return has_sentinel & (size(envelope["value"]) == 1)

    return get(get(F.filter(array(parsed), is_well_formed), 0)["value"], 0)
