"""Column helpers for null handling, indicators, literals and exact rounding."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nanvl,
    rint,
    signum,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return when(is_finite(value), value)


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None))


def null_to_nan(value: ColumnOrName) -> Column:
    return coalesce(value, lit(math.nan))


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, for lookups too small to justify a join."""
    return from_json(lit(json.dumps(value)), data_type)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round the stored binary value to at most seven decimals, matching Python's ``round``.

    Spark's ``bround`` rounds the decimal representation, so it treats 2.675 as a tie although the
    double is slightly smaller. This splits the value into high and low parts that scale exactly,
    then uses the recovered rounding error to resolve apparent ties.
    """
    value, scale = as_column(value), 10.0**decimals
    scaled = value * scale
    high_part = value.cast("float").cast("double")
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    tie_correction = when(
        F.abs(scaled % 1) == 0.5, signum(rounding_error) / 4
    ).otherwise(0.0)
    return rint(scaled + tie_correction) / scale
