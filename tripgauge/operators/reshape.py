"""Reshape DataFrames from wide to long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline, struct

from tripgauge.functions.numeric import is_finite

Fields = Mapping[str, Column]


def record(fields: Fields) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def stack_records(
    df: DataFrame, id_columns: Sequence[str], records: Sequence[Fields]
) -> DataFrame:
    """Explode each input row into one row per record, retaining ``id_columns``."""
    return df.select(*id_columns, inline(array(*map(record, records))))


def aggregate_and_stack(grouped: GroupedData, records: Sequence[Fields]) -> DataFrame:
    """Compute records of aggregates in a single pass and return one row per group and record.

    Aggregating in wide format and stacking afterwards avoids exploding the input rows.
    """
    wide_df = grouped.agg(array(*map(record, records)).alias("_records"))
    return wide_df.select("*", inline("_records")).drop("_records")


def unpivot_finite_values(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, keeping only finite values."""
    long_df = df.unpivot(list(id_columns), list(columns), "column_name", "value")
    return long_df.filter(is_finite("value"))
