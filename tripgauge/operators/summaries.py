"""Helpers to size-check and materialize aggregated tables and join them back to detail rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tripgauge.errors import TooManyRowsError
from tripgauge.sources.scratch import checkpoint

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20

Record = dict[str, Any]


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of records, dropping fields not in the schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def collect_records(
    summary: DataFrame,
    description: str = "a summary",
    max_rows: int = MAX_COLLECTED_ROWS,
) -> list[Record]:
    """Collect all rows as dicts. Raise instead of truncating if there are over ``max_rows``."""
    rows = summary.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"{description} has more than {max_rows} rows")
    return [row.asDict(recursive=True) for row in rows]


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, stopping early if it has more."""
    return not df.select().offset(max_rows).take(1)


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame and return it with whether it is small enough to broadcast.

    The checkpoint tasks measure the size in the same pass, so no rows are collected before the
    size is known.
    """
    row_bytes = lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    can_broadcast = (count("*") <= MAX_BROADCAST_ROWS) & (
        F.sum(row_bytes) <= MAX_BROADCAST_BYTES
    )
    observed = df.observe("is_small", coalesce(can_broadcast, lit(True)))
    checkpointed = checkpoint(observed)
    # An ``Observation`` would wait for a listener event, which a busy application may drop.
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        "is_small"
    ).getBoolean(0)


def materialize(summary: DataFrame) -> DataFrame:
    """Eagerly compute a summary once, so that later uses do not rescan its source rows.

    A small result becomes a local relation. A larger one remains a checkpoint.
    """
    if summary.isLocal():
        return summary
    checkpointed, is_small = checkpoint_and_check_size(summary)
    if not is_small:
        return checkpointed
    arrow_table = checkpointed.toArrow()
    fields = [
        StructField(field.name, field.dataType, nullable=column.null_count > 0)
        for field, column in zip(summary.schema, arrow_table.columns, strict=True)
    ]
    return summary.sparkSession.createDataFrame(arrow_table, StructType(fields))


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the summary's non-key columns to each row, using a null-safe join on ``keys``.

    A local summary is broadcast. Any other is left to adaptive query execution, which measures
    its size and splits skewed partitions. Without join keys, the summary must be a single row and
    is read through a scalar subquery.
    """
    if not keys:
        scalar_summary = summary.select(struct("*")).scalar()
        return df.withColumn("_summary", scalar_summary).select(
            *df.columns, "_summary.*"
        )
    aliases = {key: f"_summary_{key}" for key in keys}
    right_df = summary.withColumnsRenamed(aliases)
    if summary.isLocal():
        right_df = broadcast(right_df)
    join_conditions = [
        (
            equal_null(key, alias)
            if summary.schema[key].nullable
            else col(key) == col(alias)
        )
        for key, alias in aliases.items()
    ]
    return df.join(right_df, join_conditions, how).drop(*aliases.values())
