"""Profile datasets before model training."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, sqrt, when

from tripgauge.concurrency import run_concurrently
from tripgauge.errors import MissingInputError
from tripgauge.operators.covariance import compute_co_moments
from tripgauge.operators.metrics import compute_column_moments
from tripgauge.operators.summaries import Record, from_records
from tripgauge.sources.tables import list_data_files, read_with_inferred_schema

log = logging.getLogger(__name__)

_MIN_USEFUL_STDDEV = 0.001
_TABLE_SIZE_SCHEMA = "stage string, row_count long, column_count int, size_bytes long, bytes_per_row double"


def feature_health(
    df: DataFrame, features: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each feature's invalid count, summary statistics and variance rank (``top_n`` only)."""
    variance = col("sample_variance")
    rank = row_number().over(Window.orderBy(variance.desc(), "column_name"))
    is_varied = (col("max_value") > col("min_value")) & (
        sqrt(variance) > _MIN_USEFUL_STDDEV
    )
    return compute_column_moments(df, [], features).select(
        col("column_name").alias("feature"),
        (col("row_count") - col("value_count")).alias("bad_values"),
        "min_value",
        "max_value",
        "mean_value",
        variance,
        coalesce(is_varied, lit(False)).alias("is_varied"),
        when(rank <= top_n, rank).alias("variance_rank"),
    )


def top_correlations(
    df: DataFrame, columns: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of the ``top_n`` columns by variance."""
    moments = compute_co_moments(df, columns)
    sum_squares = np.where(moments.varies, np.diag(moments.scatter), 0.0)
    top_indices = sorted(
        range(len(columns)), key=lambda index: (-sum_squares[index], columns[index])
    )[:top_n]

    def correlation(a: int, b: int) -> float | None:
        if not (sum_squares[a] and sum_squares[b]):
            return None
        co_moment = moments.scatter[min(a, b), max(a, b)]
        return float(
            np.clip(co_moment / np.sqrt(sum_squares[a] * sum_squares[b]), -1, 1)
        )

    records = [
        {
            "feature_a": columns[a],
            "feature_b": columns[b],
            "correlation": correlation(a, b),
        }
        for a in top_indices
        for b in top_indices
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return from_records(df.sparkSession, records, schema)


def describe_table_sizes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return each table's row count, column count and size in bytes, or nulls if it is unreadable."""
    actions = [
        partial(_get_table_size, spark, stage, path) for stage, path in paths.items()
    ]
    return from_records(spark, run_concurrently(spark, *actions), _TABLE_SIZE_SCHEMA)


def _get_table_size(spark: SparkSession, stage: str, path: str) -> Record:
    try:
        df = read_with_inferred_schema(spark, path)
        row_count = df.count()
        size_bytes = list_data_files(spark, path).agg(F.sum("length")).first()[0]
    except (MissingInputError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "cannot measure the %s table: %s", stage, str(error).splitlines()[0]
        )
        return {"stage": stage}
    return {
        "stage": stage,
        "row_count": row_count,
        "column_count": len(df.columns),
        "size_bytes": size_bytes,
        "bytes_per_row": size_bytes / row_count if row_count else 0.0,
    }
