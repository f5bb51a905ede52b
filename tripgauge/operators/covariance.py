"""Single-pass means and covariances of many columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripgauge.errors import TooFewRowsError

_CELL_SCHEMA = (
    "block int, cell long, rows long, mean_a double, mean_b double, scatter double, "
)
_CELL_SCHEMA += "low double, high double"


@dataclass(frozen=True)
class CoMoments:
    """Sufficient statistics for least squares. Adding two instances pools their samples.

    ``scatter`` is the scatter matrix: the summed products of the columns' deviations from ``mean``.
    """

    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        return (self.low < self.high) & (np.diag(self.scatter) > 0)

    def __add__(self, other: CoMoments) -> CoMoments:
        count = self.rows + other.rows
        delta = other.mean - self.mean
        return CoMoments(
            count,
            self.mean + delta * (other.rows / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.rows * other.rows / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def compute_co_moments(df: DataFrame, columns: Sequence[str]) -> CoMoments:
    """Compute the co-moments over all rows. The columns must contain finite doubles."""
    moments_by_block = compute_co_moments_by_block(df, columns, lit(0))
    if not moments_by_block:
        raise TooFewRowsError("there are no rows to measure")
    return moments_by_block[0]


def compute_co_moments_by_block(
    df: DataFrame, columns: Sequence[str], block: Column
) -> dict[int, CoMoments]:
    """Compute the co-moments per value of ``block``, a low-cardinality integer column.

    Each partition is reduced to one matrix per block, and Spark merges the matrices element-wise.
    Values are always centered, so a column far from zero loses no precision.
    """
    num_columns = len(columns)
    weight = col("rows")
    cell_window = Window.partitionBy("block", "cell")

    def subtract_pooled_mean(mean_col: str) -> Column:
        return col(mean_col) - F.sum(weight * col(mean_col)).over(cell_window) / F.sum(
            weight
        ).over(cell_window)

    merged_df = (
        _compute_partial_cells(df.select(block.cast("int"), *columns), num_columns)
        .withColumn(
            "between",
            weight * subtract_pooled_mean("mean_a") * subtract_pooled_mean("mean_b"),
        )
        .groupBy("block", "cell")
        .agg(
            F.sum(weight).alias("rows"),
            (F.sum(weight * col("mean_b")) / F.sum(weight)).alias("mean"),
            F.sum(col("scatter") + col("between")).alias("scatter"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    moments_by_block = {}
    for block_id, cells in (
        merged_df.toArrow().sort_by("cell").to_pandas().groupby("block")
    ):
        first_row = cells[:num_columns]
        moments_by_block[int(block_id)] = CoMoments(
            rows=int(cells["rows"].iloc[0]),
            mean=first_row["mean"].to_numpy(),
            scatter=cells["scatter"].to_numpy().reshape(num_columns, num_columns),
            low=first_row["low"].to_numpy(),
            high=first_row["high"].to_numpy(),
        )
    return moments_by_block


def _compute_partial_cells(df: DataFrame, num_columns: int) -> DataFrame:
    """Return partial aggregates per partition, block and column pair.

    ``low`` and ``high`` are the minimum and maximum of the pair's second column.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            block_ids = batch.column(0).to_numpy()
            matrix = np.stack([column.to_numpy() for column in batch.columns[1:]])
            for block_id in np.unique(block_ids):
                values = matrix[:, block_ids == block_id]
                initial = (values[:, 0].copy(), 0, 0.0, 0.0, np.inf, -np.inf)
                origin, count, sums, products, low, high = totals.get(block_id, initial)
                offsets = values - origin[:, None]
                totals[block_id] = (
                    origin,
                    count + values.shape[1],
                    sums + offsets.sum(axis=1),
                    products + offsets @ offsets.T,
                    np.minimum(low, values.min(axis=1)),
                    np.maximum(high, values.max(axis=1)),
                )
        for block_id, (origin, count, sums, products, low, high) in totals.items():
            mean = origin + sums / count
            yield pa.record_batch(
                {
                    "block": np.full(num_columns**2, block_id, np.int32),
                    "cell": np.arange(num_columns**2),
                    "rows": np.full(num_columns**2, count),
                    "mean_a": np.repeat(mean, num_columns),
                    "mean_b": np.tile(mean, num_columns),
                    "scatter": (products - np.outer(sums, sums) / count).ravel(),
                    "low": np.tile(low, num_columns),
                    "high": np.tile(high, num_columns),
                }
            )

    return df.mapInArrow(reduce_partition, _CELL_SCHEMA)
