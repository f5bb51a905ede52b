"""Bin training rows for tree models, using one or two bytes per feature, in size-bounded shards."""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, lit, log1p, pmod, xxhash64

from tripgauge.features.state import FEATURES
from tripgauge.sources.schemas import LABEL
from tripgauge.sources.scratch import get_shared_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin indices of shape (features, rows), log1p(minutes) labels, and row hashes for random sampling.
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]
# One list of chunks per fit set.
Shard = list[list[Chunk]]
# Bin indices of shape (features, rows), and labels in minutes.
LabelledArrays = tuple[np.ndarray, np.ndarray]

# About 45 MB.
ROWS_PER_SHARD = 750_000

_MIN_SAMPLE_ROWS = 10_000
_PIECE_ROWS = 1_000
_PIECES_PER_CHUNK = 40
_BATCHES_PER_CHUNK = 4


@dataclass(frozen=True)
class FitSet:
    """A training subset of ``size`` rows matching ``condition``, with bin edges fit on it alone."""

    condition: Column
    size: int
    edges: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, train: DataFrame, condition: Column, size: int, max_bins: int
    ) -> FitSet:
        """Fit quantile bin edges on a hash-based sample of about ``max(max_bins**2, 10_000)`` rows."""
        is_sampled = pmod(_row_hash(), lit(size)) < max(max_bins**2, _MIN_SAMPLE_ROWS)
        sample = train.filter(condition & is_sampled).select(*FEATURES).toArrow()
        return cls(
            condition,
            size,
            [
                _compute_bin_edges(_to_numpy(column), max_bins)
                for column in sample.columns
            ],
        )

    @property
    def fewest_shards(self) -> int:
        return math.ceil(self.size / ROWS_PER_SHARD)

    @property
    def widths(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges]

    @property
    def unit(self) -> float:
        """Quantization step for targets, which makes their sums exact and order-independent."""
        return 2.0 ** (self.size.bit_length() - 49)


def assign_bins(columns: Sequence[pa.Array], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices of shape (features, rows). A value on an edge goes to the lower bin."""
    bins = np.empty(
        (len(edges), len(columns[0])), np.min_scalar_type(max(map(len, edges)))
    )
    for feature_idx, column in enumerate(columns):
        bins[feature_idx] = np.searchsorted(edges[feature_idx], _to_numpy(column))
    return bins


def round_to_unit(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit) * unit


def build_binned_shards(
    train: DataFrame, fit_sets: Sequence[FitSet], shards: int
) -> RDD[Shard]:
    """Bin the fit sets' rows and distribute them round-robin to checkpointed shards, one per partition."""
    bin_specs = [(fit_set.edges, fit_set.unit) for fit_set in fit_sets]

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        shard_counters = [
            count(partition_id + set_idx) for set_idx in range(len(bin_specs))
        ]
        for batch in batches:
            shard_ids, pieces = [], []
            for set_idx, (edges, unit) in enumerate(bin_specs):
                hashes, labels, *features = batch.filter(batch[set_idx]).columns[
                    len(bin_specs) :
                ]
                chunk = (
                    assign_bins(features, edges),
                    round_to_unit(_to_numpy(labels), unit),
                    hashes.to_numpy(),
                )
                for start in range(0, len(hashes), _PIECE_ROWS):
                    piece = [array[..., start : start + _PIECE_ROWS] for array in chunk]
                    shard_ids.append(next(shard_counters[set_idx]) % shards)
                    pieces.append(pickle.dumps((set_idx, piece)))
            if pieces:
                yield pa.record_batch({"shard": shard_ids, "piece": pieces})

    def assemble_shard(records: Iterable[tuple[int, bytes]]) -> Iterator[Shard]:
        pieces_by_set = [[] for _ in bin_specs]
        for _, payload in records:
            set_idx, piece = pickle.loads(payload)
            pieces_by_set[set_idx].append(piece)
        yield [list(_iter_chunks(pieces)) for pieces in pieces_by_set]

    membership_cols = [
        fit_set.condition.alias(f"_in_{set_idx}")
        for set_idx, fit_set in enumerate(fit_sets)
    ]
    fit_df = train.filter(
        array_contains(F.array([fit_set.condition for fit_set in fit_sets]), True)
    )
    fit_df = fit_df.select(
        *membership_cols,
        _row_hash().alias("_hash"),
        log1p(LABEL).alias(LABEL),
        *FEATURES,
    )
    pieces_rdd = fit_df.mapInArrow(bin_partition, "shard long, piece binary").rdd
    return _checkpoint_partitions(
        train.sparkSession,
        pieces_rdd.partitionBy(shards, int).mapPartitions(assemble_shard),
    )


def for_scoring(
    labelled: DataFrame, edges: Sequence[np.ndarray]
) -> RDD[LabelledArrays]:
    """Bin all rows once into checkpointed chunks, reusable by every ensemble with these bin edges."""

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            minutes, *features = pa.Table.from_batches(chunk_batches).columns
            chunk = assign_bins(features, edges), _to_numpy(minutes)
            yield pa.record_batch({"chunk": [pickle.dumps(chunk)]})

    chunks_rdd = (
        labelled.select(LABEL, *FEATURES).mapInArrow(bin_partition, "chunk binary").rdd
    )
    return _checkpoint_partitions(
        labelled.sparkSession, chunks_rdd.map(lambda row: pickle.loads(row.chunk))
    )


def _checkpoint_partitions(spark: SparkSession, parts: RDD) -> RDD:
    rdd = parts.persist()
    get_shared_folder(spark)
    rdd.checkpoint()
    try:
        rdd.count()
    finally:
        rdd.unpersist(blocking=True)
    return rdd


def _row_hash() -> Column:
    return xxhash64("trip_id", LABEL)


def _iter_chunks(pieces: list[list[np.ndarray]]) -> Iterator[Chunk]:
    """Concatenate pieces into chunks small enough to process within the CPU cache."""
    while pieces:
        chunk_pieces = [pieces.pop() for _ in pieces[:_PIECES_PER_CHUNK]]
        yield tuple(
            np.concatenate(arrays, axis=-1)
            for arrays in zip(*chunk_pieces, strict=True)
        )


def _compute_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, placed at midpoints between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_counts = counts.cumsum()
    edge_ranks = np.arange(1, max_bins)
    nearest_idx = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        edge_ranks * len(sample) / max_bins,
        "right",
    )
    distinct_idx = np.maximum.accumulate(nearest_idx - edge_ranks) + edge_ranks
    return midpoints[distinct_idx[distinct_idx < len(midpoints)]]


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if np.isnan(values).any():
        raise ValueError("trees need a value for every feature and label")
    return values
