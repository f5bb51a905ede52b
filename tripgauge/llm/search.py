"""Exact top-k search by integer inner product, using one KD-tree per shard.

Queries are grouped into blocks and search the shards in waves that grow by a factor of eight. After
each wave, every query's kth-best score becomes its threshold for the next, pruning tree nodes and
filtering out results that cannot reach the top k before they are shuffled. Neither the vectors nor
the queries are collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tripgauge.errors import SettingsError
from tripgauge.llm.kdtree import NO_SCORE, KDTree, TopKSearch
from tripgauge.operators.summaries import from_records
from tripgauge.sources.scratch import checkpoint

_WAVE_GROWTH_FACTOR = 8
_MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"


class VectorIndex(NamedTuple):
    """A sharded KD-tree index. ``trees`` has one (``shard``, ``tree``) row per non-empty shard."""

    trees: DataFrame
    shards: int


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite component, or is large enough
    that an inner product could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    sq_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(sq_norm_bound < 9e18, transform(scaled, lambda x: floor(x)))


def build_index(
    vectors: DataFrame, shard_size: int = 8_192, leaf_size: int = 128
) -> VectorIndex:
    """Index rows of ``vec_id`` and integer ``vector``, skipping those where either is null.

    Rows are hash-partitioned by row id rather than by content, so duplicates do not cause skew.
    """
    rows = _with_row_ids(vectors)
    num_shards = max(math.ceil(rows.count() / shard_size), 1)

    def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        points = _to_matrix(shard["vector"].combine_chunks())
        tree = KDTree.build(shard["vec_id"].to_numpy(), points, leaf_size)
        return pa.table({"shard": list(key), "tree": [tree.to_bytes()]})

    by_shard = rows.withColumn(
        "shard", pmod(xxhash64("number"), lit(num_shards))
    ).groupBy("shard")
    return VectorIndex(
        checkpoint(by_shard.applyInArrow(build_tree, "shard long, tree binary")),
        num_shards,
    )


def search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_size: int = 2_048,
) -> DataFrame:
    """Return up to ``k`` best matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns as the indexed table; rows with a null are ignored. Ties are
    broken by the smaller ``vec_id``. Duplicate rows are kept, both as queries and as results;
    ``skip_own_id`` excludes every row with the query's id. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise SettingsError("k must be at least 1")
    query_rows = _with_row_ids(queries).toDF("query", "query_id", "vector")
    num_blocks = max(math.ceil(query_rows.count() / block_size), 1)
    search_fn = partial(_search_tiles, k=k, skip_own_id=skip_own_id)
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    top_k = from_records(queries.sparkSession, [], f"{_MATCH_SCHEMA}, rank int")

    for first_step, last_step in _iter_wave_ranges(index.shards):
        thresholds = top_k.filter(col("rank") == k).select("query", "score", "vec_id")
        start_shard = col("block") * max(index.shards // num_blocks, 1)
        tiles = (
            query_rows.join(thresholds, "query", "left")
            .groupBy(pmod(xxhash64("query"), lit(num_blocks)).alias("block"))
            .agg(
                collect_list(struct(*query_rows.columns, "score", "vec_id")).alias(
                    "queries"
                )
            )
            .withColumn("step", explode(sequence(lit(first_step), lit(last_step))))
            .select(
                ((start_shard + col("step")) % index.shards).alias("shard"), "queries"
            )
            .join(index.trees.hint("merge"), "shard")
        )
        candidates = tiles.select("tree", "queries").mapInArrow(
            search_fn, _MATCH_SCHEMA
        )
        ranked = (
            top_k.drop("rank")
            .union(candidates)
            .withColumn("rank", row_number().over(rank_window))
        )
        top_k = checkpoint(ranked.filter(col("rank") <= k))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    """Add a unique row id, ``number``, and drop rows with nulls. Checkpointing keeps ids stable."""
    columns = [col("vec_id").cast("long"), col("vector").cast("array<long>")]
    rows = vectors.select(monotonically_increasing_id().alias("number"), *columns)
    return checkpoint(rows.dropna())


def _iter_wave_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield each wave's first and last step. A step is an offset from a block's start shard."""
    start = 0
    while start < num_shards:
        end = min(max(start * _WAVE_GROWTH_FACTOR, 1), num_shards)
        yield start, end - 1
        start = end


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized_tree, query_block in zip(batch["tree"], batch["queries"]):
            tree = KDTree.from_bytes(serialized_tree.as_py())
            query, query_id, vectors, *threshold_cols = query_block.values.flatten()
            thresholds = np.column_stack(
                [column.fill_null(NO_SCORE).to_numpy() for column in threshold_cols]
            )
            excluded_ids = query_id.to_numpy()[:, None][:, : int(skip_own_id)]
            dim = tree.points.shape[1]
            search = TopKSearch(
                tree, _to_matrix(vectors, dim)[:, :dim], excluded_ids, thresholds, k
            )
            search.run()

            wins_tie = (search.scores == thresholds[:, :1]) & (
                search.ids < thresholds[:, 1:]
            )
            row_idx, col_idx = np.nonzero(
                (search.scores > thresholds[:, :1]) | wins_tie
            )
            columns = {
                "query": query.take(row_idx),
                "query_id": query_id.take(row_idx),
                "vec_id": search.ids[row_idx, col_idx],
                "score": search.scores[row_idx, col_idx],
            }
            yield pa.record_batch(columns)


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
