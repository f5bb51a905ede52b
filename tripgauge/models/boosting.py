"""Train several gradient-boosted ensembles together, sharing one Spark job per tree level.

Executors cache each row's residuals. Tasks aggregate them into histograms by node, feature and bin,
and the driver selects splits from the merged histograms, whose size is independent of row count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tripgauge.concurrency import run_concurrently
from tripgauge.models.binning import FitSet, Shard, build_binned_shards, round_to_unit
from tripgauge.models.growth import (
    SAMPLING_BUCKETS,
    TreeParams,
    assign_sampling_buckets,
    sample_node_features,
)
from tripgauge.models.histograms import (
    BundledRows,
    assign_histogram_slots,
    derive_sibling_histograms,
)
from tripgauge.models.nodes import (
    Tree,
    find_leaves,
    take_unchecked,
    init_tree,
    split_level_from_flat_histograms,
    sum_leaf_values,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHARDS_TO_DRIVER = 48

# Recompute residuals from the shards after this many trees to keep the RDD lineage short.
_TREES_PER_LINEAGE = 25
_MAX_ROWS_WITH_RESIDUALS = 250_000

# A fit set index and the hyperparameters to train with on that fit set.
FitSpec = tuple[int, TreeParams]
# A shard's rows indexed by fit set, and their residuals keyed by fit ID.
_BoostingState = tuple[list[BundledRows], dict[int, np.ndarray]]
_Histograms = dict[int, np.ndarray]
# A fit set's bin count per feature and its rounding unit.
_Scale = tuple[list[int], float]


def fit_boosted_trees(
    train: DataFrame, fit_sets: Sequence[FitSet], fits: Sequence[FitSpec]
) -> list[list[Tree]]:
    """Train one ensemble per fit. An ensemble's prediction is the sum of its trees' leaf values.

    The first tree fits the targets. Each later tree takes a step of ``learning_rate`` along the
    negative gradient of the squared error, which is twice the residual.
    """
    if all(fit_set.fewest_shards == 1 for fit_set in fit_sets):
        return _boost_single_shard(train, fit_sets, fits)
    return _boost_distributed(train, fit_sets, fits)


def _boost_distributed(
    train: DataFrame, fit_sets: Sequence[FitSet], fits: Sequence[FitSpec]
) -> list[list[Tree]]:
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    shards_per_core = math.ceil(
        max(fit_set.size for fit_set in fit_sets)
        / (num_cores * _MAX_ROWS_WITH_RESIDUALS)
    )
    shards = build_binned_shards(train, fit_sets, num_cores * shards_per_core)
    scales = [(fit_set.widths, fit_set.unit) for fit_set in fit_sets]
    ensembles = [[] for _ in fits]
    cached_rdds = []

    def aggregate_histograms(
        compute_histograms: Callable[[_BoostingState], _Histograms],
    ) -> _Histograms:
        partials = cached_rdds[-1].map(compute_histograms)
        reduce_on_driver = partials.getNumPartitions() <= MAX_SHARDS_TO_DRIVER
        return (
            partials.reduce(_merge_histograms)
            if reduce_on_driver
            else partials.treeReduce(_merge_histograms)
        )

    try:
        for tree_idx in range(max(tree_params.trees for _, tree_params in fits)):
            active_fits = {
                fit_id: fit
                for fit_id, fit in enumerate(fits)
                if tree_idx < fit[1].trees
            }
            if tree_idx % _TREES_PER_LINEAGE:
                base_rdd, pending_trees = cached_rdds[-1], {
                    fit_id: ensembles[fit_id][-1:] for fit_id in active_fits
                }
            else:
                base_rdd = shards.map(partial(_init_state, scales, active_fits))
                pending_trees = {
                    fit_id: list(ensembles[fit_id]) for fit_id in active_fits
                }
            state_rdd = base_rdd.map(
                partial(_update_residuals, active_fits, pending_trees)
            )
            cached_rdds.append(state_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            for fit_id, tree in _grow_next_trees(
                aggregate_histograms, scales, active_fits, tree_idx
            ).items():
                ensembles[fit_id].append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for state_rdd in cached_rdds:
            state_rdd.unpersist()
    return ensembles


def _boost_single_shard(
    train: DataFrame, fit_sets: Sequence[FitSet], fits: Sequence[FitSpec]
) -> list[list[Tree]]:
    """Run each fit as one task. A single shard's histograms need no per-level job to merge them."""

    def train_on_fit_set(fit_set_idx: int) -> list[tuple[int, list[Tree]]]:
        fit_set = fit_sets[fit_set_idx]
        fit_params = [
            (fit_id, tree_params)
            for fit_id, (idx, tree_params) in enumerate(fits)
            if idx == fit_set_idx
        ]
        shard_rdd = build_binned_shards(train, [fit_set], 1)
        tasks = shard_rdd.cartesian(
            shard_rdd.context.parallelize(fit_params, len(fit_params)).glom()
        )
        return tasks.flatMap(
            partial(_boost_locally, (fit_set.widths, fit_set.unit))
        ).collect()

    jobs = [
        partial(train_on_fit_set, fit_set_idx)
        for fit_set_idx in reversed(range(len(fit_sets)))
    ]
    ensembles = dict(chain.from_iterable(run_concurrently(train.sparkSession, *jobs)))
    return [ensembles[fit_id] for fit_id in range(len(fits))]


def _boost_locally(
    scale: _Scale, task: tuple[Shard, list[tuple[int, TreeParams]]]
) -> Iterator[tuple[int, list[Tree]]]:
    def aggregate_histograms(
        compute_histograms: Callable[[_BoostingState], _Histograms],
    ) -> _Histograms:
        return compute_histograms(state)

    shard, fit_params = task
    for fit_id, tree_params in fit_params:
        fits, trees = {fit_id: (0, tree_params)}, []
        state = _init_state([scale], fits, shard)
        for tree_idx in range(tree_params.trees):
            trees.append(
                _grow_next_trees(aggregate_histograms, [scale], fits, tree_idx)[fit_id]
            )
            state = _update_residuals(fits, {fit_id: trees[-1:]}, state)
        yield fit_id, trees


def _init_state(
    scales: Sequence[_Scale], fits: Mapping[int, FitSpec], shard: Shard
) -> _BoostingState:
    max_depth = max(tree_params.max_depth for _, tree_params in fits.values())
    bundled_rows = [
        BundledRows.of(chunks, widths, max_depth)
        for chunks, (widths, _) in zip(shard, scales)
    ]
    return bundled_rows, {
        fit_id: bundled_rows[fit_set_idx].targets
        for fit_id, (fit_set_idx, _) in fits.items()
    }


def _update_residuals(
    fits: Mapping[int, FitSpec], trees: Mapping[int, list[Tree]], state: _BoostingState
) -> _BoostingState:
    shard, residuals = state
    return shard, {
        fit_id: residuals[fit_id]
        - sum_leaf_values(trees[fit_id], shard[fit_set_idx].bins)
        for fit_id, (fit_set_idx, _) in fits.items()
    }


def _grow_next_trees(
    aggregate_histograms: Callable[
        [Callable[[_BoostingState], _Histograms]], _Histograms
    ],
    scales: Sequence[_Scale],
    fits: Mapping[int, FitSpec],
    number: int,
) -> dict[int, Tree]:
    trees = {fit_id: init_tree() for fit_id in fits}
    parent_histograms = {}
    active_trees, depth = dict(trees), 0
    widths, units = zip(*scales, strict=True)
    while active_trees:
        histograms_by_fit = aggregate_histograms(
            partial(_compute_shard_histograms, fits, number, active_trees)
        )
        active_trees = {}
        for fit_id, aggregated in histograms_by_fit.items():
            (fit_set_idx, tree_params), tree = fits[fit_id], trees[fit_id]
            histograms = parent_histograms[fit_id] = derive_sibling_histograms(
                tree, aggregated, parent_histograms.get(fit_id)
            )
            features = sample_node_features(tree_params, number, depth, len(histograms))
            trees[fit_id] = split_level_from_flat_histograms(
                tree, histograms, widths[fit_set_idx], features, tree_params
            )
            if len(trees[fit_id]) > len(tree) and depth + 1 < tree_params.max_depth:
                active_trees[fit_id] = trees[fit_id]
        depth += 1
    for fit_id, (fit_set_idx, tree_params) in fits.items():
        step_size = 2 * tree_params.learning_rate if number else 1
        trees[fit_id]["value"] = round_to_unit(
            trees[fit_id]["value"] * step_size, units[fit_set_idx]
        )
    return trees


def _merge_histograms(one: _Histograms, other: _Histograms) -> _Histograms:
    return {fit_id: histograms + other[fit_id] for fit_id, histograms in one.items()}


def _compute_shard_histograms(
    fits: Mapping[int, FitSpec],
    number: int,
    trees: Mapping[int, Tree],
    state: _BoostingState,
) -> _Histograms:
    """Compute each tree's residual histograms on one shard, indexed by (node slot, flat bin)."""
    (shard, residuals), histograms = state, {}
    for fit_id, tree in trees.items():
        (fit_set_idx, tree_params), (slots, num_nodes) = fits[
            fit_id
        ], assign_histogram_slots(tree)
        bundled_rows = shard[fit_set_idx]
        node_ids = find_leaves(tree, bundled_rows.bins)
        row_mask = take_unchecked(slots >= 0, node_ids)
        if tree_params.row_share < 1:
            row_mask &= assign_sampling_buckets(
                tree_params, number, bundled_rows.hashes
            ) < math.ceil(tree_params.row_share * SAMPLING_BUCKETS)
        row_indices = np.flatnonzero(row_mask)
        row_stats = take_unchecked(residuals[fit_id], row_indices) + 1j
        histograms[fit_id] = bundled_rows.sums(
            row_indices,
            row_stats,
            take_unchecked(slots, take_unchecked(node_ids, row_indices)),
            num_nodes,
        )
    return histograms
