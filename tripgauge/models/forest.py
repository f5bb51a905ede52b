"""Train a random forest level by level, parallelised over row shards and groups of trees.

Each task builds one shard's histograms by node, feature and bin for a group of trees. Histograms
are shuffled by tree and merged to select its splits. No state is stored per (row, tree) pair: a
row's bootstrap weight is derived from its hash, and its node from the partially grown tree.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from tripgauge.models.binning import Chunk, FitSet, Shard, build_binned_shards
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
    get_level_nodes,
    take_unchecked,
    init_tree,
    split_level_from_flat_histograms,
    split_level,
    route_to_children,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HISTOGRAM_BYTES_PER_TASK = 128 * 2**20
_TASKS_PER_CORE = 3
# Per row, aggregating every feature for the smaller siblings costs as much as aggregating this
# many features for every node.
_EQUIVALENT_COST_FEATURES = 4
_MAX_LEVEL_CELLS = 2**21

# A chunk's bins, then the sampled rows' indices, stats (weighted target and count) and node IDs.
_BootstrapSample = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def forest_shards(train: DataFrame, fit_set: FitSet) -> RDD[Shard]:
    """Build as few shards as the size limit allows, since each shuffles a histogram per node."""
    return build_binned_shards(train, [fit_set], fit_set.fewest_shards)


def grow_forest(shards: RDD[Shard], fit_set: FitSet, growth: TreeParams) -> list[Tree]:
    """Train a forest and return its trees, scaled so their leaf values sum to the prediction."""
    if shards.getNumPartitions() == 1:
        tree_groups = shards.context.parallelize(range(growth.trees)).glom()
        grow_trees = partial(_grow_trees_locally, growth, fit_set.widths)
        trees = shards.cartesian(tree_groups).flatMap(grow_trees).collect()
    else:
        trees = [init_tree() for _ in range(growth.trees)]
        for depth in range(max(growth.max_depth, 1)):
            active_trees = {
                tree_idx: tree
                for tree_idx, tree in enumerate(trees)
                if get_level_nodes(tree, depth)
            }
            if not active_trees:
                break
            for tree_idx, tree in _grow_level(
                shards, growth, max(fit_set.widths), active_trees, depth
            ):
                trees[tree_idx] = tree
    for tree in trees:
        tree["value"] /= growth.trees
    return trees


def _grow_level(
    shards: RDD[Shard],
    growth: TreeParams,
    num_bins: int,
    trees: dict[int, Tree],
    depth: int,
) -> list[tuple[int, Tree]]:
    sc = shards.context
    num_nodes = sum(len(get_level_nodes(tree, depth)) for tree in trees.values())
    groups_for_memory = (
        num_nodes * growth.features_per_node * num_bins * 16 / _HISTOGRAM_BYTES_PER_TASK
    )
    groups_for_parallelism = (
        _TASKS_PER_CORE * sc.defaultParallelism / shards.getNumPartitions()
    )
    num_groups = min(
        math.ceil(max(groups_for_memory, groups_for_parallelism)), len(trees)
    )
    broadcast_trees = sc.broadcast(trees)

    def compute_shard_histograms(
        task: tuple[Shard, list[int]],
    ) -> Iterator[tuple[int, tuple]]:
        (chunks,), tree_indices = task
        for tree_idx in tree_indices:
            tree = broadcast_trees.value[tree_idx]
            level_nodes = get_level_nodes(tree, depth)
            features = sample_node_features(growth, tree_idx, depth, len(level_nodes))
            histograms = _compute_level_histograms(
                _iter_bootstrap_samples(chunks, growth, tree_idx, tree),
                level_nodes,
                features,
                num_bins,
            ).ravel()
            non_empty_mask = histograms.imag > 0
            yield tree_idx, (np.packbits(non_empty_mask), histograms[non_empty_mask])

    def split_trees(
        partials: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, Tree]]:
        histograms_by_tree = {}
        for tree_idx, (packed_mask, values) in partials:
            if tree_idx not in histograms_by_tree:
                level_nodes = get_level_nodes(broadcast_trees.value[tree_idx], depth)
                histograms_by_tree[tree_idx] = np.zeros(
                    (len(level_nodes), growth.features_per_node, num_bins), complex
                )
            flat_histograms = histograms_by_tree[tree_idx].reshape(-1)
            flat_histograms[
                np.flatnonzero(np.unpackbits(packed_mask).view(bool))
            ] += values
        for tree_idx, histograms in histograms_by_tree.items():
            features = sample_node_features(growth, tree_idx, depth, len(histograms))
            yield tree_idx, split_level(
                broadcast_trees.value[tree_idx], histograms, features, growth
            )

    tree_groups = sc.parallelize(list(trees), num_groups).glom()
    histogram_rdd = (
        shards.cartesian(tree_groups)
        .flatMap(compute_shard_histograms)
        .partitionBy(num_groups, int)
    )
    try:
        return histogram_rdd.mapPartitions(split_trees).collect()
    finally:
        histogram_rdd.cleanShuffleDependencies()
        broadcast_trees.destroy()


def _grow_trees_locally(
    growth: TreeParams, widths: list[int], task: tuple[Shard, list[int]]
) -> Iterator[Tree]:
    """Grow whole trees in one task. A single shard's histograms need no shuffle to merge them.

    Large nodes are aggregated over all features so their children can use histogram subtraction.
    Once a level has too many nodes for that to pay off, only candidate features are aggregated.
    """
    (chunks,), tree_indices = task
    bundled_rows = BundledRows.of(chunks, widths, growth.max_depth)
    for tree_idx in tree_indices:
        tree, parent_histograms = init_tree(), None
        (sample,) = _iter_bootstrap_samples(
            [(bundled_rows.bins, bundled_rows.targets, bundled_rows.hashes)],
            growth,
            tree_idx,
            tree,
        )
        bins, row_indices, row_stats, node_ids = sample
        additions_saved = len(row_indices) * (
            growth.features_per_node - _EQUIVALENT_COST_FEATURES
        )
        max_cells = min(additions_saved, _MAX_LEVEL_CELLS)
        for depth in range(max(growth.max_depth, 1)):
            if not (level_nodes := get_level_nodes(tree, depth)):
                break
            if depth:
                node_ids[:] = route_to_children(tree, bins, row_indices, node_ids)
            features = sample_node_features(growth, tree_idx, depth, len(level_nodes))
            if (depth and parent_histograms is None) or len(level_nodes) * sum(
                widths
            ) > max_cells:
                histograms = _compute_level_histograms(
                    [sample], level_nodes, features, max(widths)
                )
                parent_histograms = None
                tree = split_level(tree, histograms, features, growth)
                continue
            slots, num_nodes = assign_histogram_slots(tree)
            selected = np.flatnonzero(take_unchecked(slots >= 0, node_ids))
            histograms = bundled_rows.sums(
                take_unchecked(row_indices, selected),
                take_unchecked(row_stats, selected),
                take_unchecked(slots, take_unchecked(node_ids, selected)),
                num_nodes,
            )
            parent_histograms = derive_sibling_histograms(
                tree, histograms, parent_histograms
            )
            tree = split_level_from_flat_histograms(
                tree, parent_histograms, widths, features, growth
            )
        yield tree


def _iter_bootstrap_samples(
    chunks: list[Chunk], growth: TreeParams, tree_idx: int, tree: Tree
) -> Iterator[_BootstrapSample]:
    """Yield a bootstrap sample per chunk, using Poisson weights to sample with replacement."""
    rate = growth.row_share
    poisson_pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(12)]
    bucket_counts = np.diff(
        np.rint(np.cumsum([0, *poisson_pmf]) * SAMPLING_BUCKETS).astype(int)
    )
    weight_by_bucket = np.repeat(
        np.arange(len(bucket_counts), dtype=np.uint8), bucket_counts
    )
    for bins, targets, hashes in chunks:
        weights = take_unchecked(
            weight_by_bucket, assign_sampling_buckets(growth, tree_idx, hashes)
        )
        row_indices = np.flatnonzero(weights > 0)
        row_stats = (take_unchecked(targets, row_indices) + 1j) * take_unchecked(
            weights, row_indices
        )
        yield bins, row_indices, row_stats, find_leaves(tree, bins, row_indices).astype(
            np.intp, copy=False
        )


def _compute_level_histograms(
    samples: Iterable[_BootstrapSample],
    level_nodes: range,
    features: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Compute one level's histograms, indexed by (node, candidate feature, bin).

    Rows in shallower leaves accumulate in a dummy first slot, which is dropped from the result.
    """
    histograms = np.zeros(
        (features.shape[1], (1 + len(level_nodes)) * num_bins), complex
    )
    features_by_slot = np.concatenate([features[:1], features]).T.copy()
    for bins, row_indices, row_stats, node_ids in samples:
        slots = np.maximum(node_ids - (level_nodes.start - 1), 0)
        slot_offsets = slots * num_bins
        for histogram, feature_offsets in zip(
            histograms, features_by_slot * bins.shape[1], strict=True
        ):
            indices = take_unchecked(feature_offsets, slots)
            indices += row_indices
            np.add.at(
                histogram,
                np.add(slot_offsets, take_unchecked(bins, indices), out=indices),
                row_stats,
            )
    return histograms.reshape(len(histograms), -1, num_bins)[:, 1:].swapaxes(0, 1)
