"""Regression trees over binned features, stored as arrays of nodes in level order.

Row stats are packed into complex numbers, with the target as the real part and the count as the
imaginary part, so that one addition accumulates both.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

from tripgauge.models.growth import MAX_BINS, TreeParams

# Serialise this module with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row is routed to node ``left`` if its bin for ``feature`` is at most ``cut``, and to
# ``left + 1`` otherwise. A leaf has ``cut == LEAF`` and points to itself.
NODE_DTYPE = np.dtype(
    [
        ("depth", "u1"),
        ("feature", "u1"),
        ("cut", "<u2"),
        ("left", "<i4"),
        ("rows", "<f4"),
        ("gain", "<f4"),
        ("value", "<f8"),
    ]
)
LEAF = MAX_BINS

Tree = np.ndarray

# Near the root, comparing whole columns node by node is faster than looking up each row's node.
_LEVELS_BY_COLUMN = 4
# A batch of this many histogram cells can be processed within the CPU cache.
_CELLS_PER_BATCH = 2**16


def init_tree() -> Tree:
    tree = np.zeros(1, NODE_DTYPE)
    tree["cut"] = LEAF
    return tree


def get_level_nodes(tree: Tree, depth: int) -> range:
    """Return the IDs of the nodes at the given depth."""
    return range(*np.searchsorted(tree["depth"], [depth, depth + 1]))


def split_level(
    tree: Tree, histograms: np.ndarray, features: np.ndarray, tree_params: TreeParams
) -> Tree:
    """Apply the best split to each node on the deepest level, if it reduces the squared error.

    ``histograms`` is indexed by (node, candidate feature, bin). ``features`` holds each node's
    candidate features.
    """
    num_nodes, num_candidates, num_bins = histograms.shape
    candidate_indices = np.broadcast_to(np.arange(num_candidates), features.shape)
    new_tree = split_level_from_flat_histograms(
        tree,
        histograms.reshape(num_nodes, -1),
        [num_bins] * num_candidates,
        candidate_indices,
        tree_params,
    )
    parents = new_tree[len(tree) - num_nodes : len(tree)]
    split_nodes = np.flatnonzero(parents["cut"] != LEAF)
    parents["feature"][split_nodes] = features[
        split_nodes, parents["feature"][split_nodes]
    ]
    return new_tree


def split_level_from_flat_histograms(
    tree: Tree,
    histograms: np.ndarray,
    widths: Sequence[int],
    features: np.ndarray,
    tree_params: TreeParams,
) -> Tree:
    """Split like ``split_level``, from ``histograms`` indexed by (node, flat bin).

    The flat bin axis concatenates the bins of all features. ``widths`` holds their bin counts.
    """
    offsets = np.cumsum([0, *widths])
    batch_size = max(_CELLS_PER_BATCH // histograms.shape[1], 1)
    batch_results = [
        _find_best_splits(
            histograms[start : start + batch_size],
            offsets,
            features[start : start + batch_size],
            tree_params.min_leaf_rows,
        )
        for start in range(0, len(histograms), batch_size)
    ]
    node_stats, left_stats, gains, best_bins = map(
        np.concatenate, zip(*batch_results, strict=True)
    )
    split_nodes = np.flatnonzero(
        (tree["depth"][-1] < tree_params.max_depth) & (gains > 0)
    )
    split_features = np.searchsorted(offsets, best_bins[split_nodes], "right") - 1

    new_tree = np.zeros(len(tree) + 2 * len(split_nodes), NODE_DTYPE)
    new_tree[: len(tree)] = tree
    parents = new_tree[len(tree) - len(histograms) : len(tree)]
    children = new_tree[len(tree) :]
    child_stats = np.column_stack(
        [left_stats[split_nodes], node_stats[split_nodes] - left_stats[split_nodes]]
    ).ravel()
    children["depth"], children["cut"] = parents["depth"][0] + 1, LEAF
    children["left"] = np.arange(len(tree), len(new_tree))
    children["rows"], children["value"] = (
        child_stats.imag,
        child_stats.real / child_stats.imag,
    )
    parents["rows"], parents["value"] = node_stats.imag, node_stats.real / np.maximum(
        node_stats.imag, 1
    )
    parents["feature"][split_nodes], parents["cut"][split_nodes] = (
        split_features,
        best_bins[split_nodes] - offsets[split_features],
    )
    parents["left"][split_nodes] = children["left"][::2]
    parents["gain"][split_nodes] = gains[split_nodes] * node_stats.imag[split_nodes]
    return new_tree


def _find_best_splits(
    histograms: np.ndarray,
    offsets: np.ndarray,
    features: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's total stats and its best split's left stats, gain per row and flat bin.

    Ties go to the first split. A split after an empty bin equals the previous one and is skipped.
    """
    node_indices = np.arange(len(histograms))[:, None]
    node_stats = histograms[:, : offsets[1]].sum(axis=1)
    feature_mask = np.zeros((len(histograms), len(offsets) - 1), bool)
    bin_mask = histograms.imag > 0
    feature_mask[node_indices, features] = bin_mask[:, offsets[:-1]] = True
    candidates = np.flatnonzero(
        bin_mask & feature_mask.repeat(offsets[1:] - offsets[:-1], axis=1)
    )
    feature_starts = np.searchsorted(
        candidates, node_indices * histograms.shape[1] + offsets[features]
    )
    node_starts = feature_starts[:, 0]
    candidate_counts = np.diff(feature_starts[:, 0], append=len(candidates))

    # Subtracting the node total after each feature resets the cumulative sum, so a single cumsum
    # covers all features and stays exact.
    left_stats = take_unchecked(histograms, candidates)
    left_stats[feature_starts.ravel()[1:]] -= node_stats.repeat(features.shape[1])[:-1]
    left_stats = left_stats.cumsum()
    node_means = (node_stats.real / np.maximum(node_stats.imag, 1)).repeat(
        candidate_counts
    )
    left_counts = left_stats.imag.copy()
    right_counts = node_stats.imag.repeat(candidate_counts) - left_counts
    gains = (left_stats.real - left_counts * node_means) ** 2 / np.maximum(
        left_counts * right_counts, 1
    )
    gains *= np.minimum(left_counts, right_counts) >= min_leaf_rows
    max_gain_indices = np.flatnonzero(
        ~(gains < np.maximum.reduceat(gains, node_starts).repeat(candidate_counts))
    )
    best_indices = max_gain_indices[np.searchsorted(max_gain_indices, node_starts)]
    return (
        node_stats,
        left_stats[best_indices],
        gains[best_indices],
        candidates[best_indices] % histograms.shape[1],
    )


def sum_leaf_values(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    return sum(take_unchecked(tree["value"], find_leaves(tree, bins)) for tree in trees)


def find_leaves(
    tree: Tree, bins: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf ID of each row in ``row_indices``, or of every row by default.

    ``bins`` is indexed by (feature, row).
    """
    node_ids = np.zeros(bins.shape[1], np.uint8)
    top_nodes = tree[: get_level_nodes(tree, _LEVELS_BY_COLUMN).start]
    for node_id, (_, feature, cut, left, *_) in enumerate(top_nodes.tolist()):
        if cut != LEAF:
            goes_right = (bins[feature] > cut).view(np.uint8)
            node_ids += (node_ids == node_id).view(np.uint8) * (
                goes_right + np.uint8(left - node_id)
            )
    if row_indices is not None:
        node_ids = take_unchecked(node_ids, row_indices)
    for _ in range(_LEVELS_BY_COLUMN, tree["depth"][-1]):
        node_ids = route_to_children(
            tree,
            bins,
            np.arange(len(node_ids)) if row_indices is None else row_indices,
            node_ids,
        )
    return node_ids


def route_to_children(
    tree: Tree, bins: np.ndarray, row_indices: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Route each row one level down from its current node and return the new node IDs."""
    feature_offsets = tree["feature"].astype(np.intp) * bins.shape[1]
    goes_right = take_unchecked(
        bins, take_unchecked(feature_offsets, node_ids) + row_indices
    ) > take_unchecked(tree["cut"], node_ids)
    return take_unchecked(tree["left"].astype(np.intp), node_ids) + goes_right


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid. Bounds checks would cost more than the lookup."""
    return values.take(indices, mode="clip")
