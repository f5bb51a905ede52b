"""Test histogram aggregation and split finding on synthetic binned data."""

from __future__ import annotations

import numpy as np
import pytest

from tripgauge.models.growth import parse_tree_params
from tripgauge.models.histograms import BundledRows
from tripgauge.models.nodes import LEAF, init_tree, split_level_from_flat_histograms

NUM_ROWS = 20_000
WIDTHS = [300, 24, 24, 24, 2, 1, 64]


@pytest.fixture(scope="module")
def shard():
    rng = np.random.default_rng(1)
    high_cardinality, hour, signal = (
        rng.integers(width, size=NUM_ROWS) for width in (300, 24, 64)
    )
    bins = np.array(
        [high_cardinality, hour, 23 - hour, hour * 5 % 24, hour > 20, 0 * hour, signal],
        np.uint16,
    )
    targets = rng.integers(-40, 40, NUM_ROWS) / 8 + (signal > 40)
    return BundledRows.of([(bins, targets, np.arange(NUM_ROWS))], WIDTHS, max_depth=10)


def test_correlated_features_share_one_bundle(shard):
    assert [len(cells) for _, cells in shard.bundles[1024]] == [1, 5, 1]


@pytest.mark.parametrize(
    ("count", "nodes"), [(19000, 1), (13000, 1), (9000, 4), (500, 40), (0, 2)]
)
def test_bundled_histograms_match_per_feature_histograms(shard, count, nodes):
    rng = np.random.default_rng(2)
    row_indices = np.sort(rng.permutation(NUM_ROWS)[:count])
    node_indices = rng.integers(nodes, size=count)
    weighted_targets = shard.targets[row_indices] + 1j
    expected = [np.zeros((nodes, width), complex) for width in WIDTHS]
    for histogram, bins in zip(expected, shard.bins, strict=True):
        np.add.at(histogram, (node_indices, bins[row_indices]), weighted_targets)
    assert np.array_equal(
        shard.sums(row_indices, weighted_targets, node_indices, nodes),
        np.hstack(expected),
    )


def test_split_minimizes_squared_error_over_candidate_features(shard):
    row_indices = np.arange(50)
    candidate_features = [0, 3, 5, 6]
    targets = shard.targets[row_indices]
    tree_params = parse_tree_params({"min_leaf_rows": 5}, 1, "all")
    histograms = shard.sums(row_indices, targets + 1j, 0 * row_indices, 1)
    root = split_level_from_flat_histograms(
        init_tree(), histograms, WIDTHS, np.array([candidate_features]), tree_params
    )[0]

    def squared_error(split: tuple[int, int]) -> float:
        is_left = shard.bins[split[0], row_indices] <= split[1]
        children = targets[is_left], targets[~is_left]
        return sum(
            child.var() * len(child) if len(child) >= 5 else np.inf
            for child in children
        )

    candidate_splits = [
        (feature, threshold)
        for feature in candidate_features
        for threshold in range(WIDTHS[feature])
    ]
    assert (root["feature"], root["cut"]) == min(candidate_splits, key=squared_error)


def test_empty_shard_produces_leaf():
    empty_indices = np.arange(0)
    tree_params = parse_tree_params({}, 1, "all")
    histograms = BundledRows.of([], WIDTHS, max_depth=3).sums(
        empty_indices, empty_indices + 1j, empty_indices, 1
    )
    tree = split_level_from_flat_histograms(
        init_tree(), histograms, WIDTHS, np.array([[1, 6]]), tree_params
    )
    assert tree[["cut", "value"]].tolist() == [(LEAF, 0.0)]
