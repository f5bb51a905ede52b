"""Tree ensemble hyperparameters and seeded row and feature sampling."""

from __future__ import annotations

import math
import sys
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from tripgauge.errors import SettingsError
from tripgauge.features.state import FEATURES
from tripgauge.models.regressor import Params

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLING_BUCKETS = 2**16
MAX_BINS = 2**16 - 1

_MAX_DEPTH = 30
_NAMED_SUBSETS = {
    "all": len(FEATURES),
    "onethird": math.ceil(len(FEATURES) / 3),
    "sqrt": math.ceil(math.sqrt(len(FEATURES))),
    "log2": math.ceil(math.log2(len(FEATURES))),
}


@dataclass(frozen=True)
class TreeParams:
    seed: int
    features_per_node: int
    trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    min_leaf_rows: int = 1
    row_share: float = 1.0
    learning_rate: float = 0.1


def parse_tree_params(params: Params, seed: int, default_strategy: str) -> TreeParams:
    """Parse and validate tree hyperparameters.

    ``features_per_node`` is a count, a fraction or a strategy name; "auto" selects
    ``default_strategy``.
    """
    strategy = str(params.get("features_per_node", "auto")).lower()
    subset_size = _parse_subset_size(
        default_strategy if strategy == "auto" else strategy
    )
    tree_params = TreeParams(seed, **{**params, "features_per_node": subset_size})
    integer_params = (
        tree_params.trees,
        tree_params.max_depth,
        tree_params.max_bins,
        tree_params.min_leaf_rows,
    )
    if not (
        all(isinstance(value, int) for value in integer_params)
        and min(subset_size, tree_params.trees, tree_params.min_leaf_rows) >= 1
        and 0 <= tree_params.max_depth <= _MAX_DEPTH
        and 2 <= tree_params.max_bins <= MAX_BINS
        and 0 < tree_params.row_share <= 1
        and 0 < tree_params.learning_rate <= 1
    ):
        raise SettingsError(f"trees cannot be grown with {dict(params)}")
    return tree_params


def assign_sampling_buckets(
    tree_params: TreeParams, tree_idx: int, hashes: np.ndarray
) -> np.ndarray:
    """Hash each row to a per-tree bucket in [0, ``SAMPLING_BUCKETS``), whatever its partition."""
    multiplier = _make_rng(tree_params, tree_idx, 0).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return ((hashes.view(np.uint64) * multiplier) >> np.uint64(48)).view(np.int64)


def sample_node_features(
    tree_params: TreeParams, tree_idx: int, depth: int, num_nodes: int
) -> np.ndarray:
    """Sample the candidate split features for each node on one level of a tree."""
    shuffled = (
        _make_rng(tree_params, tree_idx, 1 + depth)
        .random((num_nodes, len(FEATURES)))
        .argsort(axis=1)
    )
    return np.sort(shuffled[:, : tree_params.features_per_node], axis=1)


def _make_rng(tree_params: TreeParams, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([tree_params.seed % 2**64, *stream_key])


def _parse_subset_size(strategy: str) -> int:
    """Return the number of features for a subset strategy, or 0 if the strategy is invalid."""
    if strategy.isdigit():
        return min(int(strategy), len(FEATURES))
    with suppress(ValueError):
        if 0 < float(strategy) <= 1:
            return math.ceil(float(strategy) * len(FEATURES))
    return _NAMED_SUBSETS.get(strategy, 0)
