"""Build a shard's histograms by node, feature and bin, using few additions per row.

Feature bundling dictionary-encodes the observed bin combinations of adjacent features, so one
addition per row covers the whole bundle. Histogram subtraction aggregates only the smaller of two
siblings and derives the other from their parent. Sums are exact, so neither optimisation changes
the resulting trees.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from tripgauge.models.binning import Chunk
from tripgauge.models.nodes import LEAF, Tree, get_level_nodes, take_unchecked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bundle's joint histogram is marginalised to its features once per node, so large bundles only
# pay off for large nodes.
_NODE_SIZE_TIERS = (64, 1024, 12_000)
_MAX_COMBINATIONS = 2**20

# Each row's combination code, and a lookup table from (feature, code) to flat bin index.
_Bundle = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BundledRows:
    """A fit set's rows in one shard, with feature ``bundles`` keyed by node size tier."""

    bins: np.ndarray
    targets: np.ndarray
    hashes: np.ndarray
    widths: Sequence[int]
    bundles: dict[int, list[_Bundle]]

    @classmethod
    def of(
        cls, chunks: list[Chunk], widths: Sequence[int], max_depth: int
    ) -> BundledRows:
        empty_chunk = (
            np.empty((len(widths), 0), np.uint8),
            np.empty(0),
            np.empty(0, np.int64),
        )
        bins, targets, hashes = (
            np.concatenate(arrays, axis=-1) for arrays in zip(empty_chunk, *chunks)
        )
        bin_lookups = np.split(
            np.arange(sum(widths))[None], np.cumsum(widths)[:-1], axis=1
        )
        merged = list(zip(bins, bin_lookups, strict=True))
        bundles = {}
        for node_size in _NODE_SIZE_TIERS:
            if bundles and node_size > len(targets):
                break
            if node_size * 2**max_depth <= len(targets):
                bundles.clear()
            merged = bundles[node_size] = _merge_bundles(merged, node_size)
        return cls(bins, targets, hashes, widths, bundles)

    def sums(
        self,
        row_indices: np.ndarray,
        row_stats: np.ndarray,
        slots: np.ndarray,
        num_nodes: int,
    ) -> np.ndarray:
        """Aggregate the given rows' stats into histograms indexed by (node slot, flat bin)."""
        eligible_tiers = [
            size for size in self.bundles if size * num_nodes <= len(row_indices)
        ]
        bundles = self.bundles[max(eligible_tiers, default=min(self.bundles))]
        # When most rows are selected, adding zero for the rest is faster than filtering them out.
        if use_all_rows := num_nodes == 1 and 3 * len(row_indices) > 2 * len(
            self.targets
        ):
            selected_stats, row_stats = row_stats, np.zeros(len(self.targets), complex)
            row_stats[row_indices] = selected_stats
        indices = np.empty(len(row_stats), np.intp)

        def scatter_add(
            totals: np.ndarray, offsets: np.ndarray, codes: np.ndarray
        ) -> None:
            if use_all_rows:
                indices[:] = codes
            else:
                np.add(offsets, take_unchecked(codes, row_indices), out=indices)
            np.add.at(totals, indices, row_stats)

        histograms = np.zeros((num_nodes, sum(self.widths)), complex)
        flat_histograms = histograms.reshape(-1)
        node_offsets = np.arange(num_nodes)[:, None] * histograms.shape[1]
        stride = max(bin_lookup.shape[1] for _, bin_lookup in bundles)
        histogram_offsets = slots * histograms.shape[1]
        joint_offsets = slots * stride
        for codes, bin_lookup in bundles:
            if len(bin_lookup) == 1:
                scatter_add(
                    flat_histograms[bin_lookup[0, 0] :], histogram_offsets, codes
                )
                continue
            joint_histograms = np.zeros(num_nodes * stride, complex)
            scatter_add(joint_histograms, joint_offsets, codes)
            joint_histograms = joint_histograms.reshape(num_nodes, stride)[
                :, : bin_lookup.shape[1]
            ].ravel()
            for feature_bins in bin_lookup:
                np.add.at(
                    flat_histograms,
                    (node_offsets + feature_bins).ravel(),
                    joint_histograms,
                )
        return histograms


def assign_histogram_slots(tree: Tree) -> tuple[np.ndarray, int]:
    """Return each node's histogram slot (-1 if it is not aggregated) and the number of slots."""
    node_ids = _select_nodes_to_aggregate(tree)
    slots = np.full(len(tree), -1)
    slots[node_ids] = np.arange(len(node_ids))
    return slots, len(node_ids)


def derive_sibling_histograms(
    tree: Tree, aggregated: np.ndarray, parent_histograms: np.ndarray | None
) -> np.ndarray:
    """Return the deepest level's histograms, deriving each missing one as parent minus sibling."""
    if parent_histograms is None:
        return aggregated
    parents = get_level_nodes(tree, tree["depth"][-1] - 1)
    indices = _select_nodes_to_aggregate(tree) - parents.stop
    sibling_histograms = parent_histograms[
        tree["cut"][parents.start : parents.stop] != LEAF
    ]
    sibling_histograms -= aggregated
    histograms = np.empty((2 * len(aggregated), aggregated.shape[1]), complex)
    histograms[indices], histograms[indices ^ 1] = aggregated, sibling_histograms
    return histograms


def _select_nodes_to_aggregate(tree: Tree) -> np.ndarray:
    """Return the smaller sibling of each pair on the deepest level, or the root if unsplit."""
    if len(tree) == 1:
        return np.zeros(1, int)
    level_nodes = get_level_nodes(tree, tree["depth"][-1])
    left_ids = np.arange(level_nodes.start, level_nodes.stop, 2)
    return left_ids + (tree["rows"][left_ids + 1] < tree["rows"][left_ids])


def _merge_bundles(bundles: list[_Bundle], node_size: int) -> list[_Bundle]:
    merged = bundles[:1]
    for bundle in bundles[1:]:
        if combined := _try_merge_pair(merged[-1], bundle, node_size):
            merged[-1] = combined
        else:
            merged.append(bundle)
    return merged


def _try_merge_pair(first: _Bundle, second: _Bundle, node_size: int) -> _Bundle | None:
    """Merge two bundles, or return None if that costs more additions per node than it saves."""
    (high_codes, high_lookup), (low_codes, low_lookup) = first, second
    radix = low_lookup.shape[1]
    if high_lookup.shape[1] * radix > _MAX_COMBINATIONS:
        return None
    is_observed = np.zeros(high_lookup.shape[1] * radix, bool)
    max_cardinality = (node_size + high_lookup.size + low_lookup.size) // (
        len(high_lookup) + len(low_lookup)
    )
    # Check the first few rows first: they are usually enough to show the cardinality is too high.
    for row_slice in (slice(8 * max_cardinality), slice(None)):
        codes = high_codes[row_slice].astype(np.intp)
        codes *= radix
        codes += low_codes[row_slice]
        is_observed[codes] = True
        if np.count_nonzero(is_observed) > max_cardinality:
            return None
    observed_codes = np.flatnonzero(is_observed)
    dense_codes = np.zeros(len(is_observed), np.min_scalar_type(len(observed_codes)))
    dense_codes[observed_codes] = np.arange(len(observed_codes))
    bin_lookups = [
        high_lookup.take(observed_codes // radix, axis=1),
        low_lookup.take(observed_codes % radix, axis=1),
    ]
    return take_unchecked(dense_codes, codes), np.vstack(bin_lookups)
