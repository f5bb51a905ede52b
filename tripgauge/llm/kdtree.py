"""A KD-tree over one shard of integer vectors, with batched top-k search."""

from __future__ import annotations

import io
import math
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class KDTree(NamedTuple):
    """A complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    ``low`` and ``high`` are the corners of each node's minimum bounding box. Points are stored
    contiguously by leaf: leaf ``l`` spans ``leaf_bounds[l]`` up to ``leaf_bounds[l + 1]``.
    """

    ids: np.ndarray
    points: np.ndarray
    leaf_bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KDTree:
        """Split each node at the median of its widest dimension, breaking ties by position."""
        points = points.astype(np.min_scalar_type(-int(np.abs(points).max()) - 1))
        num_leaves = 2 ** max(math.ceil(math.log2(len(ids) / max(leaf_size, 2))), 0)
        members, low, high = [np.arange(len(ids))], [], []
        for node in range(2 * num_leaves - 1):
            node_points = points[members[node]]
            low.append(node_points.min(0))
            high.append(node_points.max(0))
            if node < num_leaves - 1:
                split_dim = np.argmax(high[node] - low[node].astype(float))
                mid = len(node_points) // 2
                members += np.split(
                    members[node][np.argpartition(node_points[:, split_dim], mid)],
                    [mid],
                )
        order = np.concatenate(members[-num_leaves:])
        leaf_bounds = np.cumsum([0, *map(len, members[-num_leaves:])])
        return cls(
            ids[order], points[order], leaf_bounds, np.array(low), np.array(high)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> KDTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()


class TopKSearch:
    """Best-first maximum inner product search, vectorized over a batch of queries.

    ``scores`` and ``ids`` hold each query's current top k, best first. They are initialized with k
    copies of a lower bound, the kth result already found elsewhere, so that only candidates that
    beat it are considered.
    """

    def __init__(
        self,
        tree: KDTree,
        queries: np.ndarray,
        own_ids: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
    ) -> None:
        """Take one row per query: ids to exclude in ``own_ids``, (score, id) in ``lower_bounds``."""
        self._tree, self._own_ids = tree, own_ids
        max_abs_scores = np.abs(queries.astype(float)) @ np.abs(
            tree.points.astype(float)
        ).max(0)
        # Floating point is much faster, and is exact as long as no sum can exceed 2 ** 53.
        exact_dtype = float if max_abs_scores.max() < 2**52 else np.int64
        self._queries = queries.astype(exact_dtype)
        self._points = tree.points.astype(exact_dtype)
        self._rounding = 1e-12 * max_abs_scores
        self.scores, self.ids = (
            np.repeat(column[:, None], k, 1) for column in lower_bounds.T
        )
        self.leaves_scored = 0

    def run(self) -> None:
        """Expand each query's best node until no remaining upper bound reaches its kth score."""
        active = np.arange(len(self._queries))
        first_leaf = len(self._tree.low) // 2
        frontier = np.full((len(active), len(self._tree.low)), -np.inf)
        frontier[:, 0] = self._ceilings(active, np.zeros_like(active))
        while len(active):
            node = frontier[active].argmax(1)
            can_improve = frontier[active, node] >= self.scores[active, -1]
            active = active[can_improve]
            node = node[can_improve]
            frontier[active, node] = -np.inf
            is_internal = node < first_leaf
            for child in (2 * node[is_internal] + 1, 2 * node[is_internal] + 2):
                frontier[active[is_internal], child] = self._ceilings(
                    active[is_internal], child
                )
            self._score_leaves(active[~is_internal], node[~is_internal] - first_leaf)

    def _ceilings(self, query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's score upper bound: the best corner of its node's bounding box."""
        vectors = self._queries[query_indices]
        corners = np.where(vectors > 0, self._tree.high[nodes], self._tree.low[nodes])
        return (
            np.einsum("ij,ij->i", vectors, corners.astype(float))
            + self._rounding[query_indices]
        )

    def _score_leaves(self, query_indices: np.ndarray, leaves: np.ndarray) -> None:
        self.leaves_scored += len(query_indices)
        offsets = self._tree.leaf_bounds
        scores = np.full((len(query_indices), np.diff(offsets).max()), NO_SCORE)
        for leaf in np.unique(leaves):
            in_leaf = leaves == leaf
            points = self._points[offsets[leaf] : offsets[leaf + 1]]
            scores[in_leaf, : len(points)] = (
                self._queries[query_indices[in_leaf]] @ points.T
            )

        can_improve = scores.max(1) >= self.scores[query_indices, -1]
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        point_indices = offsets[leaves[can_improve], None] + np.arange(scores.shape[1])
        ids = self._tree.ids.take(point_indices, mode="clip")
        scores[(ids[:, :, None] == self._own_ids[query_indices, None]).any(2)] = (
            NO_SCORE
        )
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack([self.ids[query_indices], ids])
        top_k = np.lexsort([ids, ~scores])[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, 1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, 1)
