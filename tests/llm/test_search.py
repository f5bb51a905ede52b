from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_df, collect_multiset, with_conflicting_columns
from tripgauge.llm.kdtree import NO_SCORE, KDTree, TopKSearch
from tripgauge.llm.search import build_index, quantize_vector, search_top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list, queries: list, k: int, skip_own_id: bool) -> Counter:
    results = Counter()
    for query_id, query in (row for row in queries if None not in row):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in (row for row in rows if None not in row)
            if not (skip_own_id and vec_id == query_id)
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        )
    return results


@pytest.mark.parametrize(("spread", "skip_own_id"), [(2, True), (2**30, False)])
def test_three_round_search_matches_brute_force_with_ties_and_edge_cases(
    spark, spread, skip_own_id
):
    rng = np.random.default_rng(7)
    points = rng.integers(-spread, spread + 1, (500, 4)).tolist()
    rows = list(zip(rng.permutation(500).tolist(), points))
    rows += [(600 + n, points[0]) for n in range(250)]
    edge_cases = [
        rows[3],
        (rows[4][0], [1, 1, 1, 1]),
        (None, [1]),
        (900, None),
        (901, []),
        (902, [1] * 6),
    ]
    queries = rows[::12] + edge_cases

    index = build_index(
        with_conflicting_columns(make_df(spark, rows + edge_cases, VECTOR_SCHEMA)),
        shard_size=64,
        leaf_size=5,
    )
    result_df = search_top_k(
        index,
        make_df(spark, queries, VECTOR_SCHEMA),
        5,
        skip_own_id=skip_own_id,
        block_size=30,
    )
    assert index.shards > 8
    assert collect_multiset(result_df) == brute_force_top_k(
        rows + edge_cases, queries, 5, skip_own_id
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_df(spark, [(1, [3, 0]), (2, [-1, 5]), (3, [2, 2])], VECTOR_SCHEMA)
    result_df = search_top_k(
        build_index(vectors_df, shard_size=1), vectors_df.limit(1), 5, skip_own_id=True
    )
    assert sorted(result_df.collect()) == [(1, 1, 3, 6), (1, 2, 2, -3)]


def test_bounding_boxes_and_initial_lower_bound_prune_leaves():
    rng = np.random.default_rng(8)
    points = rng.integers(-999, 999, (4_096, 3))
    queries = rng.integers(-9, 9, (50, 3))
    tree = KDTree.build(np.arange(4_096), points, 16)
    excluded_ids = np.zeros((50, 0), int)
    unbounded_search = TopKSearch(
        tree, queries, excluded_ids, np.full((50, 2), NO_SCORE), 5
    )
    unbounded_search.run()
    assert np.array_equal(unbounded_search.scores, -np.sort(-queries @ points.T)[:, :5])
    assert unbounded_search.leaves_scored < 0.05 * 50 * 256

    bounded_search = TopKSearch(
        tree,
        queries,
        excluded_ids,
        np.column_stack([2 * unbounded_search.scores[:, 0]] * 2),
        5,
    )
    bounded_search.run()
    assert bounded_search.leaves_scored == 0


def test_quantization_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [-np.inf],
        [3e38],
    ]
    df = make_df(spark, enumerate(vectors), "id long, embedding array<float>")
    actual = [
        row[1]
        for row in sorted(df.select("id", quantize_vector("embedding", 256)).collect())
    ]
    assert actual == [[128, -1, 255], [], None, None, None, None, None]
