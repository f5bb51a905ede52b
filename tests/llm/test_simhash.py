from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import make_df, edge_case_documents, prose
from tripgauge.llm.components import connected_components
from tripgauge.llm.simhash import link_fingerprints


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = "".join(
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    )
    return to_int64(int(majority_bits or "0", 2))


def roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def pairs_within_distance(fingerprints, max_distance: int) -> list:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_component_roots(nodes, edges) -> dict:
    return {node: root for node, root in roots(nodes, edges).items() if node != root}


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return edge-case rows and near-duplicate chains whose consecutive texts differ by one word."""
    rng, rows = random.Random(3), []
    for chain in range(6):
        words = prose(chain + 50, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = prose(len(rows), 1)
            rows.append((rng.randrange(8000), " ".join(words)))
    rows += [
        (8001, "One\tTWO"),
        (8002, "one two"),
        (8003, "É"),
        (8004, "é"),
        (None, rows[0][1]),
    ]
    return rows + edge_case_documents()


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 2048), (3, 16), (1, 64), (6, 64)]
)
def test_linking_preserves_connectivity_in_skewed_shard(spark, distance, block_size):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        to_int64(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
        for center in centers * 6 + centers[:1] * 400
    }
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(fingerprints_df, distance, block_size).collect()
    assert roots(fingerprints, edges) == roots(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_connected_components_merge_across_many_small_tasks(spark):
    nodes = random.Random(4).sample(range(-999, 999), 160)
    edges = [
        *zip(nodes[:70], nodes[1:71]),
        *((nodes[80], node) for node in nodes[80:150]),
    ]
    edges += [(nodes[150], nodes[151])] * 2
    edges_df = make_df(spark, edges, "one long, other long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = connected_components(edges_df, links_per_task=30).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(actual) == sorted(expected_component_roots(nodes, edges).items())
