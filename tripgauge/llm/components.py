"""Distributed connected components for graphs that may not fit on a single machine.

Each iteration contracts the edges within each partition to stars, then applies one large-star and
one small-star step (Kiveris et al., 2014) to propagate minimum node ids across partitions. The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tripgauge.operators.lookups import lookup_join
from tripgauge.sources.scratch import checkpoint

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has two non-null long columns and is treated as undirected. Self-loops and duplicate
    edges are ignored.
    """
    oriented_edges = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "root"
    )
    edges = oriented_edges.filter("node != root")
    while True:
        edges = checkpoint(edges.distinct())
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        contract = partial(_contract_partition, limit=links_per_task)
        edges = checkpoint(
            edges.coalesce(num_partitions).mapInArrow(contract, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same components, each from a node to the smallest node it can reach."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch([nodes[is_leaf], nodes[parent[is_leaf]]], ["node", "root"])


def _contract_partition(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        if edge_buffer.shape[1] >= limit:
            yield to_star_edges(*edge_buffer)
            edge_buffer = edge_buffer[:, :0]
    yield to_star_edges(*edge_buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple roots or is both a leaf and a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_leaf").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").count() == 0


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _min_neighbours(edges, "root"), "root")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "node"), "node")
    larger_endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(larger_endpoint.alias("node"), col("lowest").alias("root"))
