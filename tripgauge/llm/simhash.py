"""Detect near-duplicate documents with SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index
maps each (position, byte value) to a posting list of fingerprints. Scanning the lists counts the
bytes each pair shares; pairs that reach the threshold are verified by exact Hamming distance.

A single global index would put 1/256 of the corpus in every posting list, so it is sharded by
anchor bytes: at least half of the shared bytes must lie in the same half of the fingerprint, so
every matching pair lands in a shard whose members agree on those bytes. Large shards are split into
tiles. Pairs are only materialized within a task, in bounded batches, and are emitted as one edge
per fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tripgauge.errors import SettingsError
from tripgauge.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from tripgauge.llm.documents import IDENTITY_COLUMN, identity, join_decision_column
from tripgauge.llm.texts import batches, lengths_to_offsets, map_texts
from tripgauge.operators.lookups import lookup_join
from tripgauge.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_FINGERPRINT_BYTES = 8
_SEED = 42
_MEMBERS_PER_BATCH = 100_000
_TALLIES_PER_BATCH = 1_000_000
_VOTES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle; a null text or one with no
    words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(raw, shingle_words)
            for raw in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Texts with no
    words are grouped like any other.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, shingle_words, max_distance)
    components_df = groups_df.select(
        "fingerprint", col("keeper.doc_id").alias("component_id")
    )
    return lookup_join(
        fingerprints_df.select("identity.doc_id", "fingerprint"),
        components_df,
        "fingerprint",
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, shingle_words, max_distance)
    members_df = lookup_join(fingerprints_df, groups_df, "fingerprint", "inner")
    counts_df = members_df.groupBy(
        IDENTITY_COLUMN, expr("identity = keeper").alias("stays")
    ).count()
    decisions_df = checkpoint(counts_df.filter("NOT stays OR count > 1"))
    flagged_df, keep_col = join_decision_column(docs, decisions_df, "stays")
    unique_df = flagged_df.filter(isnull(keep_col)).drop(keep_col)
    if decisions_df.filter("stays").count() == 0:
        return unique_df
    exact_duplicates_df = flagged_df.filter(col(keep_col)).withColumn(
        keep_col, identity()
    )
    return unique_df.union(
        exact_duplicates_df.dropDuplicates([keep_col]).drop(keep_col)
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 2_048,
) -> DataFrame:
    """Build the edges that connect near-duplicates among the distinct ``fingerprint`` values.

    The edges have the same connected components as the set of all pairs within ``max_distance``.
    A shard with more than ``block_size`` members is hash-partitioned into blocks of about that
    size. Each pair of blocks forms a tile, so no pair is missed and no tile holds more than two
    blocks of a shard.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise SettingsError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 2}")
    members_df = fingerprints_df.select(
        "fingerprint", explode(lit(_build_anchor_masks(max_distance))).alias("anchor")
    ).select(
        "fingerprint",
        expr("struct(anchor, fingerprint & anchor AS bytes)").alias("shard"),
    )
    block_counts_df = members_df.groupBy("shard").agg(
        ceil(count("*") / block_size).alias("blocks")
    )

    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tiles_df = (
        lookup_join(members_df, block_counts_df.filter("blocks > 1"), "shard")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter((block_id != col("other")) | (num_blocks == 1))
        .groupBy(
            "shard.anchor",
            "shard.bytes",
            least(block_id, "other"),
            greatest(block_id, "other"),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    build_edges = partial(_link_tiles, max_distance=max_distance)
    return tiles_df.select("anchor", "members").mapInArrow(build_edges, EDGE_SCHEMA)


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's fingerprint, and the ``keeper`` of each fingerprint in a multi-row group."""
    fingerprints_df = checkpoint(
        docs.select(identity(), simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            _first(IDENTITY_COLUMN), count("*").alias("rows")
        )
    )
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    roots_df = components_df.union(
        components_df.select("root", "root").distinct()
    ).toDF("fingerprint", "root")
    grouped_df = checkpoint(
        distinct_df.join(roots_df, "fingerprint", "left")
        .filter("rows > 1 OR root IS NOT NULL")
        .select("fingerprint", "keeper", coalesce("root", "fingerprint").alias("root"))
    )
    keepers_df = grouped_df.groupBy("root").agg(_first("keeper"))
    return fingerprints_df, lookup_join(
        grouped_df.drop("keeper"), keepers_df, "root"
    ).drop("root")


def _first(identity_col: str) -> Column:
    sort_key = struct(
        isnull(f"{identity_col}.doc_id"), col(identity_col).alias("identity")
    )
    return F.min(sort_key)["identity"].alias("keeper")


def _build_anchor_masks(max_distance: int) -> np.ndarray:
    """Build byte masks such that fingerprints within ``max_distance`` agree on at least one."""
    anchor_width = math.ceil((_FINGERPRINT_BYTES - max_distance) / 2)
    halves = (
        range(_FINGERPRINT_BYTES // 2),
        range(_FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES),
    )
    anchor_positions = [
        positions for half in halves for positions in combinations(half, anchor_width)
    ]
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in anchor_positions
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _link_tiles(
    arriving: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in arriving:
        for chunk in batches(
            pc.list_value_length(batch["members"]).to_numpy(), _MEMBERS_PER_BATCH
        ):
            members = batch["members"][chunk]
            fingerprints = members.flatten().to_numpy()
            tile_ids = pc.list_parent_indices(members).to_numpy()
            anchor_masks = batch["anchor"][chunk].to_numpy()[tile_ids]
            anchor_widths = np.bitwise_count(anchor_masks.view(np.uint64)) // 8
            for left, right, shared_counts in _count_shared_bytes(
                fingerprints, tile_ids, anchor_masks
            ):
                is_candidate = (
                    shared_counts + anchor_widths[left]
                    >= _FINGERPRINT_BYTES - max_distance
                )
                left = fingerprints[left[is_candidate]]
                right = fingerprints[right[is_candidate]]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield to_star_edges(left[is_match], right[is_match])


def _count_shared_bytes(
    fingerprints: np.ndarray, tile_ids: np.ndarray, anchor_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left index, right index, count) for same-tile pairs sharing non-anchor bytes."""
    member_idx, byte_idx = np.nonzero(
        anchor_masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    )
    byte_values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        member_idx, byte_idx
    ]
    terms = (tile_ids[member_idx] * _FINGERPRINT_BYTES + byte_idx) * 256 + byte_values
    sort_order = np.argsort(terms, kind="stable")
    postings = member_idx[sort_order]
    posting_idx = np.argsort(sort_order)
    pair_counts = np.searchsorted(terms[sort_order], terms, "right") - posting_idx - 1

    terms_per_member = len(member_idx) // len(fingerprints)
    for chunk in batches(
        pair_counts.reshape(-1, terms_per_member).sum(1), _TALLIES_PER_BATCH
    ):
        term_slice = slice(
            chunk.start * terms_per_member, chunk.stop * terms_per_member
        )
        offsets = lengths_to_offsets(pair_counts[term_slice])
        right_idx = np.repeat(
            posting_idx[term_slice] + 1 - offsets[:-1], pair_counts[term_slice]
        ) + np.arange(offsets[-1])
        pair_keys = (
            np.repeat(member_idx[term_slice], pair_counts[term_slice])
            * len(fingerprints)
            + postings[right_idx]
        )
        pair_keys, shared_counts = np.unique(pair_keys, return_counts=True)
        yield *np.divmod(pair_keys, len(fingerprints)), shared_counts


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
