"""Bloom filters built from a DataFrame of hashes and probed with NumPy arrays on the executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

NUM_PROBES = 3


def build_bloom_filters(
    members: DataFrame, num_filters: int, num_bits: int
) -> np.ndarray:
    """Build Bloom filters of ``num_bits`` bits (a power of two), one row of packed bytes per filter.

    ``members`` has the columns ``filter`` (a zero-based index) and ``hash``. Only the filters'
    64-bit words are collected to the driver, regardless of the number of members.
    """
    low_hash = col("hash").bitwiseAND(2**32 - 1)
    high_hash = shiftrightunsigned("hash", 32)
    bit_indices = array(
        [(low_hash + probe * high_hash) % num_bits for probe in range(NUM_PROBES)]
    )
    words = (
        members.select("filter", explode(bit_indices).alias("slot"))
        .groupBy("filter", shiftright("slot", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    packed_bits = np.zeros((num_filters, num_bits // 64), "<i8")
    packed_bits[words["filter"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    return packed_bits.view(np.uint8)


def probe_bit_indices(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    """Return the bit index that ``build_bloom_filters`` sets for each hash in the given probe."""
    halves = hashes.view("<u4")
    return (halves[::2] + np.uint32(probe) * halves[1::2]) & np.uint32(num_bits - 1)


def find_possible_members(packed_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes that a single Bloom filter might contain."""
    positions = np.arange(len(hashes))
    for probe in range(NUM_PROBES):
        bit_indices = probe_bit_indices(hashes, probe, 8 * len(packed_bits))
        hits = np.flatnonzero(
            (packed_bits.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8))
            & 1
        )
        positions, hashes = positions[hits], hashes[hits]
    return positions
