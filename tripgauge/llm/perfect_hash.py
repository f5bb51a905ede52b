"""A minimal perfect hash function using about 3.3 bits per key (BBHash; Limasset et al., 2017).

Each level hashes its keys into a bitmap with two bits per key. Collision-free keys set their bit,
and colliding keys move to the next, smaller level. A key's index is the rank of its bit: the number
of set bits before it.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

from tripgauge.llm.texts import lengths_to_offsets, mix_hash_bits

_MAX_LEVELS = 200


class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1. Each key is a row of two 64-bit hashes."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self._level_words = level_words
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        for level in range(_MAX_LEVELS):
            num_words = len(keys) // 32 + 1
            positions = _bit_positions(keys, level, num_words)
            collision_free = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
            if not len(keys):
                return cls(
                    np.array(list(map(len, levels)), "<i8"), np.concatenate(levels)
                )
        raise ValueError("the keys of a perfect hash function must be distinct")

    @classmethod
    def read(cls, stream: BinaryIO) -> PerfectHash:
        """Deserialise the output of ``to_bytes``, leaving the stream positioned just after it."""
        num_levels = int.from_bytes(stream.read(8), "little")
        level_words = np.frombuffer(stream.read(8 * num_levels), "<i8")
        return cls(
            level_words, np.frombuffer(stream.read(8 * int(level_words.sum())), "<u8")
        )

    def to_bytes(self) -> bytes:
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._words.tobytes()

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offsets = lengths_to_offsets(self._level_words)
        for level, num_words in enumerate(self._level_words):
            word, bit = np.divmod(
                64 * level_offsets[level]
                + _bit_positions(keys[pending], level, num_words),
                64,
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= np.uint64(2**63)
            rank = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            indices[pending[is_set]] = rank[is_set]
            if not len(pending := pending[~is_set]):
                break
        return indices


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix_hash_bits(keys[:, 0] + np.uint64(level) * keys[:, 1])
    return (hashes % np.uint64(64 * num_words)).astype(np.int64)
