"""Vectorized text utilities that process a task's texts as flat arrays, one block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tripgauge.llm.shipping import limit_arrow_batch_bytes

SPACE = 0x20
BLOCK_BYTES = 2**18

# Byte translation tables for ``split_words``. The first preserves case and punctuation. The second
# lowercases A-Z and splits on every non-alphanumeric ASCII character.
AT_WHITE_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

_ODD = 0x9E3779B97F4A7C15
# Very long texts are hashed in chunks of this many bytes or characters.
_STRETCH = 2**19


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it one block of whole texts per call."""

    @arrow_udf(return_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in blocks(texts)])

    limit_arrow_batch_bytes()
    return map_blocks(sanitize_text(text))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield blocks of consecutive texts of at most ``size`` bytes; a longer text gets its own block."""
    for chunk in batches(pc.binary_length(texts).to_numpy(), size):
        yield texts[chunk].cast(pa.string())


def batches(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, from 0 to the total length."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten``, but in Unicode code points instead of bytes."""
    code_points = np.frombuffer(
        flatten(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def pad_texts(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that words in adjacent texts do not merge."""
    return pc.binary_join_element_wise(" ", texts, " ", "")


class WordBlock(NamedTuple):
    """The words in a block of texts. Text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def phrase(self, start: int, end: int) -> str:
        """Join the words from ``start`` to ``end`` (exclusive) with single spaces."""
        span = self.data[self.starts[start] : self.ends[end - 1]]
        return b" ".join(span.tobytes().split()).decode()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word, using prefix sums over chunks of bytes."""
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk in batches(np.diff(self.ends, prepend=0), _STRETCH):
            base_offset = self.starts[chunk.start] - 1
            starts = self.starts[chunk] - base_offset
            ends = self.ends[chunk] - base_offset
            size = int(ends[-1])
            powers = np.cumprod(np.full(size, _ODD, np.uint64))
            prefix_sums = np.cumsum(
                powers * self.data[base_offset : base_offset + size]
            )
            shifted_hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[
                size - starts
            ]
            hashes[chunk] = mix_hash_bits(
                shifted_hashes * np.uint64(pow(_ODD, -size, 2**64))
            )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> WordBlock:
    """Pad the texts, map their bytes through ``translation_table``, and split on spaces."""
    raw_bytes, offsets = flatten(pad_texts(texts))
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    return WordBlock(data, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, widths: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash at each position and a validity mask, for each width in ascending order.

    An n-gram is valid if it does not extend past the end of its text.
    """
    requested_widths = set(widths)
    rolling_hashes = tokens.astype(np.uint64)
    is_valid = np.ones(len(tokens), bool)
    for width in range(1, max(requested_widths, default=0) + 1):
        if width > 1:
            rolling_hashes *= np.uint64(_ODD)
            rolling_hashes[: 1 - width] += tokens[width - 1 :]
            invalid_starts = offsets[1:] - (width - 1)
            is_valid[invalid_starts[invalid_starts >= offsets[:-1]]] = False
        if width in requested_widths:
            yield mix_hash_bits(rolling_hashes), is_valid.copy()


def hash_ngrams_chunked(
    tokens: np.ndarray, offsets: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``hash_ngrams``, but in bounded chunks, each with its chunk-relative text offsets."""
    for start in range(0, len(tokens), _STRETCH):
        end = start + _STRETCH + max(widths) - 1
        chunk_offsets = offsets.clip(start, end) - start
        for hashes, is_valid in hash_ngrams(tokens[start:end], chunk_offsets, widths):
            is_valid[_STRETCH:] = False
            yield hashes, is_valid, chunk_offsets


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to each 64-bit value, using the SplitMix64 multipliers."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def totals(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum the values of each text."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
