"""Encode texts as token ids with the tokenizers library, caching the ids of each distinct word.

A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split into pieces
at guaranteed boundaries and each piece's ids are cached. The result is identical to encoding each
text whole, which is the fallback for all other tokenizer types.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripgauge.llm.texts import SPACE, lengths_to_offsets, flatten, unflatten

_REMEMBERED_BYTES = 48 * 2**20
_PIECES_PER_STRING = 64
_STRINGS_PER_CALL = 64


class Encoder:
    """Encodes without special tokens, truncation or padding, and appends ``end_id`` to each text."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(end_id, *vocabulary.values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array(end_id, self.id_type).tobytes()
        self._by_piece = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = self._piece_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value per text, holding its ids as little-endian ``id_type`` integers."""
        if self._by_piece:
            data, offsets = flatten(texts)
            is_split = _safe_split_mask(data)
            is_split[offsets] = True
            split_offsets = np.flatnonzero(is_split)
            ids, piece_offsets = flatten(self._recall(unflatten(data, split_offsets)))
            encoded = unflatten(
                ids, piece_offsets[np.searchsorted(split_offsets, offsets)]
            )
        else:
            encoded = pa.array(
                [self._ask([text.as_py()]).tobytes() for text in texts], pa.binary()
            )
        return pc.binary_join_element_wise(encoded, self._end, b"")

    def _recall(self, pieces: pa.Array) -> pa.Array:
        dict_encoded = pieces.dictionary_encode()
        # Build the hash table on the batch's distinct pieces, not the larger cache, to keep it small.
        batch_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._piece_ids, self._encode_pieces(cache_misses)])
        if self._pieces.nbytes + cache_misses.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, cache_misses]),
                ids,
            )
        return ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating them at guaranteed boundaries to halve the tokenizer's work."""
        data, offsets = flatten(pieces)
        is_string_boundary = ~_safe_split_mask(data)[offsets]
        is_string_boundary[::_PIECES_PER_STRING] = is_string_boundary[-1] = True
        ids = self._ask(
            unflatten(data, offsets[is_string_boundary]).cast(pa.string()).to_pylist()
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return unflatten(ids.view(np.uint8), token_offsets * self.id_type.itemsize)

    def _ask(self, strings: list[str]) -> np.ndarray:
        """Return the concatenated ids of all strings. Single-threaded, as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens preserve the exact bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_split_safe, config["added_tokens"]))
    )


def _is_split_safe(added_token: dict) -> bool:
    content = added_token["content"]
    split_mask = _safe_split_mask(np.frombuffer(content.encode(), np.uint8))
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return content.isascii() and not split_mask.any() and not is_context_sensitive


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries for every byte offset, including the end.

    A boundary is guaranteed where whitespace follows non-whitespace, and where sentence punctuation
    follows a Latin letter. Bytes that could end a non-ASCII whitespace character are conservatively
    treated as whitespace.
    """
    padded = np.concatenate([np.full(2, SPACE, np.uint8), data, np.zeros(1, np.uint8)])
    second_prev_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]

    def is_in(values: np.ndarray, choices: bytes) -> np.ndarray:
        mask = np.zeros(len(values), bool)
        for choice in choices:
            mask |= values == choice
        return mask

    after_space = (prev_byte <= SPACE) | (prev_byte >= 0x80) & is_in(
        second_prev_byte, b"\xc2\x80\x81\x9a\xa0"
    )
    after_accented = (second_prev_byte == 0xC3) & ~is_in(prev_byte, "×÷".encode())
    after_letter = ((prev_byte | 0x20) - ord("a") < 26) | after_accented
    return (
        is_in(next_byte, b" \n") & ~after_space
        | is_in(next_byte, b".,;:!?") & after_letter
    )
