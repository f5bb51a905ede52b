"""Find license texts and notices anywhere in a document, by Dice coefficient over word bigrams.

Texts and templates get the same normalization, which ignores case, punctuation, comment markers,
line breaks and the British spelling of "license". A passage with ``a`` bigrams and a template with
``b`` score ``2 * shared / (a + b)``, where ``shared`` is the size of their multiset intersection.
The score can reach a threshold ``t`` only if ``b`` lies between ``a * t / (2 - t)`` and
``a * (2 - t) / t``. A passage may start and end at any word, and is pruned only if it provably
cannot be the best match. The scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get, transform

from tripgauge.errors import SettingsError
from tripgauge.llm.license_templates import TEMPLATES
from tripgauge.llm.shipping import broadcast
from tripgauge.llm.texts import (
    LOWER_ALPHANUMERIC,
    SPACE,
    WordBlock,
    lengths_to_offsets,
    flatten,
    map_texts,
    hash_ngrams,
    pad_texts,
    split_words,
    unflatten,
)

DICE_THRESHOLD = 0.85
MAX_TEMPLATE_CHARACTERS = 2**24

_MATCH_FIELDS = {
    "license": pa.string(),
    "dice": pa.float64(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_SLOT_BITS = 20

Templates = Sequence[tuple[str, str]]


class _Template(NamedTuple):
    """A template's license index, distinct bigrams and bigram counts."""

    license: int
    bigrams: np.ndarray
    counts: np.ndarray


class _Catalog(NamedTuple):
    """Sorted license names, their templates, and a bitmap of the hash slots of their bigrams."""

    licenses: list[str]
    templates: list[_Template]
    is_known: np.ndarray
    threshold: float


def license_matches(
    text: Column | str,
    templates: Templates = TEMPLATES,
    threshold: float = DICE_THRESHOLD,
) -> Column:
    """Return the ``license``, ``dice``, ``start`` and ``end`` of each match in the full text.

    ``templates`` are (license name, text) pairs, each text at least two words long. Matches are in
    text order and do not overlap. Offsets are zero-based code points, with ``end`` exclusive.
    Overlaps are resolved by the highest product of shared bigram count and Dice score, then by
    position and license name. A null or empty text has no matches.
    """
    catalog = broadcast(_build_catalog(templates, threshold))
    return_type = "array<struct<license string, dice double, start int, end int>>"
    return map_texts(text, lambda texts: _scan(texts, catalog.value), return_type)


def scan_licenses(
    docs: DataFrame, templates: Templates = TEMPLATES, threshold: float = DICE_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, its primary ``license`` and ``dice``, and all its ``matches``.

    The primary license comes from the longest match, or the earliest on a tie. ``license`` and
    ``dice`` are null for a document with no matches.
    """
    scanned_docs = docs.select(
        "doc_id", license_matches("text", templates, threshold).alias("matches")
    )
    lengths = transform("matches", lambda match: match["end"] - match["start"])
    longest_match = get(
        "matches", (array_position(lengths, array_max(lengths)) - 1).cast("int")
    )
    return scanned_docs.withColumn("main", longest_match).select(
        "doc_id", "main.license", "main.dice", "matches"
    )


def _build_catalog(templates: Templates, threshold: float) -> _Catalog:
    if not 0 < threshold <= 1:
        raise SettingsError("the threshold must be above 0 and at most 1")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise SettingsError(
            f"templates must hold from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    words, bigrams, is_valid = _extract_bigrams(
        pa.array([text for _, text in templates])
    )
    sizes = np.diff(words.bounds) - 1
    if sizes.min() < 1:
        raise SettingsError("every template needs two words or more")
    is_known = np.zeros(2**_SLOT_BITS, bool)
    is_known[_bigram_slots(bigrams[is_valid])] = True
    names = sorted({name for name, _ in templates})
    compiled_templates = []
    for (name, _), start, size in zip(templates, words.bounds, sizes):
        distinct, counts = np.unique(bigrams[start : start + size], return_counts=True)
        compiled_templates.append(_Template(names.index(name), distinct, counts))
    return _Catalog(names, compiled_templates, is_known, threshold)


def _scan(texts: pa.Array, catalog: _Catalog) -> pa.Array:
    words, bigrams, is_valid = _extract_bigrams(texts)
    raw, byte_offsets = flatten(pad_texts(texts))
    candidates = np.flatnonzero(catalog.is_known[_bigram_slots(bigrams)] & is_valid)

    matches = [[] for _ in range(len(texts))]
    covered = bytearray(len(bigrams))
    continuation_bytes = np.flatnonzero(raw & 0xC0 == 0x80)
    for license_index, dice, first, last in _ranked_matches(
        bigrams, candidates, words.bounds, catalog
    ):
        if covered.find(1, first, last + 1) < 0:
            covered[first : last + 1] = b"\1" * int(last + 1 - first)
            text_index = np.searchsorted(words.bounds, first, "right") - 1
            byte_positions = [
                byte_offsets[text_index] + 1,
                words.starts[first],
                words.ends[last],
            ]
            origin, start, end = byte_positions - np.searchsorted(
                continuation_bytes, byte_positions
            )
            matches[text_index].append(
                (catalog.licenses[license_index], dice, start - origin, end - origin)
            )
    sorted_matches = [
        sorted(text_matches, key=lambda match: match[2]) for text_matches in matches
    ]
    return pa.array(sorted_matches, pa.list_(pa.struct(_MATCH_FIELDS)))


def _extract_bigrams(texts: pa.Array) -> tuple[WordBlock, np.ndarray, np.ndarray]:
    """Return the normalized words, the bigram hash starting at each, and a validity mask.

    A bigram is valid if its first word has a successor in the same text. Normalization preserves
    byte offsets, so word positions also apply to the original text.
    """
    raw, offsets = flatten(texts)
    data = np.frombuffer(bytearray(raw).lower().replace(b"licenc", b"licens"), np.uint8)
    # Blank out the UTF-8 sequences for Latin-1 symbols and typographic quotes, dashes and spaces.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    data[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = SPACE
    words = split_words(unflatten(data, offsets).view(pa.string()), LOWER_ALPHANUMERIC)
    return words, *next(hash_ngrams(words.hashes(), words.bounds, [2]))


def _ranked_matches(
    bigrams: np.ndarray, candidates: np.ndarray, offsets: np.ndarray, catalog: _Catalog
) -> Iterator[tuple[int, float, int, int]]:
    """Yield each match's license index, Dice score, and first and last word index, best first."""
    positions = candidates[np.argsort(bigrams[candidates], kind="stable")]
    sorted_bigrams = bigrams[positions]
    chunks = [
        (np.full(len(chunk[0]), template.license), *chunk)
        for template in catalog.templates
        for chunk in _find_matching_passages(
            sorted_bigrams, positions, offsets, template, catalog.threshold
        )
    ]
    if chunks:
        license_indices, shared, dice, firsts, lasts = map(np.concatenate, zip(*chunks))
        order = np.lexsort((lasts, license_indices, firsts, -shared * dice))
        yield from zip(license_indices[order], dice[order], firsts[order], lasts[order])


def _find_matching_passages(
    sorted_bigrams: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
    template: _Template,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield shared bigram counts, Dice scores, and first and last word indices of template matches.

    ``sorted_bigrams`` holds the texts' bigrams in ascending order, and ``positions`` their word
    indices. A candidate passage starts at each occurrence of a template bigram and is extended to
    each later one, vectorized over all candidates. Other boundaries can be skipped: such a passage
    always scores below a shorter subspan with the same shared bigrams.
    """
    size = template.counts.sum()
    min_ratio = threshold / (2 - threshold) - 1e-9
    low = sorted_bigrams.searchsorted(template.bigrams)
    hit_counts = sorted_bigrams.searchsorted(template.bigrams, "right") - low
    if np.minimum(hit_counts, template.counts).sum() < size * min_ratio:
        return

    # A passage starting at or before ``saturated_at`` already contains that bigram as many times as
    # the template does, so this occurrence does not count as shared.
    bigram_ids = np.repeat(np.arange(len(low)), hit_counts)
    ranks = (
        low[bigram_ids]
        + np.arange(len(bigram_ids))
        - lengths_to_offsets(hit_counts)[bigram_ids]
    )
    lag_ranks = ranks - template.counts[bigram_ids]
    text_order = np.argsort(positions[ranks])
    saturated_at = np.where(
        lag_ranks >= low[bigram_ids], positions[lag_ranks.clip(0)], -1
    )[text_order]
    hits = np.append(positions[ranks[text_order]], offsets[-1])

    firsts = hits[:-1]
    cursors = np.arange(len(saturated_at))
    shared = np.zeros(len(saturated_at), np.int64)
    text_ends = offsets[offsets.searchsorted(firsts, "right")]
    while len(firsts):
        is_shared = saturated_at[cursors] < firsts
        lasts = hits[cursors] + 1
        shared += is_shared
        dice = 2 * shared / (lasts - firsts + size)
        if (is_match := is_shared & (dice >= threshold)).any():
            yield shared[is_match], dice[is_match], firsts[is_match], lasts[is_match]
        # Prune by upper bound: at best, a passage covers the full template plus its unshared bigrams.
        cursors += 1
        unshared = hits[cursors] - firsts - shared
        can_extend = (hits[cursors] < text_ends) & (size + unshared <= size / min_ratio)
        firsts = firsts[can_extend]
        cursors = cursors[can_extend]
        shared = shared[can_extend]
        text_ends = text_ends[can_extend]


def _bigram_slots(bigrams: np.ndarray) -> np.ndarray:
    return (bigrams >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
