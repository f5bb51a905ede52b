"""Identify languages with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters are stored slot by slot, one bit per
language, so a few lookups and ANDs give the bitmask of all languages that contain an n-gram. A text
is assigned the language with the most hits, after correcting for expected false positives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    xxhash64,
)

from tripgauge.llm.bloom import NUM_PROBES, build_bloom_filters, probe_bit_indices
from tripgauge.llm.documents import uniform
from tripgauge.llm.shipping import broadcast, limit_arrow_batch_bytes
from tripgauge.llm.texts import (
    SPACE,
    blocks,
    lengths_to_offsets,
    flatten_code_points,
    map_texts,
    hash_ngrams_chunked,
    pad_texts,
    to_struct_array,
    totals,
    sanitize_text,
)
from tripgauge.operators.summaries import collect_records
from tripgauge.sources.scratch import checkpoint

UNDETERMINED = "und"
NGRAM_WIDTHS = (2, 3, 4, 5)
MAX_FILTER_BYTES = 256 * 2**20


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: language ``l`` uses bit ``l % 8`` of ``slices[l // 8, slot]``."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    labelled: DataFrame,
    *,
    texts_per_language: int = 5_000,
    slots: int = 2**20,
    min_share: float = 2e-7,
    max_ratio: float = 4.0,
) -> LanguageFilters:
    """Fit filters on the ``text`` and ``lang`` columns, ignoring rows with a null in either.

    A language with more than ``texts_per_language`` distinct texts is downsampled by hash to about
    that many, regardless of duplicates. An n-gram is added to a language's filter if its relative
    frequency there is at least ``min_share``, unless it is over ``max_ratio`` times as frequent in
    another language, which excludes foreign quotations and boilerplate. ``slots`` must be a power
    of two.
    """
    labelled = labelled.select("lang", "text").filter(isnotnull("lang"))
    text_counts = labelled.groupBy("lang", xxhash64("text")).count()
    by_language = text_counts.groupBy("lang").agg(
        F.sum("count").alias("rows"), expr("count(*) texts")
    )
    by_size = by_language.orderBy(desc("rows"), "lang")
    lang_stats = collect_records(
        by_size, "the list of languages", 8 * MAX_FILTER_BYTES // slots
    )
    languages = tuple(row["lang"] for row in lang_stats)
    if not languages:
        return LanguageFilters((), np.zeros((0, slots), np.uint8), np.zeros(0))

    lang_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    sample_rate = lit([texts_per_language / row["texts"] for row in lang_stats])[
        lang_index
    ]
    sample = (
        labelled.filter(uniform("text") < sample_rate)
        .select(lang_index, sanitize_text("text"))
        .distinct()
    )
    limit_arrow_batch_bytes()
    ngram_counts = checkpoint(
        sample.toDF("filter", "text")
        .mapInArrow(_count_ngrams, "filter int, hash long, count long")
        .groupBy("filter", "hash")
        .agg(F.sum("count").alias("count"))
    )
    ngram_totals = dict(ngram_counts.groupBy("filter").sum("count").collect())
    lang_total = lit([float(ngram_totals.get(n, 1)) for n in range(len(lang_stats))])[
        col("filter")
    ]
    share = col("count") / lang_total
    threshold = greatest(
        F.max(share).over(Window.partitionBy("hash")) / max_ratio, lit(min_share)
    )
    selected_ngrams = ngram_counts.withColumn("belongs", share >= threshold).filter(
        "belongs"
    )
    return _build_bit_sliced_filters(
        languages, build_bloom_filters(selected_ngrams, len(languages), slots)
    )


def language_of(text: Column | str, filters: LanguageFilters) -> Column:
    """Return a struct of the full text's ``lang`` and ``score``, the fraction of n-grams matched.

    The result is ``und`` with score 0 if the text is null or has no letters, or if ``filters`` has
    no languages. Ties are broken in favor of the language with more training rows, then by name.
    """
    broadcast_filters = broadcast(filters)
    schema = "lang string, score double"
    return map_texts(
        text, lambda texts: _identify_languages(texts, broadcast_filters.value), schema
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the documents written in one of the fitted languages, preserving all columns."""
    return docs.filter(language_of("text", filters)["score"] > min_score)


def _build_bit_sliced_filters(
    languages: tuple[str, ...], packed: np.ndarray
) -> LanguageFilters:
    groups = np.split(packed, range(8, len(packed), 8))
    unpacked = (np.unpackbits(group, axis=1, bitorder="little") for group in groups)
    slices = np.concatenate(
        [np.packbits(bits, axis=0, bitorder="little") for bits in unpacked]
    )
    fill_ratios = np.bitwise_count(packed).mean(axis=1) / 8
    return LanguageFilters(languages, slices, fill_ratios**NUM_PROBES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_index in batch["filter"].unique():
            for texts in blocks(
                batch["text"].filter(pc.equal(batch["filter"], lang_index)), 2**19
            ):
                for hashes, is_valid, _ in hash_ngrams_chunked(
                    *_normalize_letters(texts)[:2], NGRAM_WIDTHS
                ):
                    distinct, counts = np.unique(
                        hashes[is_valid].view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(lang_index, len(distinct)), distinct, counts]
                    yield pa.record_batch(columns, ["filter", "hash", "count"])


def _identify_languages(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    letters, text_offsets, has_letter = _normalize_letters(texts)
    hits = np.zeros((len(filters.languages), len(texts)))
    ngram_counts = np.zeros(len(texts))
    slots = filters.slices.shape[1]
    for hashes, is_valid, offsets in hash_ngrams_chunked(
        letters, text_offsets, NGRAM_WIDTHS
    ):
        ngram_counts += totals(is_valid, offsets, np.int32)
        masks = is_valid * np.uint8(0xFF)
        for probe in range(NUM_PROBES):
            masks = masks & filters.slices.take(
                probe_bit_indices(hashes, probe, slots), 1
            )
        for lang_index, lang_hits in enumerate(hits):
            lang_hits += totals(
                (masks[lang_index // 8] >> lang_index % 8) & 1, offsets, np.int32
            )

    # Correct for n-grams that are absent from a language but match at its false-positive rate.
    fp_rates = filters.false_positive_rates[:, None]
    hit_rates = np.clip(
        (hits / np.maximum(ngram_counts, 1) - fp_rates)
        / np.maximum(1 - fp_rates, 1e-9),
        0,
        1,
    )
    undetermined_scores = np.where(has_letter, -1.0, 0.0)
    scores = np.vstack([undetermined_scores, hit_rates * has_letter])
    labels = pa.array([UNDETERMINED, *filters.languages])
    return to_struct_array(
        lang=labels.take(scores.argmax(0)), score=scores.max(0).clip(0)
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased, space-padded words, text offsets, and a mask of texts with letters."""
    code_points, offsets = flatten_code_points(pad_texts(texts))
    alphabet = np.flatnonzero(np.bincount(code_points))
    fold_table = np.full(alphabet[-1] + 1, SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet.tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            fold_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    folded = fold_table.take(code_points)
    keep_mask = folded != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    has_letter = totals(is_letter.take(code_points), offsets, np.int32) > 0
    return (
        folded[keep_mask],
        lengths_to_offsets(totals(keep_mask, offsets, np.int32)),
        has_letter,
    )
