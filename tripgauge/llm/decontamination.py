"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of shingles tagged with their positions. A
document span that contains enough of them must contain at least one of the window's rarest few
(its prefix), so only prefix shingles are joined with the documents. Each candidate pair determines
the window's alignment. Length and position filters prune impossible alignments, and the remaining
candidates are verified by comparing words.

The search never shuffles full texts. A size-bounded Bloom filter prefilters the join input, and
each shingle that passes carries only its surrounding words. The benchmark can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tripgauge.errors import SettingsError
from tripgauge.llm.bloom import build_bloom_filters, find_possible_members
from tripgauge.llm.documents import IDENTITY_COLUMN, identity, exclude_documents
from tripgauge.llm.shipping import broadcast
from tripgauge.llm.texts import (
    LOWER_ALPHANUMERIC,
    WordBlock,
    blocks,
    map_texts,
    hash_ngrams,
    split_words,
    to_struct_array,
    sanitize_text,
)
from tripgauge.operators.lookups import lookup_join
from tripgauge.sources.scratch import checkpoint

_FILTER_BITS_PER_SHINGLE = 32
_MIN_FILTER_BITS, _MAX_FILTER_BITS = 2**20, 2**28
_PROBES_SCHEMA = (
    "probes array<struct<shingle long, position int, words_before int, context string>>"
)


class MatchConfig(NamedTuple):
    """Match settings: at least the fraction ``containment`` of a window's shingles must align.

    The default of 1 requires an exact match. An item shorter than a window forms a single window.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0


class _ShingleFilter(NamedTuple):
    """A Bloom filter over a set of shingles, with the set's distinct shingle widths in words."""

    widths: list[int]
    bits: np.ndarray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``occurrences`` for each row.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Null texts have no words, and an item without
    words matches nothing. ``occurrences`` lists the ``start`` and ``end`` of every matched window as
    zero-based word offsets, and ``n_hit`` counts the words covered by any match. ``item_ids`` is
    sorted and deduplicated; an item with a null id counts towards ``n_hit`` but is not listed.
    """
    word_counts, matches = _find_matches(docs, benchmark, config)
    array_columns = {
        name: coalesce(name, array()) for name in ("item_ids", "occurrences")
    }
    return (
        lookup_join(word_counts, matches, IDENTITY_COLUMN)
        .withColumns(array_columns)
        .select(
            "identity.doc_id",
            "n_words",
            _span_union_length("occurrences").alias("n_hit"),
            *array_columns,
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that match no benchmark window, preserving all columns."""
    return exclude_documents(docs, _find_matches(docs, benchmark, config)[1])


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row and the matches in each contaminated document."""
    if not (
        1 <= config.shingle_words <= config.window_words and 0 < config.containment <= 1
    ):
        raise SettingsError(f"{config} cannot match anything")
    windows = _benchmark_windows(benchmark, config)
    prefixes = checkpoint(_prefix_shingles(windows, docs, config))

    shingle_filter = _broadcast_shingle_filter(prefixes)
    probed = map_texts(
        "text",
        lambda texts: _build_probes(texts, shingle_filter.value, config),
        f"n_words long, {_PROBES_SCHEMA}",
    )
    probed_docs = checkpoint(
        docs.select(identity(), probed.alias("probed")).select(
            IDENTITY_COLUMN, "probed.*"
        )
    )
    probes = probed_docs.select(IDENTITY_COLUMN, "n_words", inline("probes"))

    start = col("position") - col("offset")
    length = col("length")
    hits = (
        lookup_join(probes, prefixes, "shingle", "inner")
        .filter((col("n_words") >= length) & start.between(0, col("n_words") - length))
        .filter(_count_aligned_shingles() >= col("needed"))
        .select(
            IDENTITY_COLUMN,
            "window",
            start.alias("start"),
            (start + length).alias("end"),
        )
    )
    matches = (
        lookup_join(
            hits, windows.select("window", "item_id").distinct(), "window", "inner"
        )
        .groupBy(IDENTITY_COLUMN)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("occurrences"),
        )
    )
    return probed_docs.drop("probes"), matches


def _benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's sliding windows with their text, length in words and ordered shingles."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        widths = range(1, config.shingle_words + 1)
        hashes = [
            ngrams.view(np.int64)
            for ngrams, _ in hash_ngrams(words.hashes(), words.bounds, widths)
        ]

        def iter_item_windows(
            item_start: int, item_end: int
        ) -> Iterator[tuple[str, int, np.ndarray]]:
            length = min(config.window_words, item_end - item_start)
            width = min(config.shingle_words, length)
            for start in range(item_start, item_end - length + 1) if length else ():
                shingles = hashes[width - 1][start : start + length - width + 1]
                yield words.phrase(start, start + length), length, shingles

        item_windows = [
            list(iter_item_windows(*span))
            for span in zip(words.bounds[:-1], words.bounds[1:])
        ]
        fields = {
            "window": pa.string(),
            "length": pa.int32(),
            "shingles": pa.list_(pa.int64()),
        }
        return pa.array(item_windows, pa.list_(pa.struct(fields)))

    return_type = "array<struct<window string, length int, shingles array<long>>>"
    items = benchmark.select(
        "item_id", map_texts("text", extract_windows, return_type).alias("all")
    )
    return checkpoint(items).select("item_id", inline("all"))


def _prefix_shingles(
    windows: DataFrame, docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each distinct window's k + 1 rarest shingles, where a match may miss up to k."""
    num_shingles = size("shingles")
    shingles = checkpoint(
        windows.dropDuplicates(["window"]).select(
            "window",
            "length",
            num_shingles.alias("size"),
            (col("length") - num_shingles + 1).alias("width"),
            ceil(F.round(num_shingles * config.containment, 9)).alias("needed"),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "shingle", "offset"
    )
    return (
        lookup_join(
            shingles,
            _count_corpus_shingles(docs, _broadcast_shingle_filter(shingles)),
            "shingle",
        )
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= size - needed + 1")
        .select("shingle", "offset", "window", "length", "width", "needed")
    )


def _count_corpus_shingles(docs: DataFrame, shingle_filter: Broadcast) -> DataFrame:
    """Count the occurrences in the corpus of each shingle that passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                _, hashes = _candidate_shingles(
                    split_words(texts, LOWER_ALPHANUMERIC), shingle_filter.value
                )
                yield pa.record_batch(
                    [*np.unique(hashes, return_counts=True)], ["shingle", "uses"]
                )

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "shingle long, uses long")
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _broadcast_shingle_filter(shingles: DataFrame) -> Broadcast:
    num_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
    target_bits = max(num_shingles * _FILTER_BITS_PER_SHINGLE, _MIN_FILTER_BITS)
    num_bits = min(2 ** math.ceil(math.log2(target_bits)), _MAX_FILTER_BITS)
    members = shingles.select(lit(0).alias("filter"), col("shingle").alias("hash"))
    shingle_filter = _ShingleFilter(
        widths or [1], build_bloom_filters(members, 1, num_bits)[0]
    )
    return broadcast(shingle_filter)


def _candidate_shingles(
    words: WordBlock, shingle_filter: _ShingleFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each shingle that passes the filter, in text order."""
    candidates = []
    for hashes, in_bounds in hash_ngrams(
        words.hashes(), words.bounds, shingle_filter.widths
    ):
        positions = find_possible_members(shingle_filter.bits, hashes)
        positions = positions[in_bounds[positions]]
        candidates.append([positions, hashes[positions].view(np.int64)])
    positions, hashes = np.hstack(candidates)
    order = np.argsort(positions)
    return positions[order], hashes[order]


def _build_probes(
    texts: pa.Array, shingle_filter: _ShingleFilter, config: MatchConfig
) -> pa.StructArray:
    """Return each text's word count and candidate shingles, with the context a window could span."""
    words = split_words(texts, LOWER_ALPHANUMERIC)
    positions, hashes = _candidate_shingles(words, shingle_filter)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    context_starts = np.maximum(
        positions - (config.window_words - config.shingle_words),
        words.bounds[text_indices],
    )
    context_ends = np.minimum(
        positions + config.window_words, words.bounds[text_indices + 1]
    )
    probes = to_struct_array(
        shingle=hashes,
        position=(positions - words.bounds[text_indices]).astype(np.int32),
        words_before=(positions - context_starts).astype(np.int32),
        context=pa.array(map(words.phrase, context_starts, context_ends), pa.string()),
    )
    offsets = np.searchsorted(positions, words.bounds).astype(np.int32)
    return to_struct_array(
        n_words=np.diff(words.bounds), probes=pa.ListArray.from_arrays(offsets, probes)
    )


def _count_aligned_shingles() -> Column:
    """Count the window's shingles that match the context exactly at the probe's alignment."""
    start = greatest(col("words_before") - col("offset"), lit(0)) + 1
    doc_words = F.slice(split("context", " "), start, col("length"))
    word_matches = zip_with(
        doc_words, split("window", " "), lambda left, right: left.eqNullSafe(right)
    )

    def accumulate(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc["run"] + 1).otherwise(0)
        match_count = acc["whole"] + (run_length >= col("width")).cast("int")
        return struct(run_length.alias("run"), match_count.alias("whole"))

    return aggregate(word_matches, expr("struct(0 AS run, 0 AS whole)"), accumulate)[
        "whole"
    ]


def _span_union_length(spans_column: str) -> Column:
    """Return the total length of the union of the spans, which must be sorted by start."""

    def accumulate(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        total_length = acc["size"] + end - greatest(acc["end"], span["start"])
        return struct(total_length.alias("size"), end.alias("end"))

    return aggregate(spans_column, expr("struct(0L AS size, 0 AS end)"), accumulate)[
        "size"
    ]
