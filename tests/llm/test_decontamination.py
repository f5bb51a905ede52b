from __future__ import annotations

import math
import random
import re

from tests.llm.corpus import make_df, prose
from tripgauge.llm.decontamination import MatchConfig, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def word_ngrams(words: tuple, length: int) -> list[tuple]:
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        length = min(len(item_words), 10)
        item_ngrams = set(word_ngrams(item_words, length)) - {()}
        for start, ngram in enumerate(word_ngrams(words, length)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_ids - {None}))


def test_occurrences_use_word_offsets_and_require_an_exact_10_gram_match(spark):
    item = "b c d e f g h i j k l"
    texts = [f"a {item} m", item[4:], "b c d e f h g i j k l"]
    result_df = find_contamination(
        make_df(spark, enumerate(texts)), make_df(spark, [(7, item)], BENCHMARK_SCHEMA)
    )
    assert sorted(result_df.collect()) == [
        (0, 13, 11, [7], [(1, 11), (2, 12)]),
        (1, 9, 0, [], []),
        (2, 11, 0, [], []),
    ]


def test_longer_prefix_finds_all_partial_containment_matches(spark):
    rng = random.Random(10)
    item_words = tokenize_words(prose(71, 14))
    # Deliberately corrupted copies of the benchmark item.
    copies = [
        tuple(b"x" if rng.random() < 0.15 else word for word in item_words)
        for _ in range(80)
    ]

    def expected_occurrences(words: tuple) -> list:
        return [
            (start, start + 10)
            for start, doc_ngram in enumerate(word_ngrams(words, 10))
            for item_ngram in word_ngrams(item_words, 10)
            if sum(
                a == b
                for a, b in zip(word_ngrams(doc_ngram, 3), word_ngrams(item_ngram, 3))
            )
            >= math.ceil(0.6 * 8)
        ]

    docs_df = make_df(
        spark, [(n, b" ".join(words).decode()) for n, words in enumerate(copies)]
    )
    benchmark_df = make_df(spark, [(1, prose(71, 14))], BENCHMARK_SCHEMA)
    actual = sorted(
        find_contamination(
            docs_df, benchmark_df, MatchConfig(containment=0.6)
        ).collect()
    )
    assert [row.occurrences for row in actual] == list(
        map(expected_occurrences, copies)
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_df(spark, [(1, "two words")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert result_df.collect() == [(1, 2, 0, [], [])]
