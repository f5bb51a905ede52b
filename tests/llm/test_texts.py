from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose
from tripgauge.llm import texts

TEXTS = [
    "",
    "a",
    prose(1, 90, "abé"),
    " ",
    "x" * 70,
    f"a  {'x' * 70}\n{prose(2, 40, 'abé')}",
    "b",
]


@pytest.fixture(params=[7, 50, 2**19], autouse=True)
def any_stretch(request, monkeypatch):
    monkeypatch.setattr(texts, "_STRETCH", request.param)


def test_word_hashes_are_independent_of_position():
    words = [word for text in TEXTS for word in text.split()]
    hashes = texts.split_words(
        pa.array(["skipped", *TEXTS])[1:], texts.AT_WHITE_SPACE
    ).hashes()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_each_ngram_is_counted_once_for_its_source_text():
    widths = (2, 5)
    ngram_counts = np.zeros(len(TEXTS))
    distinct_hashes = set()
    code_points, offsets = texts.flatten_code_points(pa.array(TEXTS))
    for hashes, valid_mask, chunk_offsets in texts.hash_ngrams_chunked(
        code_points, offsets, widths
    ):
        ngram_counts += texts.totals(valid_mask, chunk_offsets, np.int32)
        distinct_hashes.update(hashes[valid_mask])
    expected = [
        [
            text[start : start + width]
            for width in widths
            for start in range(len(text) - width + 1)
        ]
        for text in TEXTS
    ]
    assert ngram_counts.tolist() == list(map(len, expected))
    assert len(distinct_hashes) == len(set().union(*expected))
