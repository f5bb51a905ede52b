from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.compare import physical_plan
from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    prose,
    collect_multiset,
    with_conflicting_columns,
)
from tripgauge.errors import SettingsError
from tripgauge.llm.license_templates import TEMPLATES
from tripgauge.llm.licenses import DICE_THRESHOLD, scan_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
MIT = TEMPLATES[0][1]
# Synthetic notices, each embedding a template in longer license text.
NOTICES = {
    "This software is licensed under the MIT License.": "MIT",
    "This software is licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This program is distributed under the ISC License for more details": "ISC",
}


def collect_license_scan(spark, texts: list, **options) -> list:
    return sorted(scan_licenses(make_df(spark, enumerate(texts)), **options).collect())


def dice(*texts: str) -> float:
    left, right = (
        Counter(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in texts
    )
    return 2 * (left & right).total() / (left.total() + right.total())


def brute_force(
    text: str, templates=TEMPLATES, threshold: float = DICE_THRESHOLD
) -> list[tuple]:
    """Score every word window against every template and return the best non-overlapping matches."""
    words = list(re.finditer("[a-z0-9]+", text.lower()))
    candidates = []
    matches = []
    template_bigrams = [
        Counter(pairwise(re.findall("[a-z0-9]+", template.lower())))
        for _, template in templates
    ]
    for first, last in combinations(range(len(words)), 2):
        window = Counter(pairwise(word[0] for word in words[first : last + 1]))
        start, end = words[first].start(), words[last].end()
        for (name, _), bigrams in zip(templates, template_bigrams):
            overlap = (window & bigrams).total()
            if (score := 2 * overlap / (last - first + bigrams.total())) >= threshold:
                candidates.append((-overlap * score, start, name, end, score))
    for _, start, name, end, score in sorted(candidates):
        if all(end <= other[2] or other[3] <= start for other in matches):
            matches.append((name, score, start, end))
    return sorted(matches, key=lambda match: match[2])


def test_notices_embedded_in_license_text_match_brute_force(spark):
    texts = [
        *NOTICES,
        " ".join(NOTICES).replace(". ", " "),
        f"Use of {TEMPLATES[10][1]} License",
    ]
    actual = collect_license_scan(spark, texts)
    assert [row.license for row in actual[: len(NOTICES)]] == list(NOTICES.values())
    assert [list(map(tuple, row.matches)) for row in actual] == list(
        map(brute_force, texts)
    )


@pytest.mark.parametrize("threshold", [0.5, DICE_THRESHOLD, 1.0])
def test_repeated_and_overlapping_text_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    custom_templates = [
        (f"l{size}", " ".join(rng.choices("abc", k=size))) for size in (2, 4, 7, 12, 20)
    ]
    texts = [" ".join(rng.choices("aabbccd", k=rng.randrange(30))) for _ in range(60)]
    actual = collect_license_scan(
        spark, texts, templates=custom_templates, threshold=threshold
    )
    expected = [brute_force(text, custom_templates, threshold) for text in texts]
    assert [list(map(tuple, row.matches)) for row in actual] == expected


def test_detects_every_template_embedded_in_other_text(spark):
    texts = [f"{prose(1, 40)}\n{template}\n{prose(2, 40)}" for _, template in TEMPLATES]
    actual = [
        (row.license, row.dice, len(row.matches))
        for row in collect_license_scan(spark, texts)
    ]
    assert actual == [(name, 1.0, 1) for name, _ in TEMPLATES]


def test_matching_ignores_formatting_case_and_spelling_variants(spark):
    commented = "\n".join(
        f" * {line}" for line in MIT.replace('"', "“").upper().splitlines()
    )
    actual = collect_license_scan(
        spark, [commented, "released\N{NO-BREAK SPACE}under\nthe MIT Licence"]
    )
    assert [(row.license, row.dice) for row in actual] == [("MIT", 1.0)] * 2


def test_edited_text_scores_match_unpruned_template_comparison(spark):
    rng, texts = random.Random(0), []
    for _, template in TEMPLATES[:12] * 4:
        # Deliberately corrupt the template by replacing some of its inner words.
        words, corruption_rate = template.split(), rng.choice([0.01, 0.04, 0.3])
        inner_words = [
            "zzz" if rng.random() < corruption_rate else word for word in words[12:-12]
        ]
        texts.append(" ".join([*words[:12], *inner_words, *words[-12:]]))
    for text, row in zip(texts, collect_license_scan(spark, texts)):
        if max(dice(text, template) for _, template in TEMPLATES) >= DICE_THRESHOLD:
            assert row.matches[0].end - row.matches[0].start > 0.8 * len(text)
        for match in row.matches:
            variants = [
                template for name, template in TEMPLATES if name == match.license
            ]
            scores = [
                dice(text[match.start : match.end], template) for template in variants
            ]
            assert match.dice == pytest.approx(max(scores))
            assert match.dice >= DICE_THRESHOLD


def test_adjacent_notices_get_separate_code_point_spans(spark):
    text = (
        "😀é © All rights reserved. Licensed under CC BY-NC 4.0.\nAll rights reserved"
    )
    [row] = collect_license_scan(spark, [text])
    assert [
        (match.license, text[match.start : match.end]) for match in row.matches
    ] == [
        (ALL_RIGHTS_RESERVED, "All rights reserved"),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
        (ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]
    assert row.license == "CC-BY-NC-4.0"


def test_ignores_similar_phrases_and_notices_split_across_documents(spark):
    texts = [
        "A copy of the software is in the box.",
        "Released under the stars.",
        "All rights",
    ]
    assert [
        row.matches for row in collect_license_scan(spark, [*texts, "reserved."])
    ] == [[]] * 4


def test_returns_one_result_per_edge_case_row_without_shuffle(spark):
    rows = [*edge_case_documents(), (1, f"{prose(1, 70_000)} all rights reserved")]
    result_df = scan_licenses(with_conflicting_columns(make_df(spark, rows)))
    expected = [
        (doc_id, ALL_RIGHTS_RESERVED if doc_id == 1 else None) for doc_id, _ in rows
    ]
    assert collect_multiset(result_df.select("doc_id", "license")) == Counter(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_custom_templates_break_ties_by_name_and_require_two_words(spark):
    custom_templates = [("b", "Все права защищены"), ("a", "Все права защищены")]
    assert (
        collect_license_scan(
            spark, ["(Все права защищены)"], templates=custom_templates
        )[0].license
        == "a"
    )
    with pytest.raises(SettingsError):
        collect_license_scan(spark, [], templates=[("short", "word")])
