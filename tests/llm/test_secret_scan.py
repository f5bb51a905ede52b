"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

import pytest
from tests.llm.corpus import prose
from tripgauge.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    candidates,
    build_trigram_query,
)

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "X7" * 6
EXAMPLES = {
    "assign": 'API_KEY\' : "made-up-value"',
    "access": ACCESS_KEY,
    "hex": HEX_SECRET,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END",
    "github": "ghp_" + "xY" * 18,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "xY" * 8,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "url_password": "postgres://user:madeup@db.example.com",
}


def holds(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "ab", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cd"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(2)
    atoms = [
        "a",
        "b",
        "ab",
        "Ba",
        "[ab]",
        "[^a]",
        ".",
        "(ab|ba)",
        "(a|bb.)",
        "(?:aab)",
        "(?=a)",
    ]
    texts = ["".join(rng.choices("aAbBc", k=14)) for _ in range(150)]
    selective_count = 0
    for _ in range(400):
        quantifiers = rng.choices(
            ["", "", "", "?", "+", "*", "{2}", "{2,5}", "{4}"], k=4
        )
        pattern = rng.choice(["", "(?i)"]) + "".join(
            rng.choice(atoms) + quantifier for quantifier in quantifiers
        )
        query = build_trigram_query(pattern)
        selective_count += query != MATCH_ALL
        assert all(
            holds(query, text) for text in texts if re.search(pattern, text)
        ), pattern
    assert selective_count > 100
