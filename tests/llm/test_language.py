from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    prose,
    collect_multiset,
    with_conflicting_columns,
)
from tripgauge.llm.language import (
    fit_language_filters,
    filter_known_languages,
    language_of,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Ten synthetic languages, so that the bitmask needs a second byte.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüß"[3 * n : 3 * n + 3] for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, prose(n, 300, ALPHABETS[language]), language)
        for language in ALPHABETS
        for n in range(3)
    ]
    rows += [(7, "ψψ ωω", None), (None, None, "l0"), (8, "", "l1")]
    return fit_language_filters(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )


def identify_languages(spark, filters, texts: list) -> list[tuple]:
    result_df = make_df(spark, enumerate(texts)).select(
        "doc_id", language_of("text", filters)
    )
    return [tuple(prediction) for _, prediction in sorted(result_df.collect())]


def test_identifies_language_of_unseen_texts_case_insensitively(spark, filters):
    texts = [prose(99, 8, alphabet) for alphabet in ALPHABETS.values()]
    predictions = identify_languages(spark, filters, [*texts, texts[0].upper()])
    assert [language for language, _ in predictions] == [*ALPHABETS, "l0"]
    assert min(score for _, score in predictions) > 0.9


def test_language_is_scored_on_the_full_text(spark, filters):
    text = f"{prose(1, 50_000, ALPHABETS['l2'])} {prose(2, 80_000, ALPHABETS['l9'])}"
    assert identify_languages(spark, filters, [text]) == [
        ("l9", pytest.approx(8 / 13, abs=0.02))
    ]


def test_only_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", " \n", "12 + 3 = ²!", "\N{COMBINING ACUTE ACCENT}", "ψψ ωω"]
    assert identify_languages(spark, filters, texts) == [("und", 0.0)] * 5 + [
        ("l0", 0.0)
    ]


def test_score_is_corrected_for_false_positives_of_a_saturated_filter(spark):
    rows = [(1, prose(1, 400), "rich"), (2, prose(2, 5, "xyz"), "poor")]
    saturated_filters = fit_language_filters(
        make_df(spark, rows, LABELLED_SCHEMA), slots=2**13
    )
    assert (
        saturated_filters.false_positive_rates[
            saturated_filters.languages.index("rich")
        ]
        > 0.5
    )
    mostly_unknown = f"{prose(3, 3_000, 'αβγδεζηθικλμ')} {f'{rows[1][1]} ' * 200}"
    [(language, score)] = identify_languages(spark, saturated_filters, [mostly_unknown])
    assert language == "poor"
    assert score < 0.4


def test_sampling_is_independent_of_ids_and_partitioning(spark):
    docs_df = make_df(
        spark, [(n, prose(n, 20), "one") for n in range(200)], LABELLED_SCHEMA
    )
    repartitioned_df = docs_df.withColumn("doc_id", lit(5)).repartition(3)
    expected, actual = (
        fit_language_filters(df, texts_per_language=20)
        for df in (docs_df, repartitioned_df)
    )
    assert np.array_equal(expected.slices, actual.slices)
    assert 0 < expected.slices.sum() < fit_language_filters(docs_df).slices.sum() / 3


def test_duplicate_texts_do_not_shrink_the_sample(spark):
    rows = [(n, prose(n, 20), "one") for n in range(200)]
    without_duplicates, with_duplicates = (
        fit_language_filters(
            make_df(spark, rows + rows[:1] * n, LABELLED_SCHEMA), texts_per_language=50
        )
        for n in (0, 5_000)
    )
    assert with_duplicates.slices.sum() == without_duplicates.slices.sum() > 0
    assert np.array_equal(with_duplicates.slices, without_duplicates.slices)


def test_filter_drops_rejected_documents_and_preserves_columns(spark, filters):
    valid_rows = [(None, prose(5, 9, "abc")), *[(1, prose(6, 9, "def"))] * 2]
    docs_df = with_conflicting_columns(
        make_df(spark, [*valid_rows, *edge_case_documents()[:4], (2, "漢字 漢字")])
    )
    assert collect_multiset(
        filter_known_languages(docs_df, filters)
    ) == collect_multiset(with_conflicting_columns(make_df(spark, valid_rows)))


def test_all_texts_are_undetermined_without_training_labels(spark):
    empty_filters = fit_language_filters(
        make_df(spark, [(1, "word", None)], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(spark, empty_filters, ["word", None]) == [("und", 0.0)] * 2
    )
