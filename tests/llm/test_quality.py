from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tripgauge.llm.quality import (
    TrainingConfig,
    predict_class_probabilities,
    fit_subword_classifier,
)

LABEL_SCHEMA = "doc_id long, label int"
SMALL_TRAINING_CONFIG = TrainingConfig(classes=3, texts_per_shard=50, min_steps=300)


def example(seed: int) -> str:
    """Return plain, uppercase or repeated-word text, selected by ``seed % 3``.

    The last two styles are deliberately corrupted text.
    """
    words = prose(seed, 40).split()
    styles = [
        words,
        [f"{word.upper()}!!" for word in words],
        [f"{word} {word}" for word in words],
    ]
    return " ".join(styles[seed % 3])


def collect_probabilities(spark, model, texts: list) -> np.ndarray:
    scored_df = make_df(spark, enumerate(texts)).select(
        "doc_id", predict_class_probabilities("text", model)
    )
    return np.array([probabilities for _, probabilities in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def tables(spark):
    docs_df = make_df(
        spark, [*((n, example(n)) for n in range(150)), *edge_case_documents()]
    )
    labels = [(n, n % 3) for n in range(150)]
    labels += [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (555, 1),
        (9001, 0),
        (9006, 0),
        (9008, 0),
    ]
    return with_conflicting_columns(docs_df), with_conflicting_columns(
        make_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(tables):
    return fit_subword_classifier(*tables, SMALL_TRAINING_CONFIG)


def test_shard_averaged_model_classifies_texts_with_unseen_words(spark, model):
    probabilities = collect_probabilities(
        spark, model, [example(n) for n in range(300, 390)]
    )
    assert (probabilities.argmax(1) == np.arange(90) % 3).mean() > 0.97


def test_scores_long_text_without_truncation(spark, model):
    repeated_words = " ".join(example(3 * n + 2) for n in range(3_000))
    assert (
        collect_probabilities(
            spark, model, [f"{prose(1, 20_000)} {repeated_words}"]
        ).argmax()
        == 2
    )


def test_edge_case_probabilities_are_valid_and_independent_of_row_order(spark, model):
    texts = [text for _, text in edge_case_documents()]
    probabilities = collect_probabilities(spark, model, texts)
    assert np.allclose(probabilities.sum(1), 1) and probabilities.min() >= 0
    assert np.array_equal(probabilities[0], probabilities[1])
    assert np.array_equal(
        probabilities, collect_probabilities(spark, model, texts[::-1])[::-1]
    )


def test_fit_is_independent_of_partitioning(tables, model):
    refit_model = fit_subword_classifier(
        *(df.repartition(5) for df in tables), SMALL_TRAINING_CONFIG
    )
    assert all(
        np.array_equal(expected, actual) for expected, actual in zip(model, refit_model)
    )


def test_max_labels_limits_training_sample(tables, model):
    limited_model = fit_subword_classifier(
        *tables, SMALL_TRAINING_CONFIG._replace(max_labels=3, epochs=1)
    )
    assert 0 < limited_model.vectors.any(1).sum() < model.vectors.any(1).sum() / 10


def test_empty_labels_yield_uniform_probabilities(spark, tables):
    untrained_model = fit_subword_classifier(
        tables[0], make_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        collect_probabilities(spark, untrained_model, ["some text", None]).tolist()
        == [[0.5, 0.5]] * 2
    )
