from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import physical_plan
from tests.llm.corpus import make_df, prose, with_conflicting_columns
from tripgauge.errors import SettingsError
from tripgauge.llm.domains import domain_posteriors, fit_domain_classifier
from tripgauge.llm.mixing import MixConfig, fit_mix, fit_rates, resample
from tripgauge.llm.queries import DOMAIN_WEIGHTS, LOW_QUALITY, mix_to_domain_weights

DOMAIN_ALPHABETS = {"web": "ab", "code": "cd", "law": "ef"}
WEIGHTS = {"web": 2, "code": 1, "law": 1}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (prose(n, 500, alphabet), domain)
        for domain, alphabet in DOMAIN_ALPHABETS.items()
        for n in range(3)
    ]
    rows += [(None, "web"), ("aa", None), ("cc", "other")]
    labeled_df = with_conflicting_columns(
        make_df(spark, rows, "text string, domain string")
    )
    return fit_domain_classifier(labeled_df, [*DOMAIN_ALPHABETS, "unseen"])


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return 30-word documents, 70% of which are in the web domain."""
    domains = (["web"] * 7 + ["code"] * 2 + ["law"]) * 150
    return [
        (n, prose(n, 30, DOMAIN_ALPHABETS[domain])) for n, domain in enumerate(domains)
    ]


def test_posteriors_are_confident_only_for_single_domain_texts(spark, classifier):
    texts = [prose(7, 40, "cd"), "ab cd", None, " "]
    posteriors_df = domain_posteriors(
        make_df(spark, [*enumerate(texts), (1, "ab cd")]), classifier
    )
    single_domain, mixed, null, blank = sorted(posteriors_df.collect())
    assert single_domain.posterior[1] > 0.999
    assert (mixed.rows, mixed.n_tokens) == (2, 2)
    assert 0.3 < mixed.posterior[0] < 0.6
    assert null.posterior == blank.posterior == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0])
    assert not re.search("Python|Arrow", physical_plan(posteriors_df))


def test_resampled_corpus_matches_target_weights(spark, classifier, corpus):
    docs_df = make_df(spark, corpus)
    mix = fit_mix(docs_df, classifier, WEIGHTS)
    assert mix.converged
    expected = {"web": 22_500, "code": 11_250, "law": 11_250, "unseen": 0}
    assert mix.expected_tokens == pytest.approx(expected, rel=2e-3)
    domain_counts = Counter(
        "abcdef".index(row.text[0]) // 2 for row in resample(docs_df, mix).collect()
    )
    assert [domain_counts[n] for n in range(3)] == pytest.approx(
        [750, 375, 375], rel=0.07
    )


def test_unreachable_target_is_capped_by_max_rate(spark, classifier, corpus):
    config = MixConfig(token_budget=30_000, max_rate=2)
    mix = fit_mix(
        make_df(spark, corpus), classifier, {"web": 1, "law": 1, "unseen": 1}, config
    )
    expected = {"web": 10_000, "code": 0, "law": 9_000, "unseen": 0}
    assert mix.expected_tokens == pytest.approx(expected, abs=20)


@pytest.mark.parametrize(("short", "max_rate"), [("law", 2), ("unseen", math.inf)])
def test_missed_target_is_logged(spark, classifier, corpus, caplog, short, max_rate):
    mix = fit_mix(
        make_df(spark, corpus),
        classifier,
        {"web": 1, short: 1},
        MixConfig(max_rate=max_rate),
    )
    assert not mix.converged
    assert f"{short} has" in caplog.text
    assert mix.expected_tokens["web"] == pytest.approx(22_500, rel=2e-3)


def test_builtin_mix_upsamples_small_domain_to_target_weight(spark):
    alphabets = dict(zip(DOMAIN_WEIGHTS, ["ab", "cd", "ef", "gh", "ij"]))
    domains = (["en"] * 60 + ["de"] * 17 + ["fr"] * 17 + ["es"] + [LOW_QUALITY] * 5) * 3
    rows = [
        (n, prose(n, 100, alphabets[domain]), domain)
        for n, domain in enumerate(domains)
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    labels = [(n, int(domain != LOW_QUALITY)) for n, domain in enumerate(domains)]
    mix = mix_to_domain_weights(
        docs_df, make_df(spark, labels, "doc_id long, quality int")
    )
    shares = {domain: tokens / 30_000 for domain, tokens in mix.expected_tokens.items()}
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=5e-4)
    assert mix.converged
    assert resample(docs_df, mix).filter("lang = 'es'").count() == pytest.approx(
        42, abs=3
    )


@pytest.mark.parametrize("shares", [(0.45, 0.35, 0.2), (1.0, 0.0, 0.0)])
def test_soft_memberships_converge_to_least_squares_optimum(spark, shares):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.4] * 3, 200)
    token_counts = rng.integers(1, 500, 200)
    weighted_tokens = posteriors * token_counts[:, None]
    domain_sizes = weighted_tokens.sum(0)
    targets = token_counts.sum() * np.array(shares)
    optimal_rates = np.ones(200)
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors @ ((optimal_rates @ weighted_tokens - targets) / domain_sizes),
            0,
            4,
        )

    rows = zip(range(200), [1] * 200, token_counts.tolist(), posteriors.tolist())
    posteriors_df = make_df(
        spark, rows, "id long, rows long, n_tokens long, posterior array<double>"
    )
    config = MixConfig(tolerance=0.01)
    rates_df, totals, converged = fit_rates(
        posteriors_df, domain_sizes.tolist(), targets.tolist(), config
    )
    rates = np.array([row.rate for row in sorted(rates_df.collect())])
    assert converged
    assert 0 <= rates.min() and rates.max() <= 4
    assert totals == pytest.approx(rates @ weighted_tokens)
    assert totals == pytest.approx(
        optimal_rates @ weighted_tokens, abs=0.011 * token_counts.sum()
    )


@pytest.mark.parametrize(
    "weights", [{}, {"web": 0}, {"web": 2, "law": -1}, {"poetry": 1}]
)
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(SettingsError):
        fit_mix(make_df(spark, []), classifier, weights)
