"""Mix a corpus to target domain weights, given soft document-to-domain assignments.

A document sampled at rate ``r`` contributes ``r * n_tokens * posterior`` expected tokens to each
domain. The rates minimise the squared error between these totals and the targets, scaled by domain
size, subject to ``0 <= r <= max_rate``. They are fitted by accelerated projected gradient descent.
Per-document rates stay on the executors; each step collects one total per domain to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from tripgauge.errors import SettingsError
from tripgauge.llm.documents import (
    IDENTITY_COLUMN,
    identity,
    uniform,
    join_decision_column,
)
from tripgauge.llm.domains import DomainClassifier, domain_posteriors
from tripgauge.operators.lookups import lookup_join
from tripgauge.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_STEPS_PER_CHECKPOINT = 8


class MixConfig(NamedTuple):
    """Configuration for fitting a mix. The token budget defaults to the corpus token count.

    Optimisation stops when the totals are within ``tolerance`` of their targets, as a fraction of
    the budget, or when a step changes the rates by less than a tenth of that. With a ``max_rate``
    of ``math.inf``, a small domain is upsampled as much as its target requires.
    """

    token_budget: float | None = None
    max_rate: float = 4.0
    tolerance: float = 5e-4
    max_steps: int = 300
    seed: int = 0


class FittedMix(NamedTuple):
    """The fitted ``rate`` and sampled ``copies`` per distinct document, and tokens per domain.

    ``converged`` is true if every domain's expected token count is within tolerance of its target.
    """

    rates: DataFrame
    wanted_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    converged: bool


def fit_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    config: MixConfig = MixConfig(),
) -> FittedMix:
    """Fit sampling rates so each domain's expected tokens match its weighted share of the budget.

    A classifier domain missing from ``weights`` has a target of zero. A domain too small for its
    target is capped by ``max_rate``, and the other targets are unchanged. Documents without tokens
    get rate 0. ``copies`` is the rate, rounded up or down based on the document's hash.
    If any target is missed, for any reason, a warning is logged and ``converged`` is false.
    """
    if set(weights) - set(classifier.domains) or min(weights.values(), default=0) < 0:
        raise SettingsError(
            "weights must name the classifier's domains, and not be negative"
        )
    if not sum(weights.values()) or config.max_rate <= 0:
        raise SettingsError("some weight, and max_rate, must be above zero")
    domains = classifier.domains
    posteriors = checkpoint(domain_posteriors(docs, classifier))
    sizes = list(
        posteriors.agg(*_expected_tokens_by_domain(lit(1.0), len(domains))).first()
    )
    budget = sum(sizes) if config.token_budget is None else config.token_budget
    targets = [
        budget * weights.get(domain, 0) / sum(weights.values()) for domain in domains
    ]

    rates, totals, _ = fit_rates(posteriors, sizes, targets, config)
    missed_targets = [
        f"{domain} has {total:.0f} tokens instead of {target:.0f}"
        for domain, total, target in zip(domains, totals, targets)
        if abs(total - target) > config.tolerance * budget
    ]
    if missed_targets:
        log.warning("the mix misses its weights: %s", "; ".join(missed_targets))
    copies = floor(col("rate") + uniform(IDENTITY_COLUMN, lit(config.seed))).cast("int")
    tokens_by_domain = [dict(zip(domains, tokens)) for tokens in (targets, totals)]
    return FittedMix(
        rates.withColumn("copies", copies), *tokens_by_domain, not missed_targets
    )


def rates_by_row(docs: DataFrame, mix: FittedMix) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` for each row."""
    columns = [f"{IDENTITY_COLUMN}.doc_id", "n_tokens", "posterior", "rate", "copies"]
    unique_rates = mix.rates.filter("rows = 1")
    duplicate_rates = mix.rates.filter("rows > 1")
    if duplicate_rates.count() == 0:
        return unique_rates.select(columns)
    duplicate_rows = lookup_join(
        docs.select(identity()), duplicate_rates, IDENTITY_COLUMN, "inner"
    )
    return unique_rates.select(columns).union(duplicate_rows.select(columns))


def resample(docs: DataFrame, mix: FittedMix) -> DataFrame:
    """Repeat each row ``copies`` times, keeping all columns. Rows with zero copies are dropped."""
    joined, copies_col = join_decision_column(
        docs, mix.rates.filter("copies != 1"), "copies"
    )
    repeats = array_repeat(lit(True), coalesce(copies_col, lit(1)))
    return joined.withColumn(copies_col, explode(repeats)).drop(copies_col)


def fit_rates(
    posteriors: DataFrame,
    sizes: Sequence[float],
    targets: Sequence[float],
    config: MixConfig,
) -> tuple[DataFrame, list[float], bool]:
    """Return the materialised posteriors with ``rate``, the domain totals and a convergence flag.

    ``sizes`` are the domains' expected token counts at rate 1. Scaling by them makes a step size of
    1 stable, and exact if every posterior is one-hot. If the targets are infeasible, the totals
    converge without reaching them.
    """
    max_tokens = [config.max_rate * size if size else 0.0 for size in sizes]
    capped_targets = list(map(min, targets, max_tokens))
    initial_rate = min(sum(targets) / (sum(sizes) or 1), config.max_rate)
    rate_cap = when(col("n_tokens") > 0, float(config.max_rate)).otherwise(0.0)
    state = posteriors.withColumns(
        dict.fromkeys(("rate", "before"), least(lit(initial_rate), rate_cap))
    )
    totals = prev_totals = [initial_rate * size for size in sizes]

    for step in range(config.max_steps):
        momentum = step / (step + 3)
        lookahead = col("rate") + momentum * (col("rate") - col("before"))
        gradient = sum(
            col("posterior")[i]
            * ((total + momentum * (total - prev) - target) / (size or 1))
            for i, (total, prev, target, size) in enumerate(
                zip(totals, prev_totals, capped_targets, sizes)
            )
        )
        projected = least(greatest(lookahead - gradient, lit(0.0)), rate_cap)
        state = state.withColumns(
            {"rate": projected, "before": col("rate"), "ahead": lookahead}
        )
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)

        sq_delta_expr = _token_sum((col("rate") - col("ahead")) ** 2)
        prev_totals = totals
        sq_delta, *totals = state.agg(
            sq_delta_expr, *_expected_tokens_by_domain(col("rate"), len(sizes))
        ).first()
        max_error = max(
            abs(total - target) for total, target in zip(totals, capped_targets)
        )
        abs_tolerance = config.tolerance * sum(targets)
        if (
            max_error <= abs_tolerance
            or math.sqrt(sq_delta * sum(sizes)) <= abs_tolerance / 10
        ):
            return checkpoint(state.drop("before", "ahead")), totals, True
    log.warning("the mix had not settled after %d steps", config.max_steps)
    return checkpoint(state.drop("before", "ahead")), totals, False


def _expected_tokens_by_domain(rate: Column, num_domains: int) -> list[Column]:
    return [_token_sum(rate * col("posterior")[i]) for i in range(num_domains)]


def _token_sum(per_token: Column) -> Column:
    return coalesce(F.sum(per_token * col("n_tokens") * col("rows")), lit(0.0))
