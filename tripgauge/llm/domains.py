"""Classify documents by domain using naive Bayes implemented with DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tripgauge.errors import SettingsError
from tripgauge.llm.documents import IDENTITY_COLUMN, identity
from tripgauge.sources.scratch import checkpoint

MAX_WEIGHTS = 2**23

# Smoothing weight of the all-domain word distribution, so no word gives a domain zero likelihood.
_BACKGROUND_WEIGHT = 0.1


class DomainClassifier(NamedTuple):
    """A fitted model. ``evidence`` holds per-domain log-likelihood ratios for each observed bucket."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    buckets: int
    evidence: DataFrame


def fit_domain_classifier(
    labelled_docs: DataFrame, domains: Sequence[str], num_buckets: int = 2**17
) -> DomainClassifier:
    """Fit a classifier on hashed word counts from the ``text`` and ``domain`` columns of all rows.

    Rows with a null or unlisted domain are ignored. A domain's prior is its share of the labelled
    words, so a domain with no words is never predicted. If no domain has any words, all domains
    are equally likely for every text.
    """
    if not 0 < num_buckets * len(domains) <= MAX_WEIGHTS:
        raise SettingsError(f"buckets times domains must be from 1 to {MAX_WEIGHTS}")
    domain_columns = _columns(domains)
    domain_index = array_position(
        lit(list(domains)), col("domain").cast("string")
    ).alias("number")
    words = (
        labelled_docs.select(domain_index, "text")
        .filter("number > 0")
        .select("number", _explode_words())
    )
    count_exprs = [
        count_if(col("number") == n).alias(name)
        for n, name in enumerate(domain_columns, 1)
    ]
    counts = checkpoint(
        words.dropna().groupBy(_word_bucket(num_buckets)).agg(*count_exprs)
    )

    word_totals = [
        total or 0 for total in counts.agg(*map(F.sum, domain_columns)).first()
    ]
    background = sum(map(col, domain_columns)) / max(sum(word_totals), 1)
    log_ratios = [
        log(
            (1 - _BACKGROUND_WEIGHT) * col(name) / max(total, 1) / background
            + _BACKGROUND_WEIGHT
        ).alias(name)
        for name, total in zip(domain_columns, word_totals)
    ]
    priors = tuple(
        total / sum(word_totals) if any(word_totals) else 1 / len(word_totals)
        for total in word_totals
    )
    return DomainClassifier(
        tuple(domains), priors, num_buckets, counts.select("bucket", *log_ratios)
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``identity``, ``rows``, ``n_tokens`` and a ``posterior`` array per distinct document.

    Tokens are split on ASCII whitespace. Their summed log-likelihood ratios are divided by the
    square root of the token count, because words are far from independent and long texts would
    otherwise get overconfident posteriors. A null text or one without words gets the priors. Each
    text's words are aggregated map-side, before the shuffle.
    """
    domain_columns = _columns(classifier.domains)
    texts = docs.select(identity(), "text").select(f"{IDENTITY_COLUMN}.*", "text")
    log_ratio_sums = (
        texts.select("doc_id", "text_hash", _explode_words())
        .withColumn("bucket", when(isnotnull("word"), _word_bucket(classifier.buckets)))
        .join(broadcast(classifier.evidence), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("rows"),
            count("place").alias("words"),
            *[coalesce(F.sum(name), lit(0.0)).alias(name) for name in domain_columns],
        )
    )
    length_norm = sqrt(greatest("words", lit(1.0)) * col("rows"))
    logits = {
        name: col(name) / length_norm + (math.log(prior) if prior else -math.inf)
        for name, prior in zip(domain_columns, classifier.priors)
    }
    exp_logits = {
        name: exp(col(name) - array_max(array(domain_columns)))
        for name in domain_columns
    }
    scored = log_ratio_sums.withColumns(logits).withColumns(exp_logits)
    return scored.select(
        struct("doc_id", "text_hash").alias(IDENTITY_COLUMN),
        "rows",
        expr("words div rows").alias("n_tokens"),
        array(
            [col(name) / sum(map(col, domain_columns)) for name in domain_columns]
        ).alias("posterior"),
    )


def _columns(domains: Sequence[str]) -> list[str]:
    return [f"domain_{index}" for index in range(len(domains))]


def _explode_words() -> Column:
    """Explode the text into one row per word with its position, or one null row if it has none."""
    return posexplode_outer(regexp_extract_all("text", lit(r"\S+"), 0)).alias(
        "place", "word"
    )


def _word_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("word"), lit(num_buckets)).alias("bucket")
