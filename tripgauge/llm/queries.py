"""Queries that run each corpus operator on a data directory's full tables with production settings."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tripgauge.llm.decontamination import find_contamination
from tripgauge.llm.documents import sample_labelled_documents
from tripgauge.llm.domains import fit_domain_classifier
from tripgauge.llm.extraction import extract_articles
from tripgauge.llm.language import LanguageFilters, fit_language_filters, language_of
from tripgauge.llm.licenses import scan_licenses
from tripgauge.llm.mixing import FittedMix, MixConfig, fit_mix, rates_by_row
from tripgauge.llm.quality import predict_class_probabilities, fit_subword_classifier
from tripgauge.llm.search import build_index, quantize_vector, search_top_k
from tripgauge.llm.simhash import find_near_duplicate_groups
from tripgauge.llm.token_store import read_tokens, read_stored_keys, write_token_store
from tripgauge.sources.folders import Folder
from tripgauge.sources.scratch import new_scratch_folder
from tripgauge.sources.tables import read_with_inferred_schema

LOW_QUALITY = "low_quality"
# Target token share for high-quality text in each language, and for all low-quality text.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.14, LOW_QUALITY: 0.02}
MAX_DOMAIN_LABELS = 20_000
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score, excluding the ``held_out`` third from training."""
    docs = table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", language_of("text", train_language_filters(docs)).alias("best")
    )
    return predictions.select(
        "doc_id", _is_held_out(), col("best.lang").alias("lang_pred"), "best.score"
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main licence, Dice score and matches as ``license:start:end``."""
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        size("matches").cast("long").alias("n_matches"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its rate and copies for ``DOMAIN_WEIGHTS``."""
    docs = table(spark, data_dir, "documents")
    rates = rates_by_row(
        docs, mix_to_domain_weights(docs, table(spark, data_dir, "labels"))
    )
    posterior_cols = [
        col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(DOMAIN_WEIGHTS)
    ]
    return rates.select("doc_id", "n_tokens", "rate", "copies", *posterior_cols)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without ``held_out`` labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    score = predict_class_probabilities(
        "text", fit_subword_classifier(docs, labels.filter(~_is_held_out()))
    )[1]
    scored = docs.select("doc_id", _is_held_out(), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read them back and return a digest of each."""
    return compute_token_digests(
        table(spark, data_dir, "documents"), new_scratch_folder(spark)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each id divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return search_top_k(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), 5, skip_own_id=True
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as a single line of text, with its character count."""
    articles = extract_articles(table(spark, data_dir, "pages"))
    texts = articles.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


QUERIES = (
    identify_languages,
    find_licenses,
    group_near_duplicates,
    mix_domains,
    score_quality,
    store_token_ids,
    nearest_embeddings,
    find_benchmark_passages,
    extract_page_texts,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_inferred_schema(
        spark, (Folder(spark, data_dir) / f"{name}.parquet").path
    )


def train_language_filters(docs: DataFrame) -> LanguageFilters:
    """Fit language filters on the ``lang`` labels of the documents that are not held out."""
    return fit_language_filters(docs.filter(~_is_held_out()))


def mix_to_domain_weights(docs: DataFrame, labels: DataFrame) -> FittedMix:
    """Fit a mix to ``DOMAIN_WEIGHTS``, training on at most ``MAX_DOMAIN_LABELS`` domain labels.

    Sampling rates are uncapped so that small domains also reach their target weight.
    """
    quality_labels = labels.select("doc_id", "quality")
    sample = sample_labelled_documents(
        docs.select("doc_id", "text", "lang"), quality_labels, MAX_DOMAIN_LABELS
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    classifier = fit_domain_classifier(
        sample.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )
    return fit_mix(docs, classifier, DOMAIN_WEIGHTS, MixConfig(max_rate=math.inf))


def compute_token_digests(
    docs: DataFrame, folder: Folder, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each key's start offset, length and CRC-32 of its ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = write_token_store(docs, folder, tokenizer_file, end_id=END_ID)
    stored_tokens = read_tokens(store, read_stored_keys(folder))
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    """Flag the third of the ids whose labels are excluded from training and kept for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
