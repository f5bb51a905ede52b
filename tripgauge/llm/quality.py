"""Classify texts with supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented
by the mean of its feature embeddings, which a softmax layer maps to class probabilities. Both are
trained by stochastic gradient descent: in each epoch, tasks train on separate shards of a bounded
sample, and their model parameters are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tripgauge.llm.documents import sample_labelled_documents
from tripgauge.llm.shipping import broadcast
from tripgauge.llm.texts import (
    AT_WHITE_SPACE,
    blocks,
    lengths_to_offsets,
    flatten_code_points,
    map_texts,
    hash_ngrams,
    hash_ngrams_chunked,
    pad_texts,
    mix_hash_bits,
    split_words,
    totals,
    sanitize_text,
)
from tripgauge.sources.scratch import staged

CHAR_NGRAM_WIDTHS = (3, 4, 5)


class SubwordClassifier(NamedTuple):
    """Model parameters: an embedding per hash bucket, and softmax weights and bias per class."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class TrainingConfig(NamedTuple):
    """Hyperparameters. Each epoch repeats full passes over a shard until it reaches ``min_steps``."""

    max_labels: int = 12_000
    texts_per_shard: int = 2_000
    classes: int = 2
    buckets: int = 2**17
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 3_000
    learning_rate: float = 0.5
    seed: int = 0


def fit_subword_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on the full texts of at most ``config.max_labels`` labels, sampled by hash.

    ``labels`` has the columns ``doc_id`` and ``label``, a zero-based class index. Labels that are
    null, out of range or match no document are ignored, and (text, label) pairs are deduplicated.
    If several documents share an id, the label applies to the text that sorts first. With no
    training examples, the model predicts a uniform distribution. Training is deterministic.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int"))
    valid_labels = valid_labels.filter(col("label").between(0, config.classes - 1))
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), valid_labels, config.max_labels
    )
    deduplicated = sample.groupBy("doc_id", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )
    model = _init_model(config)
    with staged(deduplicated.select("text", "label").distinct()) as examples:
        num_shards = math.ceil(examples.count() / config.texts_per_shard)
        for epoch in range(config.epochs if num_shards else 0):
            model = _train_epoch(model, examples, num_shards, epoch, config)
    return model


def predict_class_probabilities(text: Column | str, model: SubwordClassifier) -> Column:
    """Return an array column of class probabilities for the full text.

    A null or empty text has no features, so its probabilities depend only on the bias.
    """
    # Averaging commutes with the linear output layer, so precompute the logits once per bucket.
    bc_logits = broadcast(model.weights @ model.vectors.T)
    bias = model.bias
    return map_texts(
        text, lambda texts: _predict(texts, bc_logits.value, bias), "array<double>"
    )


def _init_model(config: TrainingConfig) -> SubwordClassifier:
    shape = (config.classes, config.dimensions)
    weights = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, shape
    )
    vectors = np.zeros((config.buckets, config.dimensions), np.float32)
    return SubwordClassifier(
        vectors, weights.astype(np.float32), np.zeros(shape[0], np.float32)
    )


def _train_epoch(
    model: SubwordClassifier,
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    config: TrainingConfig,
) -> SubwordClassifier:
    bc_model = broadcast(model)

    def train_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        shard_model = _run_sgd_epoch(bc_model.value, shard, epoch, config)
        return pa.table(
            {"shard": list(key), "parts": [[param.tobytes() for param in shard_model]]}
        )

    shard_models = (
        examples.withColumn(
            "shard", pmod(xxhash64("text", lit(epoch)), lit(num_shards))
        )
        .groupBy("shard")
        .applyInArrow(train_shard, "shard long, parts array<binary>")
        .collect()
    )
    bc_model.destroy()
    buffers_by_param = zip(*(row.parts for row in sorted(shard_models)))
    means = [
        np.mean([np.frombuffer(buf, np.float32) for buf in buffers], 0)
        for buffers in buffers_by_param
    ]
    return SubwordClassifier(
        *(mean.reshape(param.shape) for mean, param in zip(means, model))
    )


def _run_sgd_epoch(
    model: SubwordClassifier, shard: pa.Table, epoch: int, config: TrainingConfig
) -> SubwordClassifier:
    """Run one epoch of per-example SGD. The learning rate decays to zero over all epochs."""
    vectors, weights, bias = (param.copy() for param in model)
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    bags = [
        bag
        for block in blocks(texts)
        for bag in _iter_feature_bags(block, len(vectors))
    ]
    rng = np.random.default_rng([config.seed, epoch])
    num_passes = math.ceil(config.min_steps / len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(num_passes)])
    for step, example_idx in enumerate(order):
        lr = config.learning_rate * (1 - (epoch + step / len(order)) / config.epochs)
        buckets, freqs = bags[example_idx]
        embeddings = vectors.take(buckets, 0)
        mean_embedding = freqs @ embeddings
        error = _softmax(weights @ mean_embedding + bias)
        error[labels[example_idx]] -= 1
        # Divide by the squared norm so the mean embedding's update is independent of text length.
        vectors[buckets] = embeddings - np.outer(
            freqs / (freqs @ freqs or 1), lr * error @ weights
        )
        weights -= np.outer(lr * error, mean_embedding) / config.dimensions
        bias -= lr * error
    return SubwordClassifier(vectors, weights, bias)


def _predict(texts: pa.Array, bucket_logits: np.ndarray, bias: np.ndarray) -> pa.Array:
    logit_sums = np.zeros((len(bias), len(texts)))
    counts = np.zeros(len(texts))
    for buckets, mask, bounds in _features(texts, bucket_logits.shape[1]):
        counts += totals(mask, bounds, np.int32)
        for class_sums, logits in zip(logit_sums, bucket_logits):
            class_sums += totals(logits.take(buckets) * mask, bounds, np.float64)
    probabilities = _softmax(logit_sums / np.maximum(counts, 1) + bias[:, None])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(bias)
    return pa.ListArray.from_arrays(offsets, probabilities.T.ravel())


def _iter_feature_bags(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    buckets_by_type = [
        np.split(buckets[mask].astype(np.int32), lengths_to_offsets(mask)[bounds[1:-1]])
        for buckets, mask, bounds in _features(texts, num_buckets)
    ]
    for text_buckets in map(np.concatenate, zip(*buckets_by_type)):
        unique_buckets, counts = np.unique(text_buckets, return_counts=True)
        yield unique_buckets, (counts / max(len(text_buckets), 1)).astype(np.float32)


def _features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bucket at each position, a validity mask and the text offsets, per feature type."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).view(np.int64)

    words = split_words(texts, AT_WHITE_SPACE)
    (unigrams, unigram_mask), (_, bigram_mask) = hash_ngrams(
        words.hashes(), words.bounds, (1, 2)
    )
    yield to_buckets(unigrams), unigram_mask, words.bounds
    # Bigrams are hashed by the difference of their word hashes, so all bigrams that repeat a word
    # share one embedding.
    yield to_buckets(
        mix_hash_bits(np.roll(unigrams, -1) - unigrams)
    ), bigram_mask, words.bounds
    for hashes, mask, bounds in hash_ngrams_chunked(
        *flatten_code_points(pad_texts(texts)), CHAR_NGRAM_WIDTHS
    ):
        yield to_buckets(hashes), mask, bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(0))
    return exp_logits / exp_logits.sum(0)
