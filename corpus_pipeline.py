"""Turn raw documents into a deduplicated, decontaminated and mixed corpus of token ids.

Each stage reads the full output of the previous one. Its result is written as Parquet and read
back, so losing an executor only reruns tasks of the current stage. Every stage but the last
preserves its input columns, whatever they are; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgauge.llm.decontamination import drop_contaminated
from tripgauge.llm.language import filter_known_languages
from tripgauge.llm.mixing import resample
from tripgauge.llm.queries import (
    train_language_filters,
    mix_to_domain_weights,
    compute_token_digests,
    table,
)
from tripgauge.llm.simhash import drop_near_duplicates
from tripgauge.sources.scratch import new_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language labelled in ``lang``.

    A document with a null ``lang`` is classified by its text like any other.
    """
    return filter_known_languages(docs, train_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group: the smallest id, even if that row is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target domain weights; drop those with no words."""
    return resample(docs, mix_to_domain_weights(docs, table(spark, sf_dir, "labels")))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids, including duplicates, and return a digest of each row read back."""
    return compute_token_digests(docs, new_scratch_folder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = table(spark, sf_dir, "documents")
    scratch_folder = new_scratch_folder(spark)
    for name, stage in STAGES:
        docs = scratch_folder.write_table(name, stage(spark, docs, sf_dir))
    return docs
