"""Identify documents, join per-document decisions back to them, and sample labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from tripgauge.operators.lookups import lookup_join, unique_column_name

IDENTITY_COLUMN = "identity"


def identity() -> Column:
    """Return a document's composite key: its nullable id and the hash of its text."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias(IDENTITY_COLUMN)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def join_decision_column(
    docs: DataFrame, decisions: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join a column from ``decisions``, which must have at most one row per identity.

    Returns the joined documents and the name of the added column, which is null for documents
    without a decision.
    """
    join_key = unique_column_name(IDENTITY_COLUMN, docs)
    output_column = unique_column_name(column, docs)
    lookup = decisions.select(
        col(IDENTITY_COLUMN).alias(join_key), col(column).alias(output_column)
    )
    return (
        lookup_join(docs.withColumn(join_key, identity()), lookup, join_key).drop(
            join_key
        ),
        output_column,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose identity is not in ``excluded``, using an anti-join."""
    join_key = unique_column_name(IDENTITY_COLUMN, docs)
    excluded_keys = excluded.select(col(IDENTITY_COLUMN).alias(join_key)).distinct()
    return lookup_join(
        docs.withColumn(join_key, identity()), excluded_keys, join_key, "left_anti"
    ).drop(join_key)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Join the documents with a hash-based sample of at most ``max_labels`` distinct label rows.

    Label rows containing nulls are dropped. The limit keeps the sample small enough to broadcast.
    """
    valid_labels = labels.dropna().distinct()
    # Oversample by a wide margin first, so that the remaining rows need not be sorted.
    is_candidate = uniform("doc_id") * valid_labels.count() < 2 * max_labels + 100
    sample = (
        valid_labels.filter(is_candidate)
        .orderBy(uniform("doc_id"), *labels.columns)
        .limit(max_labels)
    )
    return docs.join(broadcast(sample), "doc_id")
