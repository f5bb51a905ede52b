"""Skew-tolerant joins of a large table to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tripgauge.operators.summaries import join_summary, checkpoint_and_check_size
from tripgauge.sources.scratch import checkpoint

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that is evaluated eagerly, once. Null keys never match.

    A small lookup table is broadcast to avoid shuffling ``df``. A larger one falls back to
    ``salted_join``.
    """
    lookup_df, can_broadcast = checkpoint_and_check_size(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)


def join_summary_salted(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``join_summary``, but salt the join if the materialized summary cannot be broadcast."""
    if summary_df.isLocal() or not keys:
        return join_summary(df, summary_df, keys, how)
    join_key = struct(*keys)
    lookup_df = summary_df.withColumn("_group", join_key).drop(*keys)
    return salted_join(
        df.withColumn("_group", join_key), lookup_df, "_group", how
    ).drop("_group")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Lookup rows for a hot key are replicated once per salt. Only the ``MAX_SALTED_KEYS`` most
    frequent keys are salted; any other key holds under ``1 / MAX_SALTED_KEYS`` of the rows and is
    joined unsalted.
    """
    num_salts_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("_salts", "_salt")
    )
    salt_counts_df = df.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).cast("int").alias(num_salts_col)
    )
    top_keys_df = (
        salt_counts_df.filter(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys_df = broadcast(checkpoint(top_keys_df))
    num_salts = coalesce(num_salts_col, lit(1))
    partition_id = spark_partition_id()
    row_salt = when(isnull(key), partition_id).otherwise(partition_id % num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = (
        df.join(hot_keys_df, key, "left")
        .withColumn(salt_col, row_salt)
        .drop(num_salts_col)
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn(salt_col, all_salts)
        .drop(num_salts_col)
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)
