"""Deduplication by key. Map-side aggregation reduces a hot key to one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tripgauge.operators.lookups import salted_join
from tripgauge.operators.summaries import checkpoint_and_check_size
from tripgauge.sources.scratch import checkpoint

MAX_FILTER_WORDS = 2**22
_MEMBERS_PER_WORD = 2


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(df.columns)


def mark_repeats(
    df: DataFrame, keys: Sequence[str], sequence_col: str, flag_col: str
) -> DataFrame:
    """Flag every row after the first for each key, ordered by the unique column ``sequence_col``.

    Null keys compare equal. Duplicates are computed eagerly, once, from the key and sequence
    columns alone, so using the result triggers no shuffle. If few keys are duplicated, they are
    broadcast. Otherwise duplicates are looked up by sequence number, which spreads a hot key
    across tasks.
    """
    keyed_df = df.withColumn("_key", struct(*keys))
    is_duplicate = col(sequence_col) > col("_first")
    key_stats_df = keyed_df.groupBy("_key").agg(
        F.min(sequence_col).alias("_first"), count("*").alias("_n")
    )
    duplicate_keys_df, can_broadcast = checkpoint_and_check_size(
        key_stats_df.filter("_n > 1").drop("_n")
    )
    if can_broadcast:
        joined_df = keyed_df.join(broadcast(duplicate_keys_df), "_key", "left")
        return joined_df.withColumn(flag_col, coalesce(is_duplicate, lit(False))).drop(
            "_key", "_first"
        )
    duplicates_df = salted_join(
        keyed_df.select("_key", sequence_col), duplicate_keys_df, "_key", "inner"
    ).filter(is_duplicate)
    return _flag_members(
        df,
        checkpoint(duplicates_df.select(sequence_col).distinct()),
        sequence_col,
        flag_col,
    )


def _flag_members(
    df: DataFrame, members_df: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Flag rows whose ``column`` is in the checkpointed ``members_df``, shuffling few non-members.

    Each member sets three bits in one word of a broadcast Bloom filter of at most
    ``MAX_FILTER_WORDS`` words. Only rows that pass the filter are joined, and those are
    checkpointed with their flag.
    """
    num_words = min(members_df.count() // _MEMBERS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"pmod(shiftright(xxhash64({column}), 18), {num_words})").alias(
        "_word"
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64({column}) >> {shift} & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = checkpoint(
        members_df.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("_bits"))
    )

    probed_df = df.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    might_contain = expr(f"(({mask_sql}) & ~coalesce(_bits, 0)) = 0")
    candidates_df = probed_df.filter(might_contain).join(
        members_df.withColumn(flag_col, lit(True)), column, "left"
    )
    flagged_df = checkpoint(
        candidates_df.select(*df.columns, isnotnull(flag_col).alias(flag_col))
    )
    return (
        probed_df.filter(~might_contain)
        .select(*df.columns, lit(False).alias(flag_col))
        .union(flagged_df)
    )
