"""Split trips chronologically so that future data never leaks into training or tuning.

Trips are ordered by ``pickup_datetime``, then ``trip_id``. Split sizes are exact, so trips with
the same pickup timestamp may fall on either side of a split boundary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tripgauge.errors import TooFewRowsError
from tripgauge.functions.clock import date_of
from tripgauge.operators.cuts import TimeOrder
from tripgauge.operators.metrics import describe_by_group
from tripgauge.operators.ordering import with_position
from tripgauge.operators.reshape import aggregate_and_stack
from tripgauge.operators.summaries import join_summary, materialize
from tripgauge.settings import SplitSettings
from tripgauge.sources.schemas import LABEL

SPLIT_COLUMN = "split_name"
TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
FOLD_BLOCK_COLUMN = "fold_block"

_SORT_COLUMNS = ("pickup_datetime", "trip_id")
_SHARE_TOLERANCE = 0.02


@dataclass(frozen=True)
class TimeSplit:
    """Trips labelled with ``split_name``, plus the size and filter condition of each split.

    Each condition compares rows against the two split boundaries. The trips are not sorted or
    shuffled, and the filter for a single split is pushed down to the scan.
    """

    trips: DataFrame
    sizes: dict[str, int]
    conditions: dict[str, Column]

    def part(self, name: str) -> DataFrame:
        return self.trips.filter(self.conditions[name]).drop(SPLIT_COLUMN)

    def held_out(self) -> DataFrame:
        """Return the validation and test trips, keeping the ``split_name`` column."""
        return self.trips.filter(~self.conditions[TRAIN])

    def require_all_parts(self) -> TimeSplit:
        if empty_splits := [name for name, size in self.sizes.items() if size <= 0]:
            raise TooFewRowsError(
                f"the split fractions leave no trips for: {', '.join(empty_splits)}"
            )
        return self


def select_split(labelled_df: DataFrame, name: str) -> DataFrame:
    """Select one split of a stored table. Partition pruning skips the other splits."""
    return labelled_df.filter(col(SPLIT_COLUMN) == name).drop(SPLIT_COLUMN)


def split_sizes(row_count: int, settings: SplitSettings) -> dict[str, int]:
    """Return the row count per split. Val and test round half to even; train gets the remainder."""
    val_size = round(row_count * settings.val_fraction)
    test_size = round(row_count * settings.test_fraction)
    return {TRAIN: row_count - val_size - test_size, VAL: val_size, TEST: test_size}


def split_by_time(trips: DataFrame, settings: SplitSettings) -> TimeSplit:
    """Split trips by pickup time into train (earliest), validation and test (latest)."""
    time_order = TimeOrder(trips, *_SORT_COLUMNS)
    sizes = split_sizes(time_order.row_count, settings)
    in_train, before_test = time_order.first_rows(
        sizes[TRAIN], sizes[TRAIN] + sizes[VAL]
    )
    split_name = when(in_train, TRAIN).when(before_test, VAL).otherwise(TEST)
    conditions = {TRAIN: in_train, VAL: ~in_train & before_test, TEST: ~before_test}
    return TimeSplit(trips.withColumn(SPLIT_COLUMN, split_name), sizes, conditions)


def fold_block_sizes(train_row_count: int, num_folds: int) -> list[int]:
    """Return the block sizes for expanding-window cross-validation.

    Fold k >= 1 is scored on block k and fitted on all earlier blocks. Block 0 gets the remainder.
    """
    block_size = train_row_count // (num_folds + 1)
    return [train_row_count - num_folds * block_size, *[block_size] * num_folds]


def with_fold_blocks(
    train_df: DataFrame, num_folds: int
) -> tuple[DataFrame, list[int]]:
    """Return the training rows with a ``fold_block`` column, and the size of each block."""
    time_order = TimeOrder(train_df, *_SORT_COLUMNS)
    sizes = fold_block_sizes(time_order.row_count, num_folds)
    if not all(sizes):
        raise TooFewRowsError(
            f"{time_order.row_count} train trips cannot fill {num_folds} folds"
        )
    before_block = time_order.first_rows(
        *[sum(sizes[:block]) for block in range(1, num_folds + 1)]
    )
    return (
        train_df.withColumn(
            FOLD_BLOCK_COLUMN, sum((~before).cast("int") for before in before_block)
        ),
        sizes,
    )


def assign_fold_membership(train_df: DataFrame, num_folds: int) -> DataFrame:
    """Return one row per ``fold`` and member trip, with ``train_position`` and ``fold_role``."""
    numbered_df = with_position(
        train_df.select(*_SORT_COLUMNS), _SORT_COLUMNS, "train_position"
    )
    first_block_size, block_size, *_ = fold_block_sizes(train_df.count(), num_folds)
    position = col("train_position")
    fold = col("fold")
    last_fit_position = first_block_size + (fold.cast("long") - 1) * block_size
    return (
        numbered_df.withColumn("fold", explode(sequence(lit(1), lit(num_folds))))
        .filter((position <= last_fit_position + block_size) & (block_size > 0))
        .withColumn(
            "fold_role", when(position <= last_fit_position, "fit").otherwise("score")
        )
        .select(fold, "trip_id", position, "fold_role")
    )


def split_manifest_aggregates() -> list[Column]:
    """Return the aggregate expressions recorded in the manifest for each split."""
    return [
        count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    ]


def describe_splits(labelled_df: DataFrame, settings: SplitSettings) -> DataFrame:
    """Summarize each split's size, time range and label distribution, and check its row share."""
    stats_df = describe_by_group(
        labelled_df, [SPLIT_COLUMN], LABEL, "duration", *split_manifest_aggregates()
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy())
    target_fractions = (
        settings.train_fraction,
        settings.val_fraction,
        settings.test_fraction,
    )

    def is_within_tolerance(fraction: float) -> Column:
        low, high = (round(fraction + sign * _SHARE_TOLERANCE, 12) for sign in (-1, 1))
        return (share > low) & (share < high)

    share_ok = coalesce(
        *[
            when(col(SPLIT_COLUMN) == name, is_within_tolerance(target))
            for name, target in zip(SPLITS, target_fractions)
        ]
    )
    return stats_df.select(
        SPLIT_COLUMN,
        "row_count",
        share.alias("row_share"),
        share_ok.alias("share_ok"),
        *stats_df.drop(SPLIT_COLUMN, "row_count").columns,
    )


def daily_coverage(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy(
        SPLIT_COLUMN, date_of("pickup_datetime").alias("pickup_date")
    ).agg(count("*").alias("row_count"))


def detect_split_leakage(
    labelled_df: DataFrame, split_names: tuple[str, ...]
) -> DataFrame:
    """Count shared trip IDs and out-of-order rows for each pair of splits.

    ``split_names`` must be in chronological order. ``early_rows`` counts the later split's rows
    that start before the earlier split's latest pickup. A single shuffle covers all pairs by
    aggregating each ID into per-split membership flags.
    """
    pickup = col("pickup_datetime")
    in_split = {name: col(SPLIT_COLUMN) == name for name in split_names}
    max_pickup_df = materialize(
        labelled_df.agg(
            *[F.max(when(in_split[name], pickup)).alias(name) for name in split_names]
        )
    )
    membership_df = (
        labelled_df.dropna(subset="trip_id")
        .groupBy("trip_id")
        .agg(*[bool_or(in_split[name]).alias(name) for name in split_names])
    )

    def count_per_pair(
        df: DataFrame, count_column: str, condition: Callable
    ) -> DataFrame:
        records = [
            {
                "earlier_set": lit(earlier),
                "later_set": lit(later),
                count_column: count_if(condition(earlier, later)),
            }
            for earlier, later in combinations(split_names, 2)
        ]
        return aggregate_and_stack(df.groupBy(), records)

    shared_ids_df = count_per_pair(
        membership_df, "shared_ids", lambda earlier, later: col(earlier) & col(later)
    )
    early_rows_df = count_per_pair(
        join_summary(labelled_df.select(SPLIT_COLUMN, pickup), max_pickup_df, []),
        "early_rows",
        lambda earlier, later: in_split[later] & (pickup < col(earlier)),
    )
    return shared_ids_df.join(early_rows_df, ["earlier_set", "later_set"]).withColumn(
        "leak_free", col("shared_ids") + col("early_rows") == 0
    )
