"""Base class and shared helpers for streaming jobs.

Late data must never be dropped, which rules out a watermark, and without one Spark's state store
would retain every window and ID indefinitely. The jobs therefore keep their state in their output
tables: each micro-batch reads only the affected keys and rewrites only their partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgauge.errors import IncompatibleInputError
from tripgauge.operators.summaries import from_records
from tripgauge.sources.folders import Folder
from tripgauge.sources.scratch import cached
from tripgauge.streaming.tables import NO_VERSION, VersionedTable, build_key_filter

_CHECKPOINT_DIR = "checkpoint"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output``.

    Restarting with the same folder resumes from the checkpoint.
    """

    def __init__(self, output: Folder) -> None:
        self.output = output

    def prepare(self, df: DataFrame) -> DataFrame:
        """Filter and project the stream. Only operations applied here are pushed down to Parquet."""
        return df

    @abstractmethod
    def process(self, batch_df: DataFrame, number: int) -> None:
        """Process the prepared micro-batch with ID ``number``. A restart may replay it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *sources: DataFrame, every: str = "") -> StreamingQuery:
        """Process the available data and stop, or keep running with e.g. ``every="1 minute"``.

        Multiple sources are unioned by name, with missing columns filled with nulls.
        """
        if self.output.matching("*") and not self.output.has(_CHECKPOINT_DIR):
            # Batch IDs would restart at 0, so new micro-batches would be skipped as replays.
            raise IncompatibleInputError(
                f"{self.output} is not empty, but holds no checkpoint"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(_union_sources(sources))
            .writeStream.foreachBatch(self._process_unless_done)
            .option("checkpointLocation", (self.output / _CHECKPOINT_DIR).path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> Self:
        """Process all available data, blocking until the query terminates.

        If no data has ever arrived, the tables are initialized from an empty micro-batch.
        """
        self.start(*sources).awaitTermination()
        version_counts = {table.updates() for table in self._tables()}
        if version_counts == {0}:
            empty_df = from_records(
                self.output.spark, [], _union_sources(sources).schema
            )
            self.process(self.prepare(empty_df), NO_VERSION)
        elif len(version_counts) == 1:
            for table in self._tables():
                table.remove_superseded(keep_from=max(version_counts) - 1)
        return self

    def _process_unless_done(self, batch_df: DataFrame, number: int) -> None:
        if any(table.updates() <= number for table in self._tables()):
            self.process(batch_df, number)

    def _tables(self) -> list[VersionedTable]:
        return [
            value for value in vars(self).values() if isinstance(value, VersionedTable)
        ]


def _union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def add_to_totals(
    table: VersionedTable,
    number: int,
    additions: DataFrame,
    derived: Mapping[str, Column] | None = None,
    merge: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge a micro-batch's aggregates (one row per key) into the table's running totals.

    Columns are summed unless ``merge`` maps them to another aggregate function. ``derived``
    columns are recomputed from the updated totals and stored alongside them.
    """
    if number <= 0:
        table.apply(number, additions.withColumns(dict(derived or {})))
        return
    agg_exprs = [
        (merge or {}).get(name, F.sum)(name).alias(name)
        for name in additions.columns
        if name not in table.keys
    ]
    with cached(additions):
        existing_df = table.read(after=number - 1).transform(
            build_key_filter(additions, table.keys)
        )
        combined_df = additions.unionByName(existing_df.select(additions.columns))
        table.apply(
            number,
            combined_df.groupBy(*table.keys)
            .agg(*agg_exprs)
            .withColumns(dict(derived or {})),
        )
