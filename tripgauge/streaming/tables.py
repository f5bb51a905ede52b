"""Versioned Parquet tables with exactly-once appends and upserts per micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit
from pyspark.sql.types import StructType

from tripgauge.errors import MissingInputError
from tripgauge.operators.keyed import get_latest_per_key
from tripgauge.operators.summaries import Record, join_summary, collect_records
from tripgauge.sources.folders import Folder
from tripgauge.sources.scratch import checkpoint

# Placeholder version for a table before any micro-batch has run. Version 0 does not build on it.
NO_VERSION = -1

_PART, _IS_NEW = "table_part", "_is_new"

RowFilter = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A Parquet table with versions numbered from 0. Each commit file lists the active folders.

    Without ``keys``, writes are appends. With ``keys``, they are upserts: the table keeps the
    latest row per key by ``order``, breaking ties by version, and only changed partitions are
    rewritten. ``partition`` is an integer SQL expression that must be constant for each key. It
    defaults to hash bucketing on the keys, with the bucket count taken from
    ``spark.sql.shuffle.partitions`` at the first write.

    Commits are atomic and idempotent: a version replayed after a restart is skipped.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        partition: str = "",
    ) -> None:
        self.folder = folder
        self.keys = keys
        self._order = order
        self._partition = partition
        self._written: set[str] = set()

    def apply(self, number: int, rows: DataFrame) -> None:
        """Commit version ``number`` unless it exists. Without ``order``, keys must be unique."""
        if self.folder.has(_commit_file_name(number)):
            return
        initial_commit = {
            "parts": {},
            "partition": self._partition or self._hash_buckets(),
        }
        commit = self._commit(number - 1) if number > 0 else initial_commit
        commit["schema"] = rows.schema.jsonValue()
        data_dir = f"table_update={number}-{uuid.uuid4().hex[:8]}"
        if self.keys:
            partition_dirs = self._upsert(data_dir, rows, commit)
        else:
            self.folder.write_table(data_dir, rows)
            partition_dirs = {str(number): data_dir}
        commit["parts"] |= partition_dirs
        self.folder.write_json(_commit_file_name(number), commit)
        self._written |= {data_dir, *partition_dirs.values(), _commit_file_name(number)}
        self.remove_superseded(keep_from=number - 1)

    def updates(self) -> int:
        """Return the number of committed versions, which is also the next version number."""
        commit_files = self.folder.matching("_commit-*.json")
        return (
            int(commit_files[-1].removeprefix("_commit-").removesuffix(".json"))
            if commit_files
            else 0
        )

    def read(self, *, after: int | None = None) -> DataFrame:
        """Scan version ``after`` (default: latest). Only the last two versions are guaranteed."""
        commit = self._commit(self.updates() - 1 if after is None else after)
        return self._scan(commit, commit["parts"])

    def remove_superseded(self, keep_from: int) -> None:
        """Delete files this instance wrote that no version from ``keep_from`` onward references."""
        referenced = set()
        for name in filter(
            self.folder.has, map(_commit_file_name, range(keep_from, self.updates()))
        ):
            partition_dirs = self.folder.read_json(name)["parts"].values()
            referenced |= {
                name,
                *partition_dirs,
                *(path.partition("/")[0] for path in partition_dirs),
            }
        for name in self._written - referenced:
            self.folder.remove_own(name)
        self._written &= referenced

    def _upsert(self, data_dir: str, rows: DataFrame, commit: Record) -> dict[str, str]:
        """Rewrite the partitions changed by ``rows`` and return their folders by partition ID."""
        partition_col = (
            coalesce(expr(commit["partition"]), lit(0)).cast("string").alias(_PART)
        )

        def read_affected_partitions(df: DataFrame) -> DataFrame:
            partitions = collect_records(
                df.select(partition_col).distinct(), "the list of partitions"
            )
            return self._scan(
                commit, {record[_PART] for record in partitions} & set(commit["parts"])
            )

        rows = get_latest_per_key(rows, self.keys, self._order) if self._order else rows
        if commit["parts"]:
            incoming_df = checkpoint(rows)
            existing_df = join_summary(
                read_affected_partitions(incoming_df),
                incoming_df,
                self.keys,
                "left_semi",
            )
            combined_df = existing_df.withColumn(_IS_NEW, lit(0)).union(
                incoming_df.withColumn(_IS_NEW, lit(1))
            )
            latest_df = get_latest_per_key(
                combined_df, self.keys, [*self._order, _IS_NEW]
            ).drop(_IS_NEW)
            changes_df = checkpoint(latest_df.subtract(existing_df))
            rows = join_summary(
                read_affected_partitions(changes_df), changes_df, self.keys, "left_anti"
            ).union(changes_df)
        self.folder.write_table(
            data_dir, rows.select("*", partition_col).hint("rebalance", _PART), [_PART]
        )
        written_dirs = (self.folder / data_dir).matching(f"{_PART}=*")
        return {
            folder.partition("=")[2]: f"{data_dir}/{folder}" for folder in written_dirs
        }

    def _hash_buckets(self) -> str:
        num_buckets = self.folder.spark.conf.get("spark.sql.shuffle.partitions")
        return (
            f"pmod(xxhash64({', '.join(self.keys)}), {num_buckets})"
            if self.keys
            else ""
        )

    def _commit(self, number: int) -> Record:
        if not self.folder.has(_commit_file_name(number)):
            raise MissingInputError(
                f"{self.folder} holds no table, or not the update asked for"
            )
        return self.folder.read_json(_commit_file_name(number))

    def _scan(self, commit: Record, partition_ids: Iterable[str]) -> DataFrame:
        paths = [
            (self.folder / commit["parts"][partition_id]).path
            for partition_id in partition_ids
        ]
        return self.folder.spark.read.schema(
            StructType.fromJson(commit["schema"])
        ).parquet(*paths)


def build_key_filter(changes_df: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a filter that keeps the rows whose keys appear in ``changes_df``.

    The first key should be a date or number that increases over time. Its range is pushed down to
    the Parquet scan, so each micro-batch skips data that it cannot affect.
    """

    def filter_by_keys(df: DataFrame) -> DataFrame:
        min_key, max_key = changes_df.agg(F.min(keys[0]), F.max(keys[0])).first()
        in_range_df = df.filter(
            col(keys[0]).between(min_key, max_key) | isnull(keys[0])
        )
        return join_summary(
            in_range_df, changes_df.select(*keys).distinct(), keys, "left_semi"
        )

    return filter_by_keys


def _commit_file_name(number: int) -> str:
    """Return a version's commit file name, which is numbered by commit count (version + 1)."""
    return f"_commit-{number + 1:09d}.json"
