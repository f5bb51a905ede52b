"""Storage folders on any Spark-accessible file system, with versioned job outputs.

Jobs never overwrite data. Each run writes to the next numbered folder under its output path and
creates a commit marker last. Readers use the latest committed version, so a run's outputs become
visible atomically and an interrupted run has no effect on them. Folders are never renamed, because
directory renames are not atomic on object stores.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripgauge.concurrency import run_concurrently
from tripgauge.errors import MissingInputError

log = logging.getLogger(__name__)

_VERSION_PATTERN = "v" + "[0-9]" * 6
_CLAIMED, _COMMITTED = "_CLAIMED", "_COMMITTED"


@dataclass(frozen=True)
class Folder:
    """A directory of Parquet tables and small files. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._file_system.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._root)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._root)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._file_system.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        self._require(name)
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file via a temporary path, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self / name} has already been written")

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def write_json(self, name: str, document: Any) -> None:
        self.write_text(
            name, json.dumps(document, indent=1, default=lambda obj: obj.isoformat())
        )

    def read_table(self, name: str) -> DataFrame:
        self._require(name)
        return self.spark.read.parquet((self / name).path)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads it back."""
        path = (self / name).path
        if df.isLocal():  # Local DataFrames are small; avoid writing one file per core.
            df = df.coalesce(1)
        df.write.partitionBy(*partition_by).parquet(path)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        return written_df.select(df.columns) if partition_by else written_df

    def write_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently with ``write_table``."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, *write_tasks)

    def remove_own(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries the caller wrote in this run."""
        self._file_system.delete(self._child(name), True)

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions in this folder, latest first."""
        for number in reversed(self._version_numbers()):
            if (version := self._version(number)).has(_COMMITTED):
                yield version

    def published(self, number: int | None = None) -> Version:
        """Return the committed version with the given number, or the latest by default."""
        for version in self.versions():
            if number in (None, version.number):
                return version
        subject = "nothing" if number is None else f"no version {number}"
        raise MissingInputError(f"{subject} has been published in {self}")

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield the next version, committing it on success and deleting it on error."""
        version = self._version(max(self._version_numbers(), default=0) + 1)
        while not self._file_system.createNewFile(version._child(_CLAIMED)):
            version = self._version(version.number + 1)
        try:
            yield version
        except Exception:
            self._file_system.delete(version._root, True)
            raise
        self._file_system.createNewFile(version._child(_COMMITTED))
        log.info("published %s", version)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted on exit."""
        temp_folder = self / f"temporary-{uuid.uuid4().hex}"
        try:
            yield temp_folder
        finally:
            self._file_system.delete(temp_folder._root, True)

    def _version(self, number: int) -> Version:
        return Version(self.spark, (self / f"v{number:06d}").path, number)

    def _version_numbers(self) -> list[int]:
        return [int(name[1:]) for name in self.matching(_VERSION_PATTERN)]

    def _require(self, name: str) -> None:
        if not self.has(name):
            raise MissingInputError(f"{self / name} does not exist")

    def _child(self, name: str) -> Any:
        return self._root.suffix(f"/{name}")

    @cached_property
    def _root(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._root.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Version(Folder):
    """A numbered folder holding the outputs of a single job run."""

    number: int
