"""Checkpointing, staging and caching helpers that tolerate executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripgauge.errors import SettingsError
from tripgauge.sources.folders import Folder

_checkpoint_dir_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return Folder(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession) -> Folder:
    return get_shared_folder(spark) / f"tripgauge-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving its partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as a temporary Parquet table in the shared folder, deleted on exit.

    Intended for full feeds, which may not fit on the executors and benefit from column pruning.
    """
    with get_shared_folder(rows.sparkSession).temporary() as folder:
        yield folder.write_table("rows", rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a narrow or small DataFrame within the context. Lost partitions are recomputed."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    path = tempfile.mkdtemp(prefix="tripgauge-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path
