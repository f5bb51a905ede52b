"""Helpers for broadcasting models and sizing the Arrow batches sent to Python workers."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes() -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which at Spark's 64 MB default adds up to
    hundreds of megabytes per core.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, "8000000")


def broadcast(model: Any) -> Broadcast:
    """Broadcast a model with cloudpickle, which unlike plain pickle ships this package's classes."""
    return SparkSession.active().sparkContext.broadcast(_ModelPickleWrapper(model))


class _ModelPickleWrapper:
    """Serialises a model with cloudpickle and unpickles as the unwrapped model."""

    def __init__(self, model: Any) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
