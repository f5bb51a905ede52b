"""The interface shared by all regressors, and the median baseline they are compared against."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripgauge.features.state import FEATURES
from tripgauge.operators.quantiles import exact_quantiles
from tripgauge.operators.summaries import Record
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import LABEL

PREDICTION = "predicted_duration_min"

Params = Mapping[str, Any]


@dataclass(frozen=True)
class Regressor(ABC):
    """A fitted model that predicts duration in minutes, with its hyperparameters and seed."""

    model_type: ClassVar[str]

    params: Params
    seed: int

    @classmethod
    @abstractmethod
    def fit(cls, train: DataFrame, params: Params, seed: int) -> Self:
        """Fit on a feature table that also contains ``trip_id`` and the label."""

    @abstractmethod
    def predict(self, features: DataFrame) -> DataFrame:
        """Add the ``predicted_duration_min`` column."""

    @abstractmethod
    def importances(self) -> dict[str, float]:
        """Return feature importances keyed by feature name."""

    @abstractmethod
    def save_fit(self, folder: Folder) -> Record:
        """Write large artifacts to ``folder`` and return small learned parameters as a record."""

    @classmethod
    def load_fit(
        cls, folder: Folder, params: Params, seed: int, learned: Record
    ) -> Self:
        """Restore a model saved by ``save_fit``."""
        return cls(params, seed, **learned)

    def ranked_features(self) -> list[Record]:
        """Rank all features by descending importance, breaking ties by name."""
        sorted_importances = sorted(
            self.importances().items(), key=lambda item: (-item[1], item[0])
        )
        return [
            {"importance_rank": rank, "feature": feature, "importance": importance}
            for rank, (feature, importance) in enumerate(sorted_importances, start=1)
        ]


@dataclass(frozen=True)
class MedianBaseline(Regressor):
    """Baseline that always predicts the exact median of the training labels."""

    model_type = "baseline"

    minutes: float

    @classmethod
    def fit(cls, train: DataFrame, params: Params, seed: int) -> Self:
        return cls(
            params, seed, exact_quantiles(train, [], LABEL, {"median": 0.5}).first()[0]
        )

    def predict(self, features: DataFrame) -> DataFrame:
        return features.withColumn(PREDICTION, lit(self.minutes).cast("double"))

    def importances(self) -> dict[str, float]:
        return dict.fromkeys(FEATURES, 0.0)

    def save_fit(self, folder: Folder) -> Record:
        return {"minutes": self.minutes}
