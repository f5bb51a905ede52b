"""Versioned model registry. Each version stores a regressor and its training feature state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripgauge.errors import IncompatibleInputError
from tripgauge.features.state import FEATURES, FeatureState, require_same_features
from tripgauge.models.regressor import PREDICTION, MedianBaseline, Regressor
from tripgauge.models.ridge import Ridge
from tripgauge.models.trees import BoostedTrees, RandomForest
from tripgauge.operators.metrics import compute_error_metrics
from tripgauge.operators.summaries import materialize
from tripgauge.sources.folders import Folder, Version
from tripgauge.sources.schemas import LABEL
from tripgauge.sources.scratch import cached

_REGRESSOR_CLASSES = {
    cls.model_type: cls for cls in (MedianBaseline, Ridge, RandomForest, BoostedTrees)
}
_MODEL_FILE = "model.json"


def get_regressor_class(model_type: str | None) -> type[Regressor]:
    if model_type not in _REGRESSOR_CLASSES:
        raise IncompatibleInputError(
            f"{model_type!r} is not one of {', '.join(_REGRESSOR_CLASSES)}"
        )
    return _REGRESSOR_CLASSES[model_type]


@dataclass(frozen=True)
class DurationModel:
    """The feature state and regressor needed to predict trip duration in minutes."""

    state: FeatureState
    regressor: Regressor
    version: int | None = None

    def predict(
        self, trips: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``passthrough_cols``, the features and the prediction, without a shuffle."""
        return self.regressor.predict(self.state.transform(trips, passthrough_cols))

    def errors(self, trips: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Eagerly compute per-group error metrics on labelled trips."""
        passthrough_cols = [*group_cols, LABEL]
        with cached(
            self.predict(trips, passthrough_cols).select(*passthrough_cols, PREDICTION)
        ) as scored_df:
            return materialize(
                compute_error_metrics(scored_df, group_cols, LABEL, PREDICTION)
            )

    def register(self, registry: Folder, metadata: Mapping | None = None) -> Version:
        """Save the model as the registry's next version, leaving earlier versions unchanged."""
        with registry.publish() as version:
            self.state.save(version)
            manifest = {
                "model_type": self.regressor.model_type,
                "params": self.regressor.params,
                "seed": self.regressor.seed,
                "features": FEATURES,
                "learned": self.regressor.save_fit(version),
                "metadata": metadata,
            }
            version.write_json(_MODEL_FILE, manifest)
        return version

    @classmethod
    def load(cls, version: Version) -> DurationModel:
        manifest = version.read_json(_MODEL_FILE)
        require_same_features(manifest, version)
        regressor = get_regressor_class(manifest["model_type"]).load_fit(
            version, manifest["params"], manifest["seed"], manifest["learned"]
        )
        return cls(FeatureState.load(version), regressor, version.number)
