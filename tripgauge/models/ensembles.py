"""Scoring and persistence for fitted tree ensembles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expm1

from tripgauge.features.state import FEATURES
from tripgauge.models.binning import LabelledArrays, assign_bins
from tripgauge.models.nodes import NODE_DTYPE, Tree, sum_leaf_values
from tripgauge.models.regressor import PREDICTION
from tripgauge.operators.summaries import Record
from tripgauge.sources.folders import Folder

_TREES, _VECTOR = "trees", "_features"


@dataclass(frozen=True, eq=False)
class BinnedTrees:
    """A tree ensemble with per-feature bin edges. Leaf values sum to ln(1 + minutes)."""

    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]

    def predict(self, features: DataFrame) -> DataFrame:
        broadcast_model = features.sparkSession.sparkContext.broadcast(
            (self.edges, self.trees)
        )
        return features.withColumn(PREDICTION, _predict_minutes(broadcast_model))

    def mean_error(self, binned_rdd: RDD[LabelledArrays]) -> float:
        """Return the mean absolute error in minutes. The tree broadcast is destroyed afterwards."""
        broadcast_trees = binned_rdd.context.broadcast(self.trees)

        def compute_error_sum_and_count(chunk: LabelledArrays) -> np.ndarray:
            bins, minutes = chunk
            errors = np.abs(
                np.expm1(sum_leaf_values(broadcast_trees.value, bins)) - minutes
            )
            return np.array([errors.sum(), len(errors)])

        try:
            total_error, row_count = binned_rdd.map(compute_error_sum_and_count).sum()
        finally:
            broadcast_trees.destroy()
        return float(total_error / row_count)

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain (reduction in squared error)."""
        gains = sum(
            np.bincount(tree["feature"], tree["gain"], len(FEATURES))
            for tree in self.trees
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, folder: Folder) -> Record:
        """Write one row per tree, with an array column per node field, and return the bin edges."""
        fields = {
            name: [
                tree[name].astype(np.promote_types(NODE_DTYPE[name], "i2"))
                for tree in self.trees
            ]
            for name in NODE_DTYPE.names
        }
        table = pa.table({"tree": np.arange(len(self.trees)), **fields})
        folder.write_table(_TREES, folder.spark.createDataFrame(table))
        return {"edges": [edges.tolist() for edges in self.edges]}

    @classmethod
    def load(cls, folder: Folder, learned: Record) -> BinnedTrees:
        table = folder.read_table(_TREES).toArrow().sort_by("tree")
        node_counts = table["left"].combine_chunks().value_lengths().to_numpy()
        nodes = np.zeros(node_counts.sum(), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].combine_chunks().flatten().to_numpy()
        edges = [
            np.array(feature_edges, np.float64) for feature_edges in learned["edges"]
        ]
        return cls(edges, np.split(nodes, node_counts.cumsum()[:-1]))


@dataclass(frozen=True)
class SparkTrees:
    """Adapter for registered model versions that contain a ``spark.ml`` model."""

    model: Model

    def predict(self, features: DataFrame) -> DataFrame:
        assembled_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol=_VECTOR
        ).transform(features)
        scored_df = self.model.transform(assembled_df).drop(_VECTOR)
        return scored_df.withColumn(PREDICTION, expm1(PREDICTION))

    def importances(self) -> list[float]:
        return self.model.featureImportances.toArray().tolist()

    def save(self, folder: Folder) -> Record:
        self.model.save((folder / _TREES).path)
        return {}

    @classmethod
    def load(cls, folder: Folder, model_class: type[Model]) -> SparkTrees:
        return cls(model_class.load((folder / _TREES).path))


def _predict_minutes(broadcast_model: Broadcast) -> Column:
    def score_batch(*columns: pa.Array) -> pa.Array:
        edges, trees = broadcast_model.value
        return pa.array(sum_leaf_values(trees, assign_bins(columns, edges)))

    return expm1(arrow_udf(score_batch, "double")(*FEATURES))
