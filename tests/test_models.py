from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.brute_force import archive_features
from tests.builders import FAST_SETTINGS, index_by_key
from tripgauge.datasets.splits import FOLD_BLOCK_COLUMN
from tripgauge.errors import SettingsError
from tripgauge.models.regressor import PREDICTION, MedianBaseline
from tripgauge.models.ridge import Ridge
from tripgauge.models.search import Folds, sample_param_grid
from tripgauge.models.trees import BoostedTrees, RandomForest
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import LABEL

SMALL_TREE_PARAMS = {
    "trees": 3,
    "max_depth": 4,
    "row_share": 0.8,
    "features_per_node": 0.5,
}
SMALL_MODEL_GRID_SETTINGS = DEFAULTS.updated_from_toml("""
training.random_forest.grid = {trees = [4, 5], max_depth = [3, 4], min_leaf_rows = [1, 2, 4]}
training.boosted_trees.grid = {trees = [2, 3], max_depth = [1, 2, 3], min_leaf_rows = [1, 5, 9, 20]}
""")


@pytest.fixture(scope="module")
def table(medium_dir):
    return archive_features(medium_dir)


@pytest.fixture(scope="module")
def train(table):
    return table[table["split_name"] == "train"]


def test_ridge_ignores_constant_feature(inputs):
    constant_feature_df = inputs.train_features.withColumn("pickup_latitude", lit(40.7))
    assert (
        Ridge.fit(constant_feature_df, {"alpha": 1e-3}, 0).importances()[
            "pickup_latitude"
        ]
        == 0
    )


@pytest.mark.parametrize(
    ("kind", "params"),
    [
        (MedianBaseline, {}),
        (Ridge, {"alpha": 1.0}),
        (RandomForest, SMALL_TREE_PARAMS),
        (BoostedTrees, SMALL_TREE_PARAMS),
    ],
)
def test_predictions_are_unchanged_by_save_load_and_repartitioning(
    inputs, kind, params
):
    def collect_predictions(regressor) -> dict:
        return index_by_key(regressor.predict(inputs.features), "trip_id", PREDICTION)

    fitted_model = inputs.fit(kind, params)
    expected = collect_predictions(fitted_model)
    assert collect_predictions(inputs.saved_model(fitted_model).regressor) == expected
    repartitioned_model = kind.fit(
        inputs.train_features.repartition(3), params, DEFAULTS.seed
    )
    assert collect_predictions(repartitioned_model) == pytest.approx(expected, rel=1e-9)


def test_cross_validation_does_not_leak_future_data(inputs):
    folds = Folds.of(inputs.train_features, FAST_SETTINGS.training)
    inflated_label = col(LABEL) * when(col(FOLD_BLOCK_COLUMN) == 3, 5).otherwise(1)
    perturbed_folds = dataclasses.replace(
        folds, rows=folds.rows.withColumn(LABEL, inflated_label)
    )
    original_maes = (
        RandomForest.tune(folds, [SMALL_TREE_PARAMS], seed=1).trials[0].fold_maes
    )
    perturbed_maes = (
        RandomForest.tune(perturbed_folds, [SMALL_TREE_PARAMS], seed=1)
        .trials[0]
        .fold_maes
    )
    assert perturbed_maes[:2] == pytest.approx(original_maes[:2], rel=1e-12)
    assert perturbed_maes[2] > 5 * original_maes[2]


def test_default_param_grids_use_at_least_100_trees():
    searches = (DEFAULTS.training.random_forest, DEFAULTS.training.boosted_trees)
    assert (
        min(num_trees for search in searches for num_trees in search.grid["trees"])
        >= 100
    )


def test_param_sampling_is_deterministic_per_seed():
    search = dataclasses.replace(DEFAULTS.training.boosted_trees, draws=20)
    assert (
        sample_param_grid(search, 1)
        == sample_param_grid(search, 1)
        != sample_param_grid(search, 2)
    )


@pytest.mark.parametrize("kind", [Ridge, RandomForest])
def test_unknown_hyperparameter_is_rejected(inputs, kind):
    with pytest.raises(SettingsError, match="leaves"):
        inputs.fit(kind, {"leaves": 31})
