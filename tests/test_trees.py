"""Tests for the tree ensembles, using synthetic feature data."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log1p

from tests.builders import index_by_key
from tripgauge.datasets.splits import FOLD_BLOCK_COLUMN
from tripgauge.errors import SettingsError
from tripgauge.features.state import FEATURES
from tripgauge.models import binning, boosting
from tripgauge.models.forest import forest_shards
from tripgauge.models.growth import parse_tree_params
from tripgauge.models.regressor import PREDICTION
from tripgauge.models.search import Folds
from tripgauge.models.trees import BoostedTrees, RandomForest
from tripgauge.sources.schemas import LABEL

NUM_ROWS = 4000
SUBSAMPLING_PARAMS = {
    "trees": 4,
    "max_depth": 3,
    "row_share": 0.8,
    "features_per_node": 0.5,
}


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(1)
    values = [
        rng.random(NUM_ROWS) if n % 2 else rng.choice(2 + n % 5, NUM_ROWS)
        for n in range(44)
    ]
    durations = (
        5 + 20 * values[1] * (1 + values[2]) + 9 * values[3] + rng.random(NUM_ROWS)
    )
    feature_cols = {
        name: array.astype(float) for name, array in zip(FEATURES, values, strict=True)
    }
    other_cols = {
        "trip_id": list(map(str, range(NUM_ROWS))),
        FOLD_BLOCK_COLUMN: np.arange(NUM_ROWS) % 4,
        LABEL: durations,
    }
    return (
        spark.createDataFrame(pa.table(feature_cols | other_cols))
        .coalesce(2)
        .localCheckpoint()
    )


@pytest.fixture(scope="module")
def folds(train):
    return Folds(train, [NUM_ROWS // 4] * 4, parallel_fits=4)


def predictions(model, df) -> dict:
    return index_by_key(model.predict(df), "trip_id", PREDICTION)


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_boosting_matches_loaded_spark_ml_model(train, folder):
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="_features"
    ).transform(train)
    spark_ml_model = GBTRegressor(
        featuresCol="_features", predictionCol=PREDICTION, maxIter=27, maxDepth=3
    ).fit(assembled_df.withColumn("label", log1p(LABEL)))
    spark_ml_model.save((folder / "trees").path)
    params = {"trees": 27, "max_depth": 3}
    loaded = BoostedTrees.load_fit(folder, params, 1, {})
    fitted = BoostedTrees.fit(train, params, 1)
    assert predictions(fitted, train) == pytest.approx(
        predictions(loaded, train), rel=1e-8
    )


def test_boosting_search_shares_spark_jobs_across_folds(spark, folds):
    param_sets = [
        {"trees": 10, "max_depth": 3, "learning_rate": rate} for rate in (0.1, 0.2)
    ]
    assert (
        30
        <= count_spark_jobs(spark, lambda: BoostedTrees.tune(folds, param_sets, 1))
        < 60
    )


@pytest.mark.parametrize(
    "params", [{"trees": 0}, {"row_share": 2}, {"features_per_node": "some"}]
)
def test_rejects_invalid_hyperparameters(train, params):
    with pytest.raises(SettingsError):
        RandomForest.fit(train, params, 1)


@pytest.mark.parametrize("kind", [RandomForest, BoostedTrees])
def test_search_matches_separate_fits_on_repartitioned_data(train, folds, kind):
    param_sets = [SUBSAMPLING_PARAMS, {**SUBSAMPLING_PARAMS, "max_depth": 1}]
    tuning = kind.tune(folds, param_sets, 1)
    repartitioned_df = train.repartition(3)
    assert predictions(tuning.model, train) == predictions(
        kind.fit(repartitioned_df, SUBSAMPLING_PARAMS, 1), train
    )
    fold_model = kind.fit(
        repartitioned_df.filter(col(FOLD_BLOCK_COLUMN) < 2), param_sets[1], 1
    )
    scored_df = fold_model.predict(train.filter(col(FOLD_BLOCK_COLUMN) == 2))
    mae = scored_df.agg(avg(F.abs(col(PREDICTION) - col(LABEL)))).first()[0]
    assert tuning.trials[1].fold_maes[1] == pytest.approx(mae, rel=1e-12)


@pytest.mark.parametrize("kind", [RandomForest, BoostedTrees])
def test_extra_trials_do_not_rescan_features(spark, train, kind):
    def count_rows_read(param_sets: list[dict]) -> int:
        row_counter = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        counted_df = (
            train.filter(col(FOLD_BLOCK_COLUMN) < 2)
            .coalesce(1)
            .mapInArrow(count_rows, train.schema)
        )
        kind.tune(
            Folds(counted_df, [NUM_ROWS // 4] * 2, parallel_fits=4, stored=counted_df),
            param_sets,
            1,
        )
        return row_counter.value

    param_sets = [{**SUBSAMPLING_PARAMS, "max_depth": depth} for depth in (1, 2, 3)]
    assert 0 < count_rows_read(param_sets[:1]) == count_rows_read(param_sets)


def test_single_shard_boosting_avoids_one_spark_job_per_tree(spark, train):
    assert (
        0
        < count_spark_jobs(spark, lambda: BoostedTrees.fit(train, {"trees": 30}, 1))
        < 15
    )


def test_batched_multi_shard_boosting_matches_single_shard(spark, train, monkeypatch):
    fit_sets = [
        binning.FitSet.of(train, col(FOLD_BLOCK_COLUMN) < n, n * NUM_ROWS // 4, 32)
        for n in (1, 3)
    ]
    param_sets = [{"trees": 3, "max_depth": 1}, {**SUBSAMPLING_PARAMS, "trees": 2}]
    fits = [
        (set_index, parse_tree_params(params, 1, "all"))
        for params in param_sets
        for set_index in (0, 1)
    ]
    expected = boosting.fit_boosted_trees(train, fit_sets, fits)
    actual = []
    monkeypatch.setattr(binning, "ROWS_PER_SHARD", 1500)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 2)
    assert (
        count_spark_jobs(
            spark,
            lambda: actual.extend(boosting.fit_boosted_trees(train, fit_sets, fits)),
        )
        < 12
    )
    assert all(
        map(np.array_equal, map(np.concatenate, actual), map(np.concatenate, expected))
    )
    assert list(map(len, actual)) == [3, 3, 2, 2]


def test_forest_is_independent_of_shard_count(train, monkeypatch):
    params = {**SUBSAMPLING_PARAMS, "max_depth": 7, "min_leaf_rows": 20}
    expected = predictions(RandomForest.fit(train, params, 1), train)
    monkeypatch.setattr(binning, "ROWS_PER_SHARD", 2000)
    assert predictions(RandomForest.fit(train, params, 1), train) == expected


def test_forest_shards_have_bounded_rows_and_bytes(train, monkeypatch):
    monkeypatch.setattr(binning, "ROWS_PER_SHARD", 1000)
    shards = forest_shards(
        train.coalesce(1), binning.FitSet.of(train, lit(True), NUM_ROWS, 32)
    )
    shard_bytes = [
        sum(array.nbytes for chunk in chunks for array in chunk)
        for (chunks,) in shards.collect()
    ]
    assert shard_bytes == [1000 * 60] * 4
