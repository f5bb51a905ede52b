"""Random forest and gradient-boosted tree regressors trained on ln(1 + minutes)."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import ClassVar, Self

from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripgauge.concurrency import run_concurrently, spread
from tripgauge.datasets.splits import FOLD_BLOCK_COLUMN
from tripgauge.errors import SettingsError, TooFewRowsError
from tripgauge.features.state import FEATURES
from tripgauge.models.binning import FitSet, LabelledArrays, for_scoring
from tripgauge.models.boosting import FitSpec, fit_boosted_trees
from tripgauge.models.ensembles import BinnedTrees, SparkTrees
from tripgauge.models.forest import forest_shards, grow_forest
from tripgauge.models.growth import TreeParams, parse_tree_params
from tripgauge.models.regressor import Params, Regressor
from tripgauge.models.search import Folds, Trial, TuningResult, select_best_trial
from tripgauge.operators.summaries import Record
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import LABEL
from tripgauge.sources.scratch import staged

DEFAULT_FOREST_PARAMS = {"trees": 100, "max_depth": 10, "features_per_node": "sqrt"}
DEFAULT_BOOSTING_PARAMS = {"trees": 100, "max_depth": 3, "learning_rate": 0.1}

_SHARED_PARAMS = frozenset(
    [
        "trees",
        "max_depth",
        "max_bins",
        "min_leaf_rows",
        "row_share",
        "features_per_node",
    ]
)

_Grower = Callable[[], BinnedTrees]


@dataclass(frozen=True)
class TreeEnsemble(Regressor):
    """Base class for random forests and boosted trees.

    Training is deterministic for a given seed, regardless of the cluster or input file layout.
    """

    known_params: ClassVar[frozenset[str]]
    spark_type: ClassVar[type[Model]]
    # With at most this many candidates, each is also fitted on all rows alongside its folds,
    # which avoids separate Spark jobs for the final refit.
    early_refits: ClassVar[int] = 0

    trees: BinnedTrees | SparkTrees

    @classmethod
    def fit(cls, train_df: DataFrame, params: Params, seed: int) -> Self:
        tree_params = cls._growth(params, seed)
        row_count = train_df.count()
        if not row_count:
            raise TooFewRowsError(
                f"{cls.model_type} cannot be fitted without train trips"
            )
        full_fit_set = FitSet.of(train_df, lit(True), row_count, tree_params.max_bins)
        (grow,) = cls._growers(train_df, [full_fit_set], [(0, tree_params)])
        return cls(params, seed, grow())

    @classmethod
    def tune(
        cls, folds: Folds, candidates: Sequence[Params], seed: int
    ) -> TuningResult:
        """Cross-validate every candidate and refit the best one on all rows.

        Each fold's training and validation rows are binned once and reused across candidates.
        Bin edges are computed without any later rows, to avoid leakage.
        """
        spark = folds.rows.sparkSession
        configs = [cls._growth(params, seed) for params in candidates]
        cv_fits = list(product(configs, folds.numbers))
        refits = [
            (config, len(folds.sizes))
            for config in configs
            if len(candidates) <= cls.early_refits
        ]
        fit_set_keys = sorted(
            {(fold, config.max_bins) for config, fold in cv_fits + refits}
        )
        fit_specs = [
            (fit_set_keys.index((fold, config.max_bins)), config)
            for config, fold in cv_fits + refits
        ]

        def build_fit_set(df: DataFrame, fold: int, max_bins: int) -> FitSet:
            return FitSet.of(
                df, col(FOLD_BLOCK_COLUMN) < fold, sum(folds.sizes[:fold]), max_bins
            )

        def bin_validation_sets(
            df: DataFrame, fit_sets: list[FitSet]
        ) -> dict[int, RDD[LabelledArrays]]:
            binning_jobs = {
                index: partial(
                    for_scoring,
                    df.filter(col(FOLD_BLOCK_COLUMN) == fold),
                    fit_set.edges,
                )
                for index, ((fold, _), fit_set) in enumerate(
                    zip(fit_set_keys, fit_sets, strict=True)
                )
                if fold in folds.numbers
            }
            return dict(
                zip(
                    binning_jobs,
                    run_concurrently(spark, *binning_jobs.values()),
                    strict=True,
                )
            )

        def evaluate_fold(grow: _Grower, validation_rdd: RDD[LabelledArrays]) -> float:
            return grow().mean_error(validation_rdd)

        with with_stored_rows(folds) as staged_folds:
            df = staged_folds.stored
            fit_sets = run_concurrently(
                spark, *[partial(build_fit_set, df, *key) for key in fit_set_keys]
            )
            growers, validation_sets = run_concurrently(
                spark,
                partial(cls._growers, df, fit_sets, fit_specs),
                partial(bin_validation_sets, df, fit_sets),
            )
            jobs = [
                partial(evaluate_fold, grow, validation_sets[index])
                for grow, (index, _) in zip(growers, fit_specs[: len(cv_fits)])
            ]
            fold_maes = iter(
                run_concurrently(spark, *jobs, at_once=folds.parallel_fits)
            )
            trials = [
                Trial(params, tuple(next(fold_maes) for _ in folds.numbers))
                for params in candidates
            ]
            best_index = trials.index(select_best_trial(trials))
            if refits:
                return TuningResult(
                    cls(
                        candidates[best_index],
                        seed,
                        growers[len(cv_fits) + best_index](),
                    ),
                    trials,
                )
            return TuningResult(cls.fit(df, candidates[best_index], seed), trials)

    @classmethod
    def _growth(cls, params: Params, seed: int) -> TreeParams:
        if unknown := sorted(set(params) - cls.known_params):
            raise SettingsError(
                f"{cls.model_type} has no settings {', '.join(unknown)}"
            )
        return parse_tree_params(params, seed, cls._usual_subset(params))

    @classmethod
    def _usual_subset(cls, params: Params) -> str:
        return "all"

    @classmethod
    @abstractmethod
    def _growers(
        cls, train_df: DataFrame, fit_sets: list[FitSet], fit_specs: list[FitSpec]
    ) -> list[_Grower]:
        """Run the work shared by all fits and return one callable per fit that completes it."""

    def predict(self, features_df: DataFrame) -> DataFrame:
        return self.trees.predict(features_df)

    def importances(self) -> dict[str, float]:
        return dict(zip(FEATURES, self.trees.importances(), strict=True))

    def save_fit(self, folder: Folder) -> Record:
        return self.trees.save(folder)

    @classmethod
    def load_fit(
        cls, folder: Folder, params: Params, seed: int, fitted_state: Record
    ) -> Self:
        if not fitted_state:
            return cls(params, seed, SparkTrees.load(folder, cls.spark_type))
        return cls(params, seed, BinnedTrees.load(folder, fitted_state))


class RandomForest(TreeEnsemble):
    model_type = "random_forest"
    known_params, spark_type = _SHARED_PARAMS, RandomForestRegressionModel

    @classmethod
    def _usual_subset(cls, params: Params) -> str:
        return "all" if params.get("trees") == 1 else "onethird"

    @classmethod
    def _growers(
        cls, train_df: DataFrame, fit_sets: list[FitSet], fit_specs: list[FitSpec]
    ) -> list[_Grower]:
        binning_jobs = [
            partial(forest_shards, train_df, fit_set) for fit_set in fit_sets
        ]
        shards = run_concurrently(train_df.sparkSession, *binning_jobs)

        def grow(index: int, tree_params: TreeParams) -> BinnedTrees:
            fit_set = fit_sets[index]
            return BinnedTrees(
                fit_set.edges, grow_forest(shards[index], fit_set, tree_params)
            )

        return [partial(grow, *spec) for spec in fit_specs]


class BoostedTrees(TreeEnsemble):
    model_type = "boosted_trees"
    known_params, spark_type = _SHARED_PARAMS | {"learning_rate"}, GBTRegressionModel
    early_refits = 3

    @classmethod
    def _growers(
        cls, train_df: DataFrame, fit_sets: list[FitSet], fit_specs: list[FitSpec]
    ) -> list[_Grower]:
        fitted = zip(
            fit_specs, fit_boosted_trees(train_df, fit_sets, fit_specs), strict=True
        )
        return [
            partial(BinnedTrees, fit_sets[index].edges, trees)
            for (index, _), trees in fitted
        ]


@contextmanager
def with_stored_rows(folds: Folds) -> Iterator[Folds]:
    """Yield the folds with ``stored`` materialized, for reuse by all tree searches in the block."""
    if folds.stored is not None:
        yield folds
        return
    with staged(
        spread(folds.rows.select(FOLD_BLOCK_COLUMN, "trip_id", LABEL, *FEATURES))
    ) as staged_df:
        yield replace(folds, stored=staged_df)
