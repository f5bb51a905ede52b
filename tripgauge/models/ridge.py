"""Ridge regression of ln(1 + minutes) on standardised features.

Co-moments are sufficient statistics for the solution, so one pass over the table is enough to fit
every penalty on every fold. A second pass scores all the resulting models.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, log1p

from tripgauge.datasets.splits import FOLD_BLOCK_COLUMN
from tripgauge.errors import SettingsError
from tripgauge.features.state import FEATURES
from tripgauge.models.regressor import PREDICTION, Params, Regressor
from tripgauge.models.search import Folds, Trial, TuningResult, select_best_trial
from tripgauge.operators.covariance import (
    CoMoments,
    compute_co_moments,
    compute_co_moments_by_block,
)
from tripgauge.operators.summaries import Record, collect_records
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import LABEL

DEFAULT_RIDGE_PARAMS = {"alpha": 10.0}

_COLUMNS = [*FEATURES, LABEL]


@dataclass(frozen=True)
class Ridge(Regressor):
    """Linear model that minimises squared error plus ``alpha`` times the squared ``weights``.

    ``weights`` apply to standardised features. ``slopes`` and ``intercept`` express the same model
    in the original units. A feature that is constant in training gets a weight and slope of 0.
    """

    model_type = "ridge"

    weights: Sequence[float]
    slopes: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, train: DataFrame, params: Params, seed: int) -> Self:
        return cls._solve(
            compute_co_moments(_with_log_label(train), _COLUMNS), params, seed
        )

    @classmethod
    def tune(
        cls, folds: Folds, candidates: Sequence[Params], seed: int
    ) -> TuningResult:
        """Cross-validate every hyperparameter candidate and refit the best one on all rows."""
        block_moments = compute_co_moments_by_block(
            _with_log_label(folds.rows), _COLUMNS, col(FOLD_BLOCK_COLUMN)
        )
        *fold_moments, total_moments = accumulate(
            block_moments[block_id] for block_id in sorted(block_moments)
        )
        models = [
            [cls._solve(moments, params, seed) for params in candidates]
            for moments in fold_moments
        ]
        error_sums = _sum_absolute_errors(folds.rows, models)
        trials = [
            Trial(
                params,
                tuple(
                    error_sums[fold, candidate_idx] / folds.sizes[fold]
                    for fold in folds.numbers
                ),
            )
            for candidate_idx, params in enumerate(candidates)
        ]
        return TuningResult(
            cls._solve(total_moments, select_best_trial(trials).params, seed), trials
        )

    @classmethod
    def _solve(cls, moments: CoMoments, params: Params, seed: int) -> Self:
        if set(params) != {"alpha"} or params["alpha"] <= 0:
            raise SettingsError(
                f"ridge takes one setting, a positive alpha, not {dict(params)}"
            )
        non_constant = np.flatnonzero(moments.varies[:-1])
        stddev = np.sqrt(np.diag(moments.scatter)[non_constant] / moments.rows)
        gram = moments.scatter[np.ix_(non_constant, non_constant)] / np.outer(
            stddev, stddev
        )
        weights, slopes = np.zeros((2, len(FEATURES)))
        weights[non_constant] = np.linalg.solve(
            gram + params["alpha"] * np.eye(len(non_constant)),
            moments.scatter[non_constant, -1] / stddev,
        )
        slopes[non_constant] = weights[non_constant] / stddev
        intercept = float(moments.mean[-1] - slopes @ moments.mean[:-1])
        return cls(params, seed, weights.tolist(), slopes.tolist(), intercept)

    def predict(self, features: DataFrame) -> DataFrame:
        terms = zip(self.slopes, FEATURES, strict=True)
        weighted_sum = expr(
            " + ".join(f"({slope!r}D) * {name}" for slope, name in terms)
        )
        return features.withColumn(PREDICTION, expm1(weighted_sum + self.intercept))

    def importances(self) -> dict[str, float]:
        return dict(zip(FEATURES, map(abs, self.weights), strict=True))

    def save_fit(self, folder: Folder) -> Record:
        return {
            "weights": self.weights,
            "slopes": self.slopes,
            "intercept": self.intercept,
        }


def _with_log_label(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, log1p(LABEL))


def _sum_absolute_errors(
    df: DataFrame, models: Sequence[Sequence[Ridge]]
) -> dict[tuple[int, int], float]:
    """Sum the absolute validation errors by (fold, candidate), given one model for each pair."""
    slopes = np.array(
        [[model.slopes for model in fold_models] for fold_models in models]
    )
    intercepts = np.array(
        [[[model.intercept] for model in fold_models] for fold_models in models]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error_sums = np.zeros(slopes.shape[:2])
        for batch in batches:
            block_ids, *features, minutes = (
                column.to_numpy() for column in batch.columns
            )
            feature_matrix = np.stack(features)
            for fold_idx in np.unique(block_ids) - 1:
                fold_mask = block_ids == fold_idx + 1
                predicted = np.expm1(
                    slopes[fold_idx] @ feature_matrix[:, fold_mask]
                    + intercepts[fold_idx]
                )
                error_sums[fold_idx] += np.abs(predicted - minutes[fold_mask]).sum(
                    axis=1
                )
        fold_idx, candidate_idx = np.indices(error_sums.shape).reshape(2, -1)
        yield pa.record_batch(
            {"fold": fold_idx + 1, "draw": candidate_idx, "error": error_sums.ravel()}
        )

    validation_df = df.filter(col(FOLD_BLOCK_COLUMN) > 0).select(
        FOLD_BLOCK_COLUMN, *_COLUMNS
    )
    partial_sums_df = validation_df.mapInArrow(
        score_partition, "fold long, draw long, error double"
    )
    records = collect_records(
        partial_sums_df.groupBy("fold", "draw").agg(F.sum("error").alias("error"))
    )
    return {(record["fold"], record["draw"]): record["error"] for record in records}
