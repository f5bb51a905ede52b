"""Seeded random search with expanding-window time series cross-validation.

``spark.ml``'s cross-validator trains on all other folds, which leaks later trips into training,
so the folds are iterated here instead.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripgauge.datasets.splits import with_fold_blocks
from tripgauge.models.regressor import Params, Regressor
from tripgauge.operators.summaries import Record
from tripgauge.settings import RandomSearchSettings, TrainingSettings


@dataclass(frozen=True)
class Folds:
    """Training features tagged with their fold block, and the limit on concurrent fits.

    ``stored`` is a materialized copy of the rows that the tree models share. It is only set
    inside ``with_stored_rows``.
    """

    rows: DataFrame
    sizes: Sequence[int]
    parallel_fits: int
    stored: DataFrame | None = None

    @classmethod
    def of(cls, train_df: DataFrame, settings: TrainingSettings) -> Folds:
        return cls(*with_fold_blocks(train_df, settings.folds), settings.parallel_fits)

    @property
    def numbers(self) -> range:
        return range(1, len(self.sizes))


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its mean absolute error, in minutes, on each fold."""

    params: Params
    fold_maes: tuple[float, ...]

    @property
    def cv_mae(self) -> float:
        return sum(self.fold_maes) / len(self.fold_maes)


@dataclass(frozen=True)
class TuningResult:
    """A model fitted on the full training split, with its tuning trials, if any."""

    model: Regressor
    trials: Sequence[Trial] = ()

    @property
    def cv_mae(self) -> float | None:
        return select_best_trial(self.trials).cv_mae if self.trials else None

    def trial_records(self) -> list[Record]:
        """Return ``draw``, ``params``, ``fold_maes``, ``cv_mae`` and ``selected`` per trial."""
        return [
            {
                "draw": trial_number,
                "params": trial.params,
                "fold_maes": trial.fold_maes,
                "cv_mae": trial.cv_mae,
                "selected": trial is select_best_trial(self.trials),
            }
            for trial_number, trial in enumerate(self.trials, start=1)
        ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest cross-validated MAE, breaking ties by grid order."""
    return min(trials, key=lambda trial: trial.cv_mae)


def sample_param_grid(search: RandomSearchSettings, seed: int) -> list[Params]:
    """Sample up to ``search.draws`` combinations without replacement, returned in grid order."""
    combinations = list(itertools.product(*search.grid.values()))
    sample_size = min(search.draws, len(combinations))
    indices = random.Random(seed).sample(range(len(combinations)), sample_size)
    return [
        dict(zip(search.grid, combinations[index], strict=True))
        for index in sorted(indices)
    ]
