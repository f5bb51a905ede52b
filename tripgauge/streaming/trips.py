"""Streaming validation and drift detection for the trip feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from tripgauge.concurrency import run_concurrently
from tripgauge.drift.baseline import Baseline, count_categories
from tripgauge.drift.checks import category_checks, mean_shift
from tripgauge.functions.clock import week_start
from tripgauge.functions.status import grade_level
from tripgauge.ingest.admission import admission
from tripgauge.ingest.rules import apply_field_rules, validated_trips
from tripgauge.operators.metrics import compute_column_moments
from tripgauge.settings import Settings
from tripgauge.sources.folders import Folder
from tripgauge.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tripgauge.sources.scratch import cached
from tripgauge.streaming.job import StreamJob, add_to_totals
from tripgauge.streaming.tables import VersionedTable, build_key_filter

_WEEK_KEYS = ["week_start"]


class BatchValidationJob(StreamJob):
    """Accept or reject each incoming feed batch, and append the rows of accepted batches.

    A feed batch must arrive atomically: in a single file, or in files that appear together.
    """

    def __init__(self, output: Folder, baseline: Baseline, settings: Settings) -> None:
        super().__init__(output)
        self._baseline = baseline
        self._settings = settings
        self.validated = VersionedTable(output / "validated")
        self.quarantine = VersionedTable(output / "quarantine")
        self.outcomes = VersionedTable(output / "outcomes")

    def process(self, batch_df: DataFrame, number: int) -> None:
        with admission(batch_df, self._baseline, self._settings) as validation:
            run_concurrently(
                batch_df.sparkSession,
                partial(self.validated.apply, number, validation.validated),
                partial(self.quarantine.apply, number, validation.quarantine),
            )
            self.outcomes.apply(number, validation.outcomes)

    def result(self) -> DataFrame:
        """Union validated and quarantined rows as of the last micro-batch with recorded outcomes."""
        version = self.outcomes.updates() - 1
        valid_df = self.validated.read(after=version)
        quarantine_df = self.quarantine.read(after=version)
        return valid_df.unionByName(quarantine_df, allowMissingColumns=True)


class WeeklyDriftJob(StreamJob):
    """Measure weekly drift of valid trips from the baseline, in means and category frequencies.

    ``totals`` stores additive aggregates: counts and sums per week, column and category.
    """

    def __init__(self, output: Folder, baseline: Baseline, settings: Settings) -> None:
        super().__init__(output)
        self._baseline = baseline
        self._settings = settings
        yearly_table = partial(VersionedTable, partition="year(week_start)")
        self.totals = yearly_table(
            output / "totals", [*_WEEK_KEYS, "column_name", "category"]
        )
        self.shifts = yearly_table(output / "shifts", [*_WEEK_KEYS, "column_name"])

    def prepare(self, df: DataFrame) -> DataFrame:
        valid_df = validated_trips(apply_field_rules(df, self._settings.domain))
        week = week_start("pickup_datetime").alias("week_start")
        return valid_df.select(week, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)

    def process(self, batch_df: DataFrame, number: int) -> None:
        with cached(batch_df) as valid_df:
            total = (col("mean_value") * col("value_count")).alias("total")
            numeric_df = compute_column_moments(
                valid_df, _WEEK_KEYS, NUMERIC_COLUMNS
            ).select(*_WEEK_KEYS, "column_name", "value_count", total)
            categorical_df = count_categories(valid_df, _WEEK_KEYS, CATEGORICAL_COLUMNS)
            batch_totals_df = numeric_df.unionByName(
                categorical_df, allowMissingColumns=True
            )
            add_to_totals(self.totals, number, batch_totals_df)
            changed_weeks_df = self.totals.read(after=number).transform(
                build_key_filter(valid_df, _WEEK_KEYS)
            )
            self.shifts.apply(number, self._shifts(changed_weeks_df))

    def _shifts(self, totals_df: DataFrame) -> DataFrame:
        thresholds = self._settings.drift
        is_numeric = col("column_name").isin(*NUMERIC_COLUMNS)
        baseline_moments = self._baseline.moments
        baseline_categories = self._baseline.categories
        numeric_df = _with_drift_status(
            totals_df.filter(is_numeric).withColumnRenamed(
                "value_count", "observed_rows"
            ),
            mean_shift(try_divide("total", "observed_rows"), baseline_moments),
            warn_from=thresholds.mean_shift_sd_warn,
            fail_from=thresholds.mean_shift_sd_fail,
        )
        categorical_df = _with_drift_status(
            category_checks(
                totals_df.filter(~is_numeric),
                _WEEK_KEYS,
                baseline_categories,
                thresholds,
            ),
            col("max_frequency_shift"),
            warn_from=thresholds.category_shift_warn,
            fail_from=thresholds.category_shift_fail,
        )
        return numeric_df.union(categorical_df)

    def result(self) -> DataFrame:
        return self.shifts.read()


def _with_drift_status(
    df: DataFrame, shift: Column, *, warn_from: float, fail_from: float
) -> DataFrame:
    status = grade_level(shift, warn_from=warn_from, fail_from=fail_from)
    metric_cols = ["observed_rows", shift.alias("shift"), status.alias("status")]
    return df.select(*_WEEK_KEYS, "column_name", *metric_cols)
