"""Streaming jobs for prediction requests and prediction writes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripgauge.concurrency import run_concurrently, spread
from tripgauge.models.registry import DurationModel
from tripgauge.operators.summaries import join_summary
from tripgauge.serving.feedback import WRITE_ORDER
from tripgauge.serving.requests import accepted_trips, call_errors, check_calls
from tripgauge.serving.scoring import to_log_entries, score_trips
from tripgauge.settings import Settings
from tripgauge.sources.folders import Folder
from tripgauge.sources.scratch import cached
from tripgauge.streaming.job import StreamJob, add_to_totals
from tripgauge.streaming.tables import VersionedTable, build_key_filter


def get_scoring_log_table(folder: Folder) -> VersionedTable:
    """Return the scoring log table, which keeps the latest record per ``request_id``."""
    return VersionedTable(folder, ["request_id"], ["predicted_at_utc", "request_seq"])


class RequestScoringJob(StreamJob):
    """Score incoming requests. Invalid ones go to a dead-letter table without failing the job."""

    def __init__(
        self, output: Folder, model: DurationModel, settings: Settings
    ) -> None:
        super().__init__(output)
        self._model, self._settings = model, settings
        self.log = get_scoring_log_table(output / "log")
        self.rejected = VersionedTable(output / "rejected")

    def process(self, batch_df: DataFrame, number: int) -> None:
        with cached(check_calls(spread(batch_df), self._settings)) as checked_df:
            scored_df = score_trips(
                accepted_trips(checked_df), self._model, self._settings.serving
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(self.log.apply, number, to_log_entries(scored_df)),
                partial(self.rejected.apply, number, call_errors(checked_df)),
            )

    def result(self) -> DataFrame:
        return self.log.read()


class PredictionUpsert(StreamJob):
    """Upsert the latest write per ``request_id``, regardless of arrival order."""

    def __init__(self, output: Folder) -> None:
        super().__init__(output)
        self.predictions = VersionedTable(
            output / "predictions", ["request_id"], WRITE_ORDER
        )

    def process(self, batch_df: DataFrame, number: int) -> None:
        self.predictions.apply(number, batch_df)

    def result(self) -> DataFrame:
        return self.predictions.read()


class PredictionsServed(StreamJob):
    """Maintain running totals per model version, deduplicating writes however late they arrive."""

    def __init__(self, output: Folder) -> None:
        super().__init__(output)
        self.counted = VersionedTable(output / "counted_writes")
        self.totals = VersionedTable(
            output / "totals", ["model_version"], partition="0"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("write_seq", "model_version", "predicted_at_utc")

    def process(self, batch_df: DataFrame, number: int) -> None:
        new_df = batch_df.distinct()
        if number > 0:
            seen_df = self.counted.read(after=number - 1).transform(
                build_key_filter(batch_df, ["write_seq"])
            )
            new_df = new_df.join(seen_df, "write_seq", "left_anti")
        with cached(new_df):
            batch_totals_df = new_df.groupBy("model_version").agg(
                count("*").alias("predictions"),
                F.min("predicted_at_utc").alias("first_served_at"),
                F.max("predicted_at_utc").alias("last_served_at"),
            )
            merge_funcs = {"first_served_at": F.min, "last_served_at": F.max}
            run_concurrently(
                batch_df.sparkSession,
                partial(self.counted.apply, number, new_df.select("write_seq")),
                partial(
                    add_to_totals,
                    self.totals,
                    number,
                    batch_totals_df,
                    merge=merge_funcs,
                ),
            )

    def result(self) -> DataFrame:
        totals_df = self.totals.read()
        return join_summary(
            totals_df, totals_df.agg(F.sum("predictions").alias("all_predictions")), []
        )
