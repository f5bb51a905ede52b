"""Parsing, validation and data quality queries for the raw trip feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripgauge.ingest import quality, reasons
from tripgauge.ingest.admission import BATCH
from tripgauge.ingest.gates import validated_contract
from tripgauge.ingest.rules import REASON_COLUMN, apply_validation_rules
from tripgauge.ingest.trips import (
    first_deliveries,
    with_trip_metrics,
    parse_text_delivery,
    with_daily_weather,
)
from tripgauge.plans.ingestion import (
    OUTCOMES,
    FeedRefusedError,
    admit_batches,
    read_judged,
    validate_feed,
)
from tripgauge.queries.inputs import QueryInputs
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import LABEL, TRIP
from tripgauge.sources.scratch import new_scratch_folder
from tripgauge.sources.tables import read_with_inferred_schema, require_schema

log = logging.getLogger(__name__)


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryInputs(spark, data_dir).table("trips_raw")


def _validate_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_validation_rules(_read_raw_trips(spark, data_dir), DEFAULTS.domain)


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the feed, and return each row's quarantine reason (null if valid)."""
    raw_df = _read_raw_trips(spark, data_dir)
    try:
        version = validate_feed(raw_df, new_scratch_folder(spark), DEFAULTS)
    except FeedRefusedError as exc:
        log.error("nothing was published, as %s", exc)
        checked_df = apply_validation_rules(raw_df, DEFAULTS.domain)
    else:
        checked_df = read_judged(version)
    return checked_df.select("feed_seq", "trip_id", REASON_COLUMN)


def admit_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or reject each batch, and return its row counts and failed quality gate, if any."""
    inputs = QueryInputs(spark, data_dir)
    raw_df = inputs.table("trips_raw")
    baseline = inputs.saved_baseline()
    version = admit_batches(raw_df, baseline, new_scratch_folder(spark), DEFAULTS)
    return version.read_table(OUTCOMES).select(
        *BATCH, "rows_in", "rows_validated", "rows_quarantined", "outcome"
    )


def parse_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string-typed trips to the feed's types and count the unparseable fields per row."""
    return parse_text_delivery(QueryInputs(spark, data_dir).table("trips_text"))


def derive_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, straight-line distance and average speed of each raw trip."""
    metrics_df = with_trip_metrics(_read_raw_trips(spark, data_dir))
    return metrics_df.select("feed_seq", LABEL, "straight_line_km", "avg_speed_kmph")


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each trip ID, with its occurrence and distinct batch counts."""
    return first_deliveries(_read_raw_trips(spark, data_dir))


def attach_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each raw trip to the latest weather report for its pickup date."""
    inputs = QueryInputs(spark, data_dir)
    pickups_df = inputs.table("trips_raw").select("feed_seq", "pickup_datetime")
    return with_daily_weather(pickups_df, inputs.table("weather_daily")).drop(
        "pickup_datetime"
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each row-level rule and the rows quarantined under it."""
    return reasons.count_rule_violations(
        _read_raw_trips(spark, data_dir), DEFAULTS.domain
    )


def schema_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each check in the validated table's schema contract."""
    raw_df = read_with_inferred_schema(
        spark, QueryInputs(spark, data_dir).path("trips_raw")
    )
    require_schema(raw_df, TRIP, "the trip feed")
    return validated_contract(DEFAULTS.domain).count_violations(
        with_trip_metrics(raw_df)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row validation summary of the feed.

    Includes valid and quarantined row counts, plus null counts and duration statistics for
    the valid rows.
    """
    return reasons.summarise_validation(_validate_raw_trips(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per reason, most frequent first."""
    return reasons.reason_counts(_validate_raw_trips(spark, data_dir))


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down quarantine reasons by pickup date; a shift suggests an upstream issue."""
    return reasons.reason_trend(_validate_raw_trips(spark, data_dir))


def top_quarantine_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows for each of the ten most frequent quarantine reasons."""
    return reasons.top_reason_examples(_validate_raw_trips(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each expected column, ranking the least complete first."""
    return quality.field_completeness(_read_raw_trips(spark, data_dir))


def quality_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of feed metrics covering six data quality dimensions."""
    metrics_df = quality.measure_quality(
        _validate_raw_trips(spark, data_dir), DEFAULTS.quality
    )
    return metrics_df.drop("newest_pickup", "oldest_pickup", "span_days")


def batch_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's distinct IDs, duplicate/invalid/inconsistent rows and violations by rule."""
    checked_df = apply_validation_rules(
        _read_raw_trips(spark, data_dir), DEFAULTS.domain, within=BATCH
    )
    return quality.quality_counts(checked_df, BATCH)


def batch_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trip age relative to each batch's latest pickup to detect backlogs and clock skew."""
    return quality.timeliness(_read_raw_trips(spark, data_dir), BATCH, DEFAULTS.quality)


def approx_batch_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct trip counts as a cheap check for replayed data."""
    return quality.estimate_uniqueness(_read_raw_trips(spark, data_dir))
