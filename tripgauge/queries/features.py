"""Queries that fit feature state on the train split and apply it to other trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgauge.datasets.splits import SPLIT_COLUMN
from tripgauge.features import imputation, priors, stateless, zones
from tripgauge.features.clustering import learn_zones
from tripgauge.features.state import FEATURES, FeatureState, fill_nulls_with_zero
from tripgauge.functions.geo import DROPOFF, PICKUP, bearing_deg, haversine_km
from tripgauge.operators.summaries import from_records
from tripgauge.plans.preparation import publish_features
from tripgauge.plans.training import read_features
from tripgauge.queries.inputs import QueryInputs
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import LABEL
from tripgauge.sources.scratch import new_scratch_folder


def _publish_artifact(name: str, learned: DataFrame) -> DataFrame:
    """Publish a table as a single file. Its size must not grow with the number of trips."""
    with new_scratch_folder(learned.sparkSession).publish() as version:
        return version.write_table(name, learned.coalesce(1))


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit zones, fill values and priors on train, and publish the 44 features of every split."""
    inputs = QueryInputs(spark, data_dir)
    output = new_scratch_folder(spark)
    version = publish_features(inputs.split.trips, inputs.holidays, output, DEFAULTS)
    return read_features(version).select(
        "trip_id", SPLIT_COLUMN, "pickup_datetime", LABEL, *FEATURES
    )


def transform_with_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the feature state, then use it to compute the 44 features per raw trip."""
    inputs = QueryInputs(spark, data_dir)
    with new_scratch_folder(spark).publish() as version:
        inputs.state.save(version)
    return FeatureState.load(version).transform(inputs.table("trips_raw"), ["feed_seq"])


def geometry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the haversine distance, Manhattan distance and bearing of each raw trip."""
    columns = {
        **stateless.geometry_columns(),
        "bearing_deg": bearing_deg(PICKUP, DROPOFF),
    }
    trips = QueryInputs(spark, data_dir).table("trips_raw").withColumns(columns)
    return trips.select(
        "feed_seq",
        "haversine_km",
        "manhattan_km",
        "bearing_deg",
        "bearing_sin",
        "bearing_cos",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw pickup time as cyclical hour, weekday and month, plus four calendar flags."""
    inputs = QueryInputs(spark, data_dir)
    columns = stateless.calendar_columns(inputs.holidays, DEFAULTS.features.rush_hours)
    return inputs.table("trips_raw").withColumns(columns).select("feed_seq", *columns)


def fit_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save monthly and global imputation values for weather and passenger counts."""
    fill_values = imputation.fit_fill_values(QueryInputs(spark, data_dir).train)
    return _publish_artifact(
        "fill_values", from_records(spark, fill_values, imputation.FILL_SCHEMA)
    )


def condition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw trip's conditions, imputing missing values from train and flagging them."""
    inputs = QueryInputs(spark, data_dir)
    columns = imputation.condition_columns(imputation.fit_fill_values(inputs.train))
    return inputs.table("trips_raw").select("feed_seq", *fill_nulls_with_zero(columns))


def cluster_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 20 city zones, using k-means on all train pickup and dropoff locations."""
    train = QueryInputs(spark, data_dir).train
    return _publish_artifact(
        "zone_centres", learn_zones(train, DEFAULTS.features.zones, DEFAULTS.seed)
    )


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw trip's pickup and dropoff to the zone with the nearest centroid."""
    inputs = QueryInputs(spark, data_dir)
    columns = {
        "pickup_zone": zones.zone_id_at(inputs.zones, zones.PICKUP_SLOT),
        "dropoff_zone": zones.zone_id_at(inputs.zones, zones.DROPOFF_SLOT),
        **zones.zone_columns(inputs.zones),
    }
    trips_with_zones = zones.with_zone_slots(inputs.table("trips_raw"), inputs.zones)
    return trips_with_zones.withColumns(columns).select("feed_seq", *columns)


def fit_speed_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save exact median train speeds by zone and hour, route, zone and overall."""
    inputs = QueryInputs(spark, data_dir)
    return _publish_artifact(
        "speed_priors", priors.compute_speed_priors(inputs.train, inputs.zones)
    )


def approx_speed_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the speed priors in a single pass, with a rank error of at most 0.01."""
    inputs = QueryInputs(spark, data_dir)
    return priors.estimate_speed_priors(inputs.train, inputs.zones, rank_error=0.01)


def speed_prior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip's two speed priors and the expected durations derived from them."""
    inputs = QueryInputs(spark, data_dir)
    speed_priors = priors.fit_priors(inputs.train, inputs.zones)
    columns = priors.prior_columns(
        speed_priors, inputs.zones, haversine_km(PICKUP, DROPOFF)
    )
    enriched_trips = priors.with_prior_inputs(
        inputs.table("trips_raw"), speed_priors, inputs.zones
    )
    return enriched_trips.select("feed_seq", *fill_nulls_with_zero(columns))
