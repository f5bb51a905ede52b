"""Test the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import physical_plan
from tripgauge.concurrency import spread
from tripgauge.ingest.rules import apply_validation_rules
from tripgauge.queries import features
from tripgauge.serving.requests import accepted_trips, call_errors, check_calls
from tripgauge.serving.scoring import score_trips
from tripgauge.settings import DEFAULTS
from tripgauge.streaming.outcomes import FeedbackJoin
from tripgauge.streaming.predictions import PredictionsServed
from tripgauge.streaming.windows import ErrorQuantiles

HOT_KEY_ROWS = 40_000


def columns_read(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def largest_partition_share(df) -> float:
    partition_sizes = (
        df.withColumn("part", spark_partition_id()).toPandas()["part"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_scoring_plan_has_no_shuffle_join_or_python_udf(inputs, model):
    accepted_df = accepted_trips(check_calls(inputs.table("trip_requests"), DEFAULTS))
    plan = physical_plan(score_trips(accepted_df, model, DEFAULTS.serving))
    assert not re.search("Exchange|Join|Python|Arrow", plan)


@pytest.mark.parametrize("result", [accepted_trips, call_errors])
def test_request_body_is_parsed_once_per_endpoint(inputs, result):
    plan = physical_plan(result(check_calls(inputs.table("trip_requests"), DEFAULTS)))
    # One parser per endpoint, plus two fallbacks that run only if the batch parser fails.
    assert plan.count("from_json") == 4


def test_train_split_filter_is_pushed_down_to_scan(inputs):
    plan = physical_plan(inputs.train)
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*LessThan\(pickup_datetime", plan)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ErrorQuantiles, ["prediction_log"]),
        (PredictionsServed, ["prediction_writes"]),
        (
            partial(FeedbackJoin, settings=DEFAULTS),
            ["prediction_writes", "feedback_events"],
        ),
    ],
)
def test_streaming_jobs_prune_features_json_column(inputs, folder, capsys, job, tables):
    query = job(folder).start(*map(inputs.stream, tables))
    query.awaitTermination()
    query.explain()
    scanned_columns = " ".join(
        re.findall(r"FileScan parquet \[(.*?)\]", capsys.readouterr().out)
    )
    assert "predicted_" in scanned_columns
    assert "features_json" not in scanned_columns


def test_small_duplicate_set_is_broadcast_to_avoid_shuffle(inputs):
    plan = physical_plan(
        apply_validation_rules(inputs.table("trips_raw"), DEFAULTS.domain)
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_spread_repartitions_only_when_partitions_are_too_few(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )
