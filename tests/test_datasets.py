from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import make_archive_df, noon_plus, index_by_key, trip
from tests.compare import assert_same_rows, run_sql
from tripgauge.datasets.inspection import describe_table_sizes, top_correlations
from tripgauge.datasets.splits import (
    FOLD_BLOCK_COLUMN,
    SPLIT_COLUMN,
    split_sizes,
    with_fold_blocks,
)
from tripgauge.errors import TooFewRowsError
from tripgauge.plans.preparation import SPLIT_TRIPS, publish_splits
from tripgauge.queries import datasets
from tripgauge.queries.datasets_sql import TIME_SERIES_FOLDS
from tripgauge.queries.ingestion_sql import VALIDATION_REPORT
from tripgauge.settings import DEFAULTS
from tripgauge.sources.schemas import TRIPS_VALIDATED
from tripgauge.sources.tables import read_table


@pytest.mark.parametrize(
    ("rows", "held_out"), [(3, 0), (10, 2), (30, 4), (50, 8), (550, 82)]
)
def test_split_sizes_round_half_to_even(rows, held_out):
    expected = {"train": rows - 2 * held_out, "val": held_out, "test": held_out}
    assert split_sizes(rows, DEFAULTS.split) == expected


def test_published_split_partition_is_readable_as_table(spark, folder):
    trips_df = make_archive_df(
        spark, [trip(pickup_datetime=noon_plus(hours=-n)) for n in range(20)]
    )
    version = publish_splits(
        trips_df, folder, DEFAULTS.updated(split={"test_fraction": 0.25})
    )
    test_df = read_table(
        spark, (version / SPLIT_TRIPS / f"{SPLIT_COLUMN}=test").path, TRIPS_VALIDATED
    )
    assert_same_rows(test_df, trips_df.filter("trip_id < 't00005'"))
    assert version.read_json("manifest.json")["splits"][1] == {
        SPLIT_COLUMN: "val",
        "row_count": 3,
        "first_pickup": noon_plus(hours=-7).isoformat(),
        "last_pickup": noon_plus(hours=-5).isoformat(),
    }


def test_publishes_nothing_when_any_split_is_empty(spark, folder):
    trips_df = folder.write_table(
        "trips_archive.parquet", make_archive_df(spark, [trip()] * 3)
    )
    with pytest.raises(TooFewRowsError, match="val, test"):
        publish_splits(trips_df, folder, DEFAULTS)
    assert not list(folder.versions())
    assert datasets.split_trips_by_time(spark, folder.path).isEmpty()


def test_fold_blocks_match_validation_rows_of_each_fold(inputs, medium_dir):
    blocks_df, _ = with_fold_blocks(inputs.train, 3)
    validation_df = (
        blocks_df.select("trip_id", FOLD_BLOCK_COLUMN)
        .filter(f"{FOLD_BLOCK_COLUMN} > 0")
        .toDF("trip_id", "fold")
    )
    expected_sql = (
        f"SELECT trip_id, fold FROM ({TIME_SERIES_FOLDS}) WHERE fold_role = 'score'"
    )
    assert_same_rows(validation_df, run_sql(expected_sql, medium_dir))


def test_stage_volumes_match_stored_table_sizes(spark, small_dir):
    report = run_sql(VALIDATION_REPORT, small_dir).to_pylist()[0]
    total_count = report["rows_in"]
    valid_count = report["rows_validated"]
    volumes = index_by_key(datasets.stage_volumes(spark, small_dir), "stage")
    assert {name: row[1:3] for name, row in volumes.items()} == {
        "raw": (total_count, 17),
        "validated": (valid_count, 19),
        "quarantined": (total_count - valid_count, 21),
        **{
            name: (size, 19)
            for name, size in split_sizes(valid_count, DEFAULTS.split).items()
        },
    }
    assert (
        volumes["raw"].size_bytes == Path(small_dir, "trips_raw.parquet").stat().st_size
    )
    assert all(
        row.bytes_per_row == row.size_bytes / row.row_count for row in volumes.values()
    )


def test_describe_table_sizes_tolerates_unreadable_tables(spark, folder):
    folder.write_table("empty", spark.range(0))
    (folder / "corrupt").write_text(
        "part.parquet", "made-up bytes that are not Parquet"
    )
    paths = {name: (folder / name).path for name in ("empty", "corrupt", "absent")}
    volumes = index_by_key(describe_table_sizes(spark, paths), "stage", "bytes_per_row")
    assert volumes == {"empty": 0.0, "corrupt": None, "absent": None}


def test_constant_column_has_null_correlation(spark):
    df = spark.range(50).selectExpr("double(id) a", "-2D * id b", "0.1D c")
    matrix = {
        row[:2]: row[2] for row in top_correlations(df, ["a", "b", "c"]).collect()
    }
    assert (matrix["a", "a"], matrix["a", "b"]) == pytest.approx((1, -1))
    assert (matrix["a", "c"], matrix["c", "c"]) == (None, None)
