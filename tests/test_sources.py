from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import feed, trip
from tripgauge.errors import MissingInputError, SchemaError, SettingsError
from tripgauge.settings import DEFAULTS, ModelSelectionSettings
from tripgauge.sources import scratch
from tripgauge.sources.schemas import TRIP, TRIPS_RAW
from tripgauge.sources.tables import read_stream, read_table


def publish(folder, text: str):
    with folder.publish() as version:
        version.write_text("note", text)
    return version


def test_published_returns_latest_version_and_retains_older_ones(folder):
    publish(folder, "first")
    publish(folder, "second")
    assert folder.published().read_text("note") == "second"
    assert folder.published(1).read_text("note") == "first"


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_aborted_publish_is_not_visible_to_readers(folder, stop):
    publish(folder, "complete")
    with pytest.raises(stop), folder.publish() as version:
        version.write_text("note", "half")
        assert folder.published().read_text("note") == "complete"
        raise stop
    assert [item.read_text("note") for item in folder.versions()] == ["complete"]
    assert publish(folder, "again") == folder.published()


def test_concurrent_publishes_get_distinct_versions(folder):
    with folder.publish() as first, folder.publish() as second:
        assert (first.number, second.number) == (1, 2)


def test_write_text_does_not_overwrite_existing_file(folder):
    folder.write_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")


def test_missing_inputs_raise_descriptive_errors(spark, folder):
    with pytest.raises(MissingInputError, match="nothing has been published"):
        folder.published()
    with pytest.raises(MissingInputError, match="no table"):
        read_table(spark, folder.path, TRIPS_RAW)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_error_lists_all_missing_columns(spark, folder, read):
    folder.write_table("feed", feed(spark, [trip()]).drop("vendor_id", "wind_kph"))
    with pytest.raises(SchemaError, match="vendor_id, wind_kph"):
        read(spark, (folder / "feed").path, TRIPS_RAW)


def test_columns_outside_schema_are_read_only_when_requested(spark, folder):
    folder.write_table("feed", feed(spark, [trip()]))
    path = (folder / "feed").path
    assert read_table(spark, path, TRIP).columns == TRIP.names
    assert read_table(spark, path, TRIP, keep_others=True).columns == TRIPS_RAW.names


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch._create_temp_folder("yarn")


def test_nested_cache_is_unpersisted_only_by_outermost_context(spark):
    df = spark.range(3)
    with scratch.cached(df):
        with scratch.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_staged_table_is_deleted_from_shared_folder_on_exit(spark):
    shared_folder = scratch.get_shared_folder(spark)
    with scratch.staged(spark.range(3)) as staged_df:
        assert (staged_df.count(), len(shared_folder.matching("temporary-*"))) == (3, 1)
    assert not shared_folder.matching("temporary-*")


def test_settings_override_only_specified_keys():
    settings = DEFAULTS.updated_from_toml(
        "gates.max_quarantine_rate = 1\ndomain.vendors = [7]"
    )
    assert (settings.gates.max_quarantine_rate, settings.domain.vendors) == (1.0, (7,))
    assert (settings.gates.min_rows, settings.drift) == (
        DEFAULTS.gates.min_rows,
        DEFAULTS.drift,
    )


@pytest.mark.parametrize(
    "change",
    [
        "gates.minimum = 5",
        "gates.min_rows = 'many'",
        "gates = 5",
        "not toml",
        "split.val_fraction = 0",
        "split = {val_fraction = 0.5, test_fraction = 0.5}",
        "training.candidates = ['magic']",
        "training.ridge.draws = 0",
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(SettingsError):
        DEFAULTS.updated_from_toml(change)


def test_model_selection_on_test_split_is_rejected():
    with pytest.raises(SettingsError, match="test split"):
        ModelSelectionSettings(split="test")


def test_production_settings_load():
    toml_text = (Path(__file__).parents[1] / "config" / "production.toml").read_text()
    settings = DEFAULTS.updated_from_toml(toml_text)
    assert (settings.gates.min_rows, settings.training.boosted_trees.draws) == (
        10000,
        20,
    )
