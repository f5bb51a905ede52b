from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tripgauge.queries.inputs import QueryInputs
from tripgauge.session import get_or_create_session
from tripgauge.sources.folders import Folder


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # On tiny tables, rendering query plans and recompiling them per session dominate run time.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_or_create_session("tripgauge tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(medium_dir, tmp_path_factory) -> str:
    """Return a directory containing the medium tables plus rows for all known edge cases."""
    return write_edge_case_tables(medium_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def inputs(spark, medium_dir) -> QueryInputs:
    return QueryInputs(spark, medium_dir)


@pytest.fixture(scope="session")
def model(inputs):
    return inputs.deployed_model()


@pytest.fixture(scope="session")
def baseline(inputs):
    return inputs.saved_baseline()


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))
