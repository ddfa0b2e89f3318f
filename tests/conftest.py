"""Shared fixtures: the Spark session, input data directories and an empty lake."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake import Lake, build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("working-folder")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("meterlake-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test against both the realistic tables and the handcrafted edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.scratch(spark)
