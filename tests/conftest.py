"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martwright.session import build_session, make_unique_name
from martwright.warehouse.catalog import Warehouse
from tests.support import LARGE_DATA_SETTINGS, sql_settings

# Test tables are tiny, so plan compilation and task startup dominate the runtime.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default_database"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, make_unique_name("test"), str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    """Create the landing folder for the ``warehouse`` fixture."""
    folder = tmp_path / "warehouse" / "landing"
    folder.mkdir(parents=True)
    return folder


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with sql_settings(spark, LARGE_DATA_SETTINGS):
        yield
