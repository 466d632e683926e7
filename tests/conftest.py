"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardloom.operators.skew import MIN_HEAVY_ROWS_SETTING
from cardloom.session import build_session
from tests.awkward_data import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")

LARGE_DATA_SETTINGS = {
    MIN_HEAVY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks once. Its time zone has DST, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scales() -> Path:
    """Return the root directory of the generated datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(scales: Path) -> str:
    """Return the path to a dataset with about 1,400 training cards."""
    return str(scales / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(scales: Path) -> str:
    """Return the path to a dataset with about 14,000 training cards, enough to evaluate a model."""
    return str(scales / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with edge-case rows in every table and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets a Spark config value and unsets it when the test ends."""
    with ExitStack() as stack:

        def set_conf(name: str, value: str) -> None:
            spark.conf.set(name, value)
            stack.callback(spark.conf.unset, name)

        yield set_conf


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Force the large-data code paths by disabling automatic broadcast joins and lowering the hot-key threshold."""
    for name, value in LARGE_DATA_SETTINGS.items():
        configure(name, value)


@pytest.fixture
def no_coalescing(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that even small shuffles produce multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def quiet(spark: SparkSession) -> Iterator[None]:
    """Disable Spark logging to hide expected task failures."""
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")
