"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_data_folder, write_edge_case_tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving time, which must not affect timezone-naive timestamps."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data folder with 2,000 impressions."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data folder with 20,000 impressions, enough for models to learn a signal."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    """Data folder with small edge-case log tables and the saved models."""
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder, small_dir)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Data folder with empty log tables and the saved models."""
    folder = tmp_path_factory.mktemp("empty-tables")
    write_data_folder(folder, small_dir, {})
    return str(folder)
