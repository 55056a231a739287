"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import fuzzy
from stewardry.session import build_session
from stewardry.sources.lake import Lake
from stewardry.sources.tables import create_small_dataframe
from tests.folders import write_data_folder
from tests.odd_rows import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time so that tests catch unintended conversions of local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the sample dataset with 3,000 trips."""
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset with 30,000 trips, enough to evaluate a model or an estimate."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a data directory from rows keyed by table name; omitted tables are empty."""
    return lambda **tables: write_data_folder(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for the Spark session config and restore the original values after the test."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for name, value in spark.conf.getAll.items():
        if name not in original_conf:
            spark.conf.unset(name)
        elif value != original_conf[name]:
            spark.conf.set(name, original_conf[name])


@pytest.fixture
def shuffled_by_name_search(monkeypatch) -> list[DataFrame]:
    """Disable broadcasting in fuzzy name matching and capture the DataFrames it shuffles."""
    shuffled_dfs, original_spread = [], fuzzy.spread

    def spy_spread(df: DataFrame, *args, **kwargs) -> DataFrame:
        shuffled_dfs.append(df)
        return original_spread(df, *args, **kwargs)

    monkeypatch.setattr(fuzzy, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(fuzzy, "spread", spy_spread)
    return shuffled_dfs
