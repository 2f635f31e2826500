"""Shared fixtures: the Spark session, pre-generated catalogues, and catalogues built at test time."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from songlab.session import RECOMMENDED_SETTINGS
from tests import catalogs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session with a large UTC offset, in a directory where tasks cannot import the library."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tiny_catalog() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.001")


@pytest.fixture(scope="session")
def small_catalog() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.01")


@pytest.fixture(scope="session")
def large_catalog() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.1")


@pytest.fixture(scope="session")
def odd_catalog(tmp_path_factory) -> str:
    return catalogs.write(
        tmp_path_factory.mktemp("odd"), **catalogs.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_catalog(tmp_path_factory) -> str:
    return catalogs.write(tmp_path_factory.mktemp("empty"))
