"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subtally.session import STARTUP_SETTINGS, configure_session
from tests.awkward_books import generate_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, settings, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=[{}, LARGE_SCALE_SETTINGS], ids=["small", "as if large"])
def at_both_sizes(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample datasets at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_books(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_books(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_books(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))
