"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from feedmill.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # AQE would otherwise coalesce small inputs into one partition and hide partition-boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic sample tables."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a directory of tables large enough to train a model."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward():
    """Return the edge-case rows, keyed by table name."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward):
    """Return a directory of small tables with nulls, ties, duplicates, hot keys and malformed JSON."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, awkward):
    """Return a directory in which every table except the catalog is empty."""
    tables = {
        name: rows if name == "feed_catalog" else [] for name, rows in awkward.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Provide a factory that writes the given tables to a new directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
