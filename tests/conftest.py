"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_tables
from vanecast.runtime import build_session
from vanecast.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_with(spark, tmp_path_factory):
    """Return a factory that creates a warehouse seeded with the given rows. All other tables start empty."""

    def make_warehouse(**tables: list[dict]) -> Warehouse:
        seed_dir = write_tables(tmp_path_factory.mktemp("seed"), **tables)
        return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), seed_dir)

    return make_warehouse
