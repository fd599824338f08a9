"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from lendmark.session import build_session
from lendmark.sources.schemas import TABLE_SCHEMAS
from lendmark.sources.warehouse import Warehouse
from tests import awkward_files, awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with task retries and a non-UTC time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with about 20,000 loan rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with many nulls, ties, duplicates and malformed values."""
    tables = {**awkward_tables.build(), **awkward_files.build_tables()}
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def _session_first(spark):
    """Start the session before any table is written, because Spark parses the schemas."""


@pytest.fixture
def house(spark, tmp_path):
    """Empty warehouse in a directory whose name requires URI escaping."""
    return Warehouse(spark, str(tmp_path / "ware house+1"))
