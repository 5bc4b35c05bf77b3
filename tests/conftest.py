"""Shared fixtures: a Spark session, the input tables, and a copy of them with edge-case rows added."""

import os
from pathlib import Path

import pytest

from moodgrid.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.rows import TableFactory


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session in a time zone with daylight saving, to check that results are time zone independent."""
    session = build_session(
        "moodgrid-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def make(spark) -> TableFactory:
    return TableFactory(spark)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
