"""Shared fixtures: one local Spark session and the table folders under TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest

from citypanel.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        "local[*]", "citypanel-tests", shuffle_partitions=8,
        conf={"spark.sql.warehouse.dir": str(warehouse), "spark.ui.showConsoleProgress": "false",
              "spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")
