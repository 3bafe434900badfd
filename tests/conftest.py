"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from paxcast.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paxcast-test-")
    session = build_session("paxcast-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="paxcast-case-")
