"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stationflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("stationflow-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def plan_of():
    """The optimized plan of a DataFrame as text."""
    return lambda df: df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="stationflow-case-")
