"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from sunmeter.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Local mode runs every task inside the one driver JVM, so it gets the heap.
    session = build_session(app_name="sunmeter-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder.rstrip("/")
