"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from folders import data_root
from shelfcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="shelfcast-tests",
        shuffle_partitions=8,
        driver_memory="6g",
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="shelfcast-tests-")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
