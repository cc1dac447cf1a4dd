"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd); required, no default."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session

    work = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session(
        "local[8]",
        app_name="tessera-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"), "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Function name -> folder of input tables."""
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-case-")
