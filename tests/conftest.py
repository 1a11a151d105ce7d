"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` input
folders (and ``odd``, a small copy with NULLs and repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cardwatch.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cardwatch-test-")
    session = build_session(
        "local[8]",
        app_name="cardwatch-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_dir(), "sf0.01")
