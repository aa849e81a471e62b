"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the
odd-rows copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from plantpulse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plantpulse-tests-")
    session = build_session(
        "local[4]",
        "plantpulse-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def small(root) -> str:
    return f"{root}/sf0.001"


@pytest.fixture(scope="session")
def odd(root) -> str:
    return f"{root}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
