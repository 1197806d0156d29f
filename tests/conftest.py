"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1``
table sets (and ``odd``, a small set with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir: str) -> str:
    """The table set most tests compare on."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir: str) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str):
    session = build_session(master="local[*]", shuffle_partitions=8, driver_memory="12g", app_name="tessera-tests",
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
