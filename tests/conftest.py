"""Shared fixtures: one local Spark session and the folders of test tables.

`TEST_DATA_DIR` names the folder that holds `sf0.001`, `sf0.01` and `sf0.1`
(and the small `odd` copy with nulls, repeated rows and repeated keys beside it).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tripflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripflow-test-")
    session = build_session("local[8]", shuffle_partitions=8, app="tripflow-tests",
                            checkpoint_dir=f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
