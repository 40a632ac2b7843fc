"""Shared fixtures: one local Spark session and the folders of sample tables.

The folder holding the sample table sets (sf0.001, sf0.01, sf0.1 and the
small ``odd`` set with nulls, repeated rows and repeated keys) is read from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
sys.path.insert(0, str(Path(__file__).parent.parent))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding the sample table sets")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    from martlayer.session import build_session

    work = tempfile.mkdtemp(prefix="martlayer-test-", dir="/tmp")
    session = build_session(
        app_name="martlayer-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
