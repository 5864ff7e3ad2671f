"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with nulls and repeated rows and keys).
"""

from __future__ import annotations

import os
import sys
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from vigil.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("vigil-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    })
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
