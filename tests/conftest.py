"""Shared fixtures: one local Spark session, the test-data folder and DuckDB comparisons."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from outreach.session import local_session  # noqa: E402
from tests.bags import as_bag  # noqa: E402


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs over a whole scale folder")


@pytest.fixture(scope="session")
def spark():
    s = local_session()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb

    con = duckdb.connect()
    for f in Path(sf_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    yield con
    con.close()


@pytest.fixture(scope="session")
def bag():
    return as_bag
