"""Shared fixtures: one local session for the whole run, and the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tabsift.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, spark__driver__memory="8g")  # fixed once the first session of a process starts
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_views(data_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def scale_path(root: str, scale: str) -> str:
    """Folder of one scale (or of the small tables with odd rows) under the test-data root."""
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{scale} tables are not in TEST_DATA_DIR")
    return path
