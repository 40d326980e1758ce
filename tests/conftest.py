"""Shared fixtures: a local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from tillroll.session import build_session

TABLES = ["transactions", "txn_lines", "txn_feed", "price_bands"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="tillroll-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {request.param}")
    return path


@pytest.fixture(scope="session")
def duck_for():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
        if data_dir not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
            cache[data_dir] = con
        return cache[data_dir]

    return connect


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def as_multiset(rows) -> list[tuple]:
    norm = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame and the SQL result hold the same rows, as multisets."""
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(con.sql(sql).fetchall())
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
