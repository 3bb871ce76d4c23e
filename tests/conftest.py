"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
import datetime as dt

import duckdb
import pytest

from crease.session import build_session

LEAGUE_TABLES = ("venues", "teams", "players", "fixtures", "scorecards", "predictions",
                 "player_predictions", "prediction_requests", "change_requests")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # a private shared folder per test session, so saved models and appended
    # predictions of other runs are never read
    folder = tempfile.mkdtemp(prefix="crease-test-checkpoints-")
    s = build_session("local[4]", shuffle_partitions=8, app_name="crease-tests", checkpoint_dir=folder)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LEAGUE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in duck(root).execute(sql).fetchall()), key=repr)


def alike(a: tuple, b: tuple) -> bool:
    """Equal rows; a sum's last bits may round its sixth decimal either way."""
    return len(a) == len(b) and all(
        x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6 for x, y in zip(a, b))


def assert_same(df, root: str, sql: str):
    got, want = rows_of_spark(df), rows_of_sql(root, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} from DuckDB"
    diff = [(g, w) for g, w in zip(got, want) if not alike(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
