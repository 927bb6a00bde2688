"""Shared fixtures: one local Spark session and the folder of scale-factor table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from encore.session import local_session

TABLES = [
    "plays_train", "plays_validation", "plays_test", "user_factors", "track_factors", "factor_lines",
    "tuning_trials", "play_events",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="encore-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"create view {t} as select * from read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def same_rows(spark_rows, duck: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset equality with floats rounded to ``digits`` places."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark: {list(sa - sb)[:3]}; only sql: {list(sb - sa)[:3]}"
