"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from canopy.session import local_session

PROJECT_TABLES = [
    "street_trees",
    "chat_messages",
    "a2a_replies",
    "ask_requests",
    "request_errors",
    "data_agents",
    "agent_updates",
    "chat_sessions",
    "iam_grants",
    "role_permissions",
    "service_deployments",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="canopy-tests-")
    s = local_session("canopy-tests", cores=4, checkpoint_dir=f"{scratch}/checkpoints")
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_rows_equal(left: list[tuple], right: list[tuple], tol: float = 1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(df, base: str, sql: str, tol: float = 1e-9):
    """The Spark result equals the DuckDB statement's result, ignoring row order."""
    got = df.toPandas()
    want = duck(base, sql)
    assert list(got.columns) == list(want.columns), f"{list(got.columns)} != {list(want.columns)}"
    assert_rows_equal(rows_of(got), rows_of(want), tol)
