"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from adcwatch.session import build_session

TABLES = ("adc_samples", "adc_devices", "window_metrics", "anomaly_events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(master="local[*]", app_name="adcwatch-tests", shuffle_partitions=8, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, f"{v:.5e}")
    return (3, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of two row lists with a relative tolerance on doubles."""
    a = sorted(actual, key=lambda r: tuple(_key(x) for x in r))
    e = sorted(expected, key=lambda r: tuple(_key(x) for x in r))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_same(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cur = duck(tables_dir).execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == names, (df.columns, names)
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel)
