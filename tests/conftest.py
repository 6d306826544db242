"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection with a view per table for reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from lakeshore.session import build_session

TABLES = ["taxi_zones", "cab_trips", "fhv_trips", "fhv_timed_trips", "housing_sales", "housing_leases",
          "housing_archives", "purchase_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lakeshore-test-ckpt-")
    session = build_session("local[8]", "lakeshore-tests", 8, {
        "spark.checkpoint.dir": ckpt,
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="lakeshore-test-wh-"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
        assert len(g) == len(w), f"{len(g)} rows vs {len(w)}"
        for a, b in zip(g, w):
            assert len(a) == len(b)
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
                else:
                    assert x == y, (a, b)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
