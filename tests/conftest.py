"""Shared fixtures: one local Spark session, the data folder and a DuckDB
connection with the tables registered as views."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="riskloom-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(source_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    return v


def assert_frames_match(spark_df, duck_rows, duck_cols, key, rel=1e-7, abs_=1e-9):
    """Compare a Spark result with DuckDB rows on the key columns."""
    cols = list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in duck_rows]
    kidx = [cols.index(k) for k in key]
    gmap = {tuple(r[i] for i in kidx): r for r in got}
    emap = {tuple(r[i] for i in kidx): r for r in exp}
    assert len(gmap) == len(got), "duplicate keys in result"
    assert set(gmap) == set(emap), (len(set(gmap) - set(emap)), len(set(emap) - set(gmap)))
    for k, e in emap.items():
        g = gmap[k]
        for name, a, b in zip(cols, g, e):
            if a is None or b is None:
                assert a is None and b is None, (k, name, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (k, name, a, b)
            else:
                assert a == b, (k, name, a, b)
