"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelcast.session import build_session

TABLES = ["store_sales", "store_info", "store_transactions", "forecast_requests",
          "oil_prices", "holiday_events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {}
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    session = build_session("panelcast-tests", master="local[4]", shuffle_partitions=8, conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    if active is None:
        session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the tables of ``data_dir`` registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _plain(v):
    """A comparable form of one value: missing markers become None, dates ISO text."""
    import pandas as pd
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "year"):
        return str(v)[:10]
    return v


def assert_frames_match(spark_df, expected, key, tol: float = 1e-6):
    """Compare a Spark result with a pandas frame row by row after sorting on ``key``."""
    import numpy as np
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if not len(got):
        return
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], expected[c]
        if a.dtype.kind in "fc" or b.dtype.kind in "fc":
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=tol, atol=tol) | both_nan
            assert close.all(), (c, got[~close].head(), expected[~close].head())
        elif a.dtype == object and len(a) and isinstance(a.dropna().iloc[0] if a.notna().any() else None, (list, np.ndarray)):
            for x, y in zip(a, b):
                xa = np.array([np.nan if v is None else v for v in x], dtype=float)
                ya = np.array([np.nan if v is None else v for v in y], dtype=float)
                assert xa.shape == ya.shape and (np.isclose(xa, ya, rtol=tol, atol=tol) | (np.isnan(xa) & np.isnan(ya))).all(), c
        else:
            left = [_plain(v) for v in a]
            right = [_plain(v) for v in b]
            mism = [i for i, (x, y) in enumerate(zip(left, right)) if x != y and not (x is not None and y is not None and str(x) == str(y))]
            assert not mism, (c, [(left[i], right[i]) for i in mism[:5]])
