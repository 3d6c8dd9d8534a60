"""Shared fixtures: a local Spark session, the test-data folders, and a
comparison of a job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("users", "sessions", "iaps", "spendevents")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("playlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playlytics-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy with nulls, repeated rows and repeated keys; falls back
    to the smallest scale when the folder is absent."""
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root(), "odd")):
        odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root(), "sf0.001")


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB with the four raw tables of ``root`` as views;
    returns the column names and the rows as Python values."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df):
    cols = sorted(df.columns)
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(names, rows):
    order = sorted(range(len(names)), key=lambda i: names[i])
    return [names[i] for i in order], Counter(tuple(_norm(r[i]) for i in order) for r in rows)


def assert_same_rows(df, root: str, sql: str):
    """The Spark result and the DuckDB statement hold the same multiset of
    rows (same column names; doubles compared to nine significant digits)."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(*duck(root, sql))
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} rows only in DuckDB, e.g. {list(only_d)[:3]}"
    )
