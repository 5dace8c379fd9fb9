"""Shared fixtures: a local Spark session, the test tables, and a DuckDB oracle.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from ledgerlift.sources.tables import CREDIT_TABLES

SCALE = "sf0.01"


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlift-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), SCALE)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    yield con
    con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 6))) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Compare two result tables as multisets, floats within tolerance."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (sorted(actual.columns), sorted(cols))
    order = keys or cols
    a = sorted(rows_of(actual, order + [c for c in cols if c not in order]), key=_key)
    e = sorted(rows_of(expected, order + [c for c in cols if c not in order]), key=_key)
    assert len(a) == len(e), (len(a), len(e))
    names = order + [c for c in cols if c not in order]
    for ra, re_ in zip(a, e):
        for name, x, y in zip(names, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (name, x, y, ra, re_)
            else:
                assert x == y, (name, x, y, ra, re_)


def assert_matches_sql(df, duck, sql: str, keys: list[str] | None = None, **tol) -> None:
    expected = duck.execute(sql).df()
    actual = df.toPandas()
    assert_same_rows(actual, expected, keys, **tol)
