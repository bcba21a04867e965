"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from keelson.session import build_session
from keelson.sources.tables import RAW_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keelson-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return SMALL


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{SMALL}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf) -> list[tuple]:
    out = []
    records = pdf if isinstance(pdf, list) else pdf.astype(object).itertuples(index=False, name=None)
    for rec in records:
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, duck_con, sql: str):
    """The Spark result and the DuckDB statement give the same multiset of rows."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    cur = duck_con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    g, w = rows_of(got_rows), rows_of(want_rows)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
