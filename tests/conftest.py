"""Test fixtures: a local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy of the tables with nulls, repeated rows and keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tidemark.session import build_session

PROJECT_TABLES = ["click_events", "click_lines", "sensor_messages", "login_events",
                  "word_lines", "keyed_marks"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app_name="tidemark-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.12g}") if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str):
    """The DataFrame and the SQL give the same multiset of rows and columns."""
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(spark_rows(df), key=repr)
    exp = sorted([tuple(_norm(x) for x in r) for r in expected], key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
