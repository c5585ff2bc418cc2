"""Helpers of the tests: the test tables, as paths and as DuckDB views, plans, and comparisons with SQL.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import contextlib
import io
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


_TABLES = (
    "listens tracks members favorites plays receipts products categories search_log "
    "registrations models sightings events embeddings documents customer orders"
).split()


def duck(dir_name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in _TABLES:
        path = os.path.join(data_dir(dir_name), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def rows_of(df) -> list[tuple]:
    """Spark rows as sorted, normalised tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(dir_name: str, sql: str) -> list[tuple]:
    con = duck(dir_name)
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=repr)


def assert_same(df, dir_name: str, sql: str):
    got = rows_of(df)
    want = sql_rows(dir_name, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
