"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from leadline.plans.layers import build_layers

RAW_TABLES = ("leads", "conversions", "feed_files")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def add_resolved(con: duckdb.DuckDBPyConnection, leads, conversions) -> duckdb.DuckDBPyConnection:
    """Add the merged leads and the marts, which have hand-worked tests of their own, for queries built on them."""
    layers = build_layers(leads, conversions)
    for name, df in {"canonical": layers.canonical, "lead_mart": layers.lead_mart, "customer": layers.customer}.items():
        con.register(name, df.toArrow())
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{round(v, 3):.3f}", v)
    if isinstance(v, int):
        return (3, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(c[:2] for c in r))


def _close(a, b) -> bool:
    """Rows equal, floats within a relative 1e-9 (sums of doubles depend on addition order)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == 2 and y[0] == 2 and len(x) == 3 and len(y) == 3:
            if not math.isclose(x[2], y[2], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, con, sql, ordered: bool = False):
    """The Spark result and the reference SQL hold the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs reference {len(expected)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert all(_close(a, b) for a, b in zip(g, e)), _first_diff(g, e)
        return
    g, e = normalized_rows(got), normalized_rows(expected)
    assert all(_close(a, b) for a, b in zip(g, e)), _first_diff(g, e)


def _first_diff(g, e):
    for i, (a, b) in enumerate(zip(g, e)):
        if not _close(a, b):
            return f"first difference at sorted row {i}: spark {a} vs reference {b}"
    return "rows differ"
