"""Comparison helpers: a DuckDB connection over the raw tables and a row-multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("marketplace_orders", "international_orders", "sku_prices", "stock_report", "expense_sheet",
              "logistics_rates", "stock_history")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows (floats to 1e-9 relative)."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:3]
