"""Run equivalent SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("txn_lines", "stock_snapshots", "products", "shops", "fiscal_days",
          "landed_files", "feed_lines", "drop_controls", "store_plans")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if isinstance(x, tuple) else x) for x in row)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    con = duck(root)
    try:
        return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(got, want, columns=None, limit=5):
    """Equal as multisets of rows, numbers compared with a relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _same(a, b)]
    assert not bad, f"{len(bad)} differing rows, columns {columns}; first: {bad[:limit]}"


def check_against_sql(df, root: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert_same_rows(got, want, df.columns)
    return got
