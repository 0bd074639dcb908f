"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from marketlens.sources.schemas import RAW_TABLES


def duckdb_rows(base_dir: str, sql: str, tables=RAW_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 3) if isinstance(x, float) and not math.isnan(x) else str(x))) for x in row)


def values_close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-6, abs_=1e-6):
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), (a, b)
        assert all(values_close(x, y, rel, abs_) for x, y in zip(a, b)), f"\nspark  {a}\nduckdb {b}"


def assert_matches_sql(df, base_dir: str, sql: str, rel=1e-6, abs_=1e-6):
    assert_same_rows(df.collect(), duckdb_rows(base_dir, sql), rel, abs_)
