"""Comparing a Spark result with the brute-force DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["activity_log", "payment_log", "ccu_log", "raw_lines", "install_events", "ccu_docs", "account_history",
          "app_lookup", "game_lookup", "server_merges", "media_lookup", "item_prices"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if v is pd.NA:
        return None
    if hasattr(v, "tolist"):
        x = v.tolist()
        return tuple(x) if isinstance(x, list) else _norm(x)
    if isinstance(v, list):
        return tuple(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, dt.datetime) and v.time() == dt.time(0):
            return (1, str(v.date()))
        if isinstance(v, float):
            return (1, f"{v:.6f}")
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        da = a if not isinstance(a, dt.datetime) else a
        db = b if not isinstance(b, dt.datetime) else b
        if not isinstance(da, dt.datetime):
            return isinstance(db, dt.datetime) and db.time() == dt.time(0) and db.date() == da
        return not isinstance(db, dt.datetime) and da.time() == dt.time(0) and da.date() == db
    return a == b or str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, cols: list[str] | None = None, limit: int = 5):
    cols = cols or list(spark_df.columns)
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    exp = sorted(rows_of(expected, cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"
