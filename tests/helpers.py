"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["passengers", "bank_calls", "campaign_spend", "card_holders", "card_transactions", "daily_prices",
          "member_sessions", "member_value", "members", "posts", "terminals", "ticks",
          "weather_readings", "embeddings", "documents"]


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, key_cols: int | None = None, tol: float = 1e-9):
    """Order-insensitive comparison with a float tolerance.

    Rows are sorted by their first ``key_cols`` values (all when None), which
    must identify a row; floats outside the key compare within ``tol``.
    """
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    k = key_cols

    def sort_key(r):
        return _key(r[:k] if k else tuple(round(x, 6) if isinstance(x, float) else x for x in r))

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        assert all(_close(x, y, tol) for x, y in zip(ra, rb)), f"{ra} != {rb}"


def check_against_sql(spark, root: str, query, sql: str, key_cols: int | None = None,
                      tol: float = 1e-9):
    df = query(spark, root)
    assert_same_rows(df.collect(), duck(root, sql), key_cols, tol)
    return df
