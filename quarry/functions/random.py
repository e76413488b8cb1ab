"""Keyed random draws.

Spark's ``rand`` depends on how rows are partitioned, so a rerun on another
cluster layout would pick different rows.  A keyed draw hashes a seed and the
row's key instead: the same seed and key always give the same number, whatever
the partitioning, row order or engine.  The hash is MD5, whose first 13 hex
digits (52 bits) are read as an integer ``n`` and mapped to ``(n + 0.5) / 2**52``,
strictly inside (0, 1).  DuckDB computes the identical value, which lets SQL
check sampling jobs exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def _as_col(k) -> Column:
    return k if isinstance(k, Column) else F.col(k)


def draw_key(seed: int | str, *keys) -> Column:
    """The text that is hashed: ``seed:key1:key2...``."""
    parts = [F.lit(str(seed))] + [_as_col(k).cast("string") for k in keys]
    return F.concat_ws(":", *parts)


def uniform(seed: int | str, *keys) -> Column:
    """A draw in (0, 1) fixed by ``seed`` and the key columns."""
    digest = F.md5(draw_key(seed, *keys))
    n = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (n + F.lit(0.5)) / F.lit(_TWO_52)


def uniform_int(lo: int, hi: int, seed: int | str, *keys) -> Column:
    """An integer draw in ``[lo, hi]``, both ends included."""
    span = hi - lo + 1
    return (F.lit(lo) + F.floor(uniform(seed, *keys) * F.lit(span))).cast("long")


def uniform_real(lo: float, hi: float, seed: int | str, *keys) -> Column:
    return F.lit(lo) + uniform(seed, *keys) * F.lit(hi - lo)


def random_text(length: int, seed: int | str, *keys) -> Column:
    """A keyed random string of lower-case hex digits (up to 32 characters)."""
    if not 0 < length <= 32:
        raise ValueError("length must be between 1 and 32")
    return F.substring(F.md5(draw_key(seed, *keys)), 1, length)


def duckdb_uniform(seed: int | str, *key_sql: str) -> str:
    """The same draw as DuckDB SQL text, for checking sampling jobs."""
    parts = ", ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return (f"((('0x' || substr(md5(concat_ws(':', {parts})), 1, 13))::UBIGINT"
            f" + 0.5) / 4503599627370496.0)")
