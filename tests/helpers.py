"""Comparison helpers: run the SQL definitions in DuckDB over Parquet tables and compare rows."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-len('.parquet')]} AS SELECT * FROM '{f}'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def rows(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def _key(r):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)
