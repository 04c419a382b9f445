"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, decimal.Decimal):
        return (1, str(v.normalize()) if v != v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, dt.datetime):
        return (1, v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    return (1, str(v))


def multiset(rows) -> list:
    return sorted(tuple(norm(v) for v in r) for r in rows)


def duck_for_folder(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
