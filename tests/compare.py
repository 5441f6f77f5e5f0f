"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from tests.conftest import TABLES


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def diff(got: list, want: list) -> str:
    g, w = set(got), set(want)
    return f"got {len(got)} rows, want {len(want)}; extra {sorted(g - w, key=_key)[:3]}; missing {sorted(w - g, key=_key)[:3]}"
