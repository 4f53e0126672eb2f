"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("logon_log", "device_log", "email_log", "file_log", "http_log", "answer_keys",
          "flows", "requests_raw", "request_store", "gateway_log", "access_rules")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False, digits: int = 9):
    got = spark_rows(df, digits)
    want = duck_rows(duck(data_dir), sql, digits)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)
    return got


def _diff(got, want, k: int = 5) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:k]
    missing = list((w - g).elements())[:k]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"
