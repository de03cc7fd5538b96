"""Comparing Spark results with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

ROUND_DIGITS = 9


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, ROUND_DIGITS)
    if isinstance(v, decimal.Decimal):
        return round(float(v), ROUND_DIGITS)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(repr(tuple(_norm(x) for x in r)) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def compare(spark_rows, sql_rows) -> tuple[bool, str]:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a, only_b = a - b, b - a
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only in spark e.g. {list(only_a)[:3]}; only in sql e.g. {list(only_b)[:3]}")
