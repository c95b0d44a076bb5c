"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def normalise(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(normalise(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, (dt.datetime, dt.date, int, str)):
        return v
    return v


def rows_of(records, digits: int = 9):
    return sorted((tuple(normalise(x, digits) for x in r) for r in records), key=repr)


def duckdb_rows(folder: str, sql: str, tables=("movies", "ratings", "orders", "feed_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, folder: str, sql: str, digits: int = 7):
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:3]
        raise AssertionError(f"{sum(a != b for a, b in zip(got, want))} rows differ, e.g. {diff}")
