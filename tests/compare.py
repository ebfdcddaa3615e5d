"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from fleetlens.sources import tables

TABLES = [tables.GPS_LOG, tables.GPS_LINES, tables.TRIP_REQUESTS, tables.TRACK_REQUESTS, tables.AREAS]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, digits: int = 9):
    cols = spark_df.columns
    a = normalise(spark_rows(spark_df), digits)
    b = normalise(duck_rows(con, sql, cols), digits)
    return a - b, b - a
