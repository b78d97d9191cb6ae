"""Comparison of Spark results with DuckDB results, as unordered multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ("od_trips_raw", "landed_lines", "station_master", "station_sheet", "landing_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    if spark_rows == duck_rows:
        return None
    a, b = set(spark_rows), set(duck_rows)
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; only spark: {sorted(a - b, key=_key)[:limit]}"
            f"; only duckdb: {sorted(b - a, key=_key)[:limit]}")
