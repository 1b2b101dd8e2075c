"""Comparison of Spark results with DuckDB oracle SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "race_series", "url_lines", "fetch_attempts", "staged_workbooks", "sheet_rows",
    "bronze_reports", "silver_reports", "load_marks",
]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 3)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, dt.date)):
        return int(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_rows, duck_rows, name: str) -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from the oracle SQL"
    for x, y in zip(a, b):
        assert x == y, f"{name}: {x} != {y}"
