"""Comparison helpers: run a statement in DuckDB over the same Parquet tables
and compare with a Spark DataFrame as a bag of rows (NULL-safe)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_dir(scale: str) -> str:
    """Folder of a test scale (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(source_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def bag_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(normalize_rows(left)), Counter(normalize_rows(right))
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; "
            f"{sum(only_b.values())} only in SQL, e.g. {list(only_b)[:limit]}")


def assert_matches_sql(df, sql: str, source_dir: str) -> None:
    cols, rows = spark_rows(df)
    sql_cols, sql_rows = duckdb_rows(source_dir, sql)
    assert cols == sql_cols, f"columns differ: {cols} vs {sql_cols}"
    diff = bag_diff(rows, sql_rows)
    assert not diff, diff
