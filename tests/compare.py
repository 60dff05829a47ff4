"""Comparing a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "log_lines", "payloads", "interactions", "report_lines", "product_feeds",
    "subject_feeds", "events", "part",
]


def duckdb_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, query: str) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, query)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
    return len(s_rows)
