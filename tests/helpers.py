"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["cdc_events", "contact_cdc", "landing_lines", "customer_snapshots", "dim_history", "dq_rules"]


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_bag(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    raise AssertionError(f"rows differ: {sum((expected - actual).values())} missing, "
                         f"{sum((actual - expected).values())} unexpected\nmissing: {missing}\nextra: {extra}")
