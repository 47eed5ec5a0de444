"""Comparing query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("book_responses", "book_snapshots", "deposits", "withdrawals", "app_events", "user_ids")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(frame) -> Counter:
    return Counter(normalise(tuple(row)) for row in frame.collect())


def duckdb_rows(sql: str, table_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(normalise(tuple(r)) for r in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (
        f"only in spark ({sum((left - right).values())}): {str(only_left)[:1500]}\n"
        f"only in sql ({sum((right - left).values())}): {str(only_right)[:1500]}"
    )
