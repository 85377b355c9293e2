"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_matches", "raw_players", "raw_rankings", "live_rankings",
          "ranking_pages", "archive_lines", "overview_runs"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(root: str, sql: str):
    con = duck(root)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def diff(left, right, places: int = 6, show: int = 5) -> str:
    """Empty string when equal as multisets; otherwise a short description."""
    a, b = normalise(left, places), normalise(right, places)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"rows {sum(a.values())} vs {sum(b.values())}; only in first "
            f"{list(only_a.items())[:show]}; only in second {list(only_b.items())[:show]}")
