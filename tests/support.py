"""Helpers for comparing a query's rows with its SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "marquee" / "operators" / "sql"
TABLES = ["movies", "genres", "movie_genres", "franchises", "users", "user_preferences", "ratings",
          "watch_history", "movie_streaming", "chat_messages", "vectors", "api_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def statement(name: str) -> str:
    from marquee.operators import sql

    return sql.load(name)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, places: int = 6) -> str | None:
    """None when both results hold the same rows (as multisets), else a report."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if list(scols) != list(dcols):
        return f"columns differ: {scols} vs {dcols}"
    a = Counter(tuple(_norm(v, places) for v in r) for r in srows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in drows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; "
            f"only in Spark: {only_a}; only in SQL: {only_b}")
