"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLE_NAMES = ("watch_log", "cluster_listing", "saved_versions")


def duckdb_connection(data_dir: str, time_zone: str = "UTC"):
    """DuckDB connection with the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def bag_difference(a: Counter, b: Counter, limit: int = 5) -> str:
    """Readable summary of how two bags of rows differ ('' when equal)."""
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"sizes {sum(a.values())} vs {sum(b.values())}\n"
        f"only in first: {only_a}\nonly in second: {only_b}"
    )
