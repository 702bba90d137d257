"""Compare Spark results with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["purchase_header", "purchase_line", "inventory", "cost_requests", "work_items", "work_item_adds"]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() or True else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 10):
    """Return (missing_in_spark, extra_in_spark) as lists of rows."""
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return missing, extra, sum(want.values()), sum(got.values())
