"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLE_NAMES = ["roster", "backlist", "landed_pages", "search_results", "link_cache", "page_uses", "crawl_attempts"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # A struct: its field values in field order, as a Spark row gives them.
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, want = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    if got == want:
        return None
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (
        f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n"
        f"  only in spark: {extra}\n  only in sql: {missing}"
    )
