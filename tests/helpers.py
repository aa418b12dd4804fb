"""Comparison helpers: multisets of rows from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

CATALOGUE_TABLES = ("landed_files", "manifest_lines", "slot_lines", "feed_runs", "orders", "lineitem")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CATALOGUE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    got = multiset(spark_df.collect())
    want = multiset(duck_rows(sql, tables_dir))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
