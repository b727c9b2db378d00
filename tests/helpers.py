"""Comparison helpers: Spark results against DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("player_stats", "player_stats_flat", "transfer_listings", "listing_changes", "season_exports")


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    got_cols = [c for c in rel.columns]
    assert got_cols == columns, f"reference columns {got_cols} != {columns}"
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same_multiset(spark_df, data_dir: str, sql: str):
    left = spark_rows(spark_df)
    right = duck_rows(data_dir, sql, spark_df.columns)
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{sum(missing.values())} reference rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
