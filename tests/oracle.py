"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb

TABLE_NAMES = [
    "user_actions", "catalog_items", "movie_ratings", "movies", "web_views", "site_users", "log_lines",
    "product_orders", "product_totals", "article_dump", "link_edges", "posts", "embeddings", "documents", "labels",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(data_dir: str, sql: str, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in duck(data_dir).sql(sql).fetchall()), key=_key)


def assert_matches(df, data_dir: str, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(data_dir, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
