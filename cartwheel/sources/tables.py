"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps the job independent of what a file
happens to infer, and lets Parquet prune every column a plan does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # raw behaviour log: one row per user action, with the event hour as text
    "user_actions": _schema(
        ("user_id", _L), ("item_id", _L), ("behavior_type", _I), ("user_geohash", _S),
        ("item_category", _L), ("time", _S), ("received_at", _TS),
    ),
    "catalog_items": _schema(("item_id", _L), ("item_geohash", _S), ("item_category", _L)),
    "movie_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("rated_at", _L)),
    "panel_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "web_views": _schema(
        ("url", _S), ("status", _I), ("zip_code", _I), ("user_id", _L), ("view_time", _TS),
    ),
    "site_users": _schema(("user_id", _L), ("user_name", _S)),
    "log_lines": _schema(("line", _S)),
    "product_orders": _schema(("user_id", _S), ("time", _TS), ("prod_id", _S), ("quantity", _I)),
    "product_totals": _schema(("prod_id", _S), ("quantity", _L)),
    "article_dump": _schema(("title", _S), ("body", _S)),
    "link_edges": _schema(("src", _L), ("dst", _L)),
    "posts": _schema(("post_id", _L), ("user_id", _L), ("posted_at", _TS), ("text", _S)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
