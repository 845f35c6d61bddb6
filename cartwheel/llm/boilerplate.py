"""Remove lines that many sites share, such as licence notes and menus.

The number of distinct sites of a line is estimated with a HyperLogLog sketch
per line hash; sketches merge in the aggregation, so no list of sites is kept.
Only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint
from cartwheel.sources.tables import table_path

_LOG_REGISTERS = 12
#: Relative standard error of a sketch with 2**12 registers.
_ERROR = 0.0163


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct ``source`` values: key, and the smallest doc_id that has the line."""
    lines = docs.select("doc_id", "source", F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "")
    lines = lines.select("doc_id", "source", _line_key(F.col("line")).alias("key"))
    sketched = checkpoint(
        lines.groupBy("key")
        .agg(F.count("source").alias("n"), F.min("doc_id").alias("owner"), F.hll_sketch_agg("source", _LOG_REGISTERS).alias("sketch"))
        .where(F.col("n") >= min_sites)
        .select("key", "owner", F.hll_sketch_estimate("sketch").alias("sites"))
    )
    margin = max(1.0, 4 * _ERROR * min_sites)
    near = sketched.where(F.abs(F.col("sites") - min_sites) <= margin)
    # a line and site meet once here, so a line found everywhere brings no more rows than there are sites
    exact = (
        lines.select("key", "source").distinct()
        .join(near.select("key", "owner"), "key")
        .groupBy("key", "owner")
        .agg(F.countDistinct("source").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return sketched.where(F.col("sites") - min_sites > margin).select("key", "owner").union(exact.select("key", "owner"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove lines that occur on ``min_sites`` or more distinct sites, except in the first document that has them.

    A site is a value of ``source``; a null source is no site.  Lines are
    compared without surrounding spaces, and blank lines stay.  The document
    with the smallest doc_id keeps a shared line, so a text that was copied to
    many sites survives once.  Returns the columns of ``docs`` with the new
    ``text``, and n_lines and n_removed_lines; these replace columns of the
    same names.  A null text stays null, with 0 lines.  Rows that repeat a
    doc_id are cleaned alike; rows without one lose every shared line.
    """
    keys = shared_lines(docs, min_sites)
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "")
    hits = (
        lines.select(F.col("doc_id").alias("hit_doc"), _line_key(F.col("line")).alias("key"))
        .join(keys, "key")
        .where(~F.col("hit_doc").eqNullSafe(F.col("owner")) | F.col("hit_doc").isNull())
        .groupBy("hit_doc")
        .agg(F.collect_set("key").alias("shared_keys"))
    )
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("doc_id").alias("own_doc"), F.split("text", "\n").alias("lines"))
    kept = F.when(
        F.col("shared_keys").isNotNull(),
        F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains("shared_keys", _line_key(x))),
    ).otherwise(F.col("lines"))
    cleaned = row.join(hits, F.col("own_doc").eqNullSafe(F.col("hit_doc")), "left").select("row", "lines", kept.alias("kept"))
    text = F.array_join("kept", "\n").alias("text")
    return cleaned.select(
        *[text if c == "text" else F.col(f"row.`{c}`") for c in names],
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every document of lines shared by ten or more sites."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_shared_lines(docs).select("doc_id", "source", "n_lines", "n_removed_lines", "text")
