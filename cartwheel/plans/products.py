"""Product totals: idempotent upserts and wide-column cell conversion.

Stored totals are replaced, never incremented, so a re-run on the same
orders writes the same snapshot.  Cells are the (row key, family, qualifier,
value, ts) mutations of a wide-column store, with values as 8-byte
big-endian integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import output_dir
from cartwheel.sources.tables import read_table

FAMILY, QUALIFIER = "sales", "quantity"


def new_totals(orders: DataFrame) -> DataFrame:
    """Summed quantity per ordered product; nulls ignored, negatives subtract, all-null gives 0."""
    return orders.groupBy("prod_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def upsert(stored: DataFrame, fresh: DataFrame, key: str = "prod_id") -> DataFrame:
    """Fresh rows replace stored rows with the same key; untouched stored rows stay."""
    return fresh.unionByName(stored.join(fresh.select(key), key, "left_anti"))


def upsert_product_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the replaced totals as a new snapshot and return it."""
    out = out or output_dir(spark, "product_totals")
    stored = read_table(spark, data_dir, "product_totals")
    result = upsert(stored, new_totals(read_table(spark, data_dir, "product_orders")))
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("prod_id", "quantity")


def long_to_bytes(c: Column) -> Column:
    """8-byte big-endian two's complement of a bigint (null stays null)."""
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes_to_long(c: Column) -> Column:
    """Inverse of ``long_to_bytes``."""
    return F.conv(F.hex(c), 16, -10).cast("bigint")


def rows_to_cells(df: DataFrame, key: str, column: str, family: str = FAMILY, qualifier: str | None = None,
                  ts: int = 0) -> DataFrame:
    """One cell mutation per row for one integer column."""
    return df.select(
        F.encode(F.col(key), "UTF-8").alias("row_key"),
        F.encode(F.lit(family), "UTF-8").alias("family"),
        F.encode(F.lit(qualifier or column), "UTF-8").alias("qualifier"),
        long_to_bytes(F.col(column)).alias("value"),
        F.lit(ts).cast("bigint").alias("ts"),
    )


def totals_to_cells(spark: SparkSession, data_dir: str, ts: int = 0) -> DataFrame:
    return rows_to_cells(read_table(spark, data_dir, "product_totals"), "prod_id", "quantity", ts=ts)


def cells_to_rows(cells: DataFrame, key: str = "prod_id", family: str = FAMILY, qualifier: str = QUALIFIER,
                  column: str = "quantity") -> DataFrame:
    """One row per row key: the named cell's latest version (largest ts), decoded."""
    wanted = cells.where(
        (F.col("family") == F.encode(F.lit(family), "UTF-8")) & (F.col("qualifier") == F.encode(F.lit(qualifier), "UTF-8"))
    )
    latest = wanted.groupBy("row_key").agg(F.max_by("value", "ts").alias("_v"))
    return latest.select(F.decode("row_key", "UTF-8").alias(key), bytes_to_long(F.col("_v")).alias(column))


UPSERT_PRODUCT_TOTALS_SQL = """
WITH n AS (SELECT prod_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity FROM product_orders GROUP BY prod_id)
SELECT prod_id, quantity FROM n
UNION ALL SELECT prod_id, quantity FROM product_totals WHERE prod_id NOT IN (SELECT prod_id FROM n)"""

TOTALS_TO_CELLS_SQL = """
SELECT encode(prod_id) AS row_key, encode('sales') AS family, encode('quantity') AS qualifier,
       unhex(lpad(hex(quantity), 16, '0')) AS value, CAST(0 AS BIGINT) AS ts
FROM product_totals"""
