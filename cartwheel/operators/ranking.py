"""Ordering, ranking and top-k without funnelling a table through one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single
partition.  ``row_index`` numbers a table of any size instead: a range
shuffle sorts it across many partitions, each row learns its position inside
its partition, and a tiny table of per-partition counts supplies the offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def row_index(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in the given total order.

    The order should be total (end with unique key columns) for the numbers
    to be repeatable.  The sorted table is checkpointed once so that the
    positions and the per-partition counts come from the same rows.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = checkpoint(sorted_df)
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: small by construction, so the window and the broadcast are cheap
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        sorted_df.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + pos + F.lit(1))
        .drop("_part", "_off", "_mid")
    )


def with_numbers(df: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` by their numbers from ``dense_ids``; rows with other ids go."""
    named = numbers.select(F.col("id").alias(column), F.col("number").alias("_number"))
    return df.join(named, column).withColumn(column, F.col("_number")).select(*df.columns)


def with_ids(df: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """Replace numbers made by ``dense_ids`` by the ids that they stand for."""
    named = numbers.select(F.col("number").alias(column), F.col("id").alias("_id"))
    return df.join(named, column).withColumn(column, F.col("_id")).select(*df.columns)


def dense_ids(df: DataFrame, *columns: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace ids of any size by 32-bit numbers 0, 1, ... in the same order, as factor models need them.

    Also returns, per column, the table of each ``id`` and its ``number``.  Rows
    without an id go.
    """
    numbers = {}
    for column in columns:
        ids = row_index(df.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct(), [F.asc("id")], "number")
        numbers[column] = checkpoint(ids.withColumn("number", (F.col("number") - 1).cast("int")))
    for column in columns:
        df = with_numbers(df, column, numbers[column])
    return df, numbers


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only ``k`` rows per partition ever move; numbering those k rows in one
    window is then cheap.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group; Spark plans a group-limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
