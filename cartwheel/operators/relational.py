"""Keyed relational building blocks beyond a single DataFrame call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sampling import positional_index


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left", right_name: str = "right") -> DataFrame:
    """One row per key of either input, with the sorted values of each side as a list.

    Both sides are tagged and unioned, then grouped once: a single shuffle,
    and a side without rows gives an empty list, never null.  A null key is
    one group of its own.  Values are wrapped in a struct while collecting so
    that null values survive ``collect_list``.
    """
    tagged = left.select(F.col(key).alias("_k"), F.lit(0).alias("_t"), F.col(left_value).alias("_v")).unionByName(
        right.select(F.col(key).alias("_k"), F.lit(1).alias("_t"), F.col(right_value).alias("_v"))
    )
    grouped = tagged.groupBy("_k").agg(
        F.collect_list(F.when(F.col("_t") == 0, F.struct("_v"))).alias("_l"),
        F.collect_list(F.when(F.col("_t") == 1, F.struct("_v"))).alias("_r"),
    )
    return grouped.select(
        F.col("_k").alias(key),
        F.transform(F.array_sort("_l"), lambda s: s["_v"]).alias(left_name),
        F.transform(F.array_sort("_r"), lambda s: s["_v"]).alias(right_name),
    )


def zip_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair the rows of two tables by their position, however either is partitioned; column names must differ.

    Both are numbered in storage order without leaving their partitions, and
    joined on the number.  Tables of different length raise an error.
    """
    a, b = (positional_index(df).drop("_s", "_n") for df in (left, right))
    sizes = a.count(), b.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"{sizes[0]} and {sizes[1]} rows do not pair up")
    return a.join(b, "_idx").drop("_idx")


def ordered_list(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], name: str) -> DataFrame:
    """Per key, the values in the given order as one list (partial lists merge map-side)."""
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(value).alias("_v")]
    agg = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_l"))
    return agg.select(*keys, F.transform("_l", lambda s: s["_v"]).alias(name))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key, as a partial/final aggregate (no window)."""
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in values if c not in order])).alias("_m"))
    return best.select(*keys, *[F.col("_m")[c].alias(c) for c in values])


def share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Add each row's share of the column total; meant for small grouped tables."""
    from pyspark.sql import Window

    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def salted_count(df: DataFrame, key: str, salts: int = 16, name: str = "n") -> DataFrame:
    """Rows per key, counted first per (key, salt) and then per key.

    Partial aggregation already folds a hot key map-side; the salt also
    spreads the first shuffle of a hot key over ``salts`` reducers, which
    keeps a holistic per-group step bounded as well.
    """
    salt: Column = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts))
    first = df.groupBy(F.col(key), salt.alias("_salt")).agg(F.count(F.lit(1)).alias("_n"))
    return first.groupBy(key).agg(F.sum("_n").cast("bigint").alias(name))
