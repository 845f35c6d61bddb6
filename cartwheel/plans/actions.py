"""Profiles, lookups and samples of the raw behaviour log.

These jobs answer quick questions about the log itself: how actions and
users are distributed, what one user did, and repeatable random samples.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.relational import latest_per_key, ordered_list, salted_count, share_of_total
from cartwheel.operators.sampling import (
    draw_with_replacement,
    sample_by_key_with_replacement,
    sample_fraction,
    take_sample,
)
from cartwheel.plans.behavior import BUY, RAW_COLUMNS, VALID_ACTIONS_SQL, valid_actions
from cartwheel.session import output_dir, use_utc
from cartwheel.sources.tables import read_table

DEFAULT_FRACTIONS = {1: 0.1, 2: 0.5, 3: 0.5, 4: 0.5}


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per action code (null is a code of its own) and each code's share."""
    counts = read_table(spark, data_dir, "user_actions").groupBy("behavior_type").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n")


def skewed_user_counts(spark: SparkSession, data_dir: str, salts: int = 16) -> DataFrame:
    """Rows per user.  One user holds a large share of the log, so the count is salted."""
    return salted_count(read_table(spark, data_dir, "user_actions"), "user_id", salts)


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.1) -> DataFrame:
    """A HyperLogLog++ estimate of distinct users next to the exact number."""
    ua = read_table(spark, data_dir, "user_actions")
    # apart, since in one aggregate every distinct user would carry a sketch through the shuffle
    estimate = ua.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("estimate"))
    return estimate.crossJoin(ua.agg(F.count_distinct("user_id").cast("bigint").alias("exact")))


def last_action_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid action (event hour, then arrival, item and code break ties)."""
    use_utc(spark)
    return latest_per_key(
        valid_actions(spark, data_dir), ["user_id"],
        ["event_hour", "received_at", "item_id", "behavior_type"], ["item_id", "behavior_type", "event_hour"],
    )


def user_item_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's items in action order as one list, with its length."""
    use_utc(spark)
    paths = ordered_list(
        valid_actions(spark, data_dir), ["user_id"], "item_id", ["event_hour", "received_at", "item_id", "behavior_type"],
        "items",
    )
    return paths.withColumn("n", F.size("items").cast("bigint"))


def lookup_user_actions(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Every raw row of one user; by default the user with the most rows (ties: smallest id)."""
    ua = read_table(spark, data_dir, "user_actions")
    if user_id is not None:
        return ua.where(F.col("user_id") == F.lit(user_id))
    busiest = (
        ua.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(1).select("user_id")
    )
    return ua.join(F.broadcast(busiest), "user_id", "left_semi").select(*RAW_COLUMNS)


def bought_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items both bought and listed, each once (a set intersection)."""
    use_utc(spark)
    bought = valid_actions(spark, data_dir).where(F.col("behavior_type") == BUY).select("item_id")
    return bought.intersect(read_table(spark, data_dir, "catalog_items").select("item_id"))


def sample_actions_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, with_replacement: bool = False, seed: int = 42
) -> DataFrame:
    return sample_fraction(read_table(spark, data_dir, "user_actions"), fraction, with_replacement, seed)


def sample_actions_exact(
    spark: SparkSession, data_dir: str, n: int = 1000, with_replacement: bool = False, seed: int = 42
) -> DataFrame:
    """Exactly n rows: the n smallest random keys, or n uniform draws with replacement."""
    ua = read_table(spark, data_dir, "user_actions")
    if not with_replacement:
        return take_sample(ua, n, seed)
    return draw_with_replacement(ua, n, None, seed).select(*RAW_COLUMNS)


def stratified_sample_by_action(
    spark: SparkSession, data_dir: str, fractions: Mapping = DEFAULT_FRACTIONS, seed: int = 42
) -> DataFrame:
    """Valid rows drawn with replacement, a Poisson number of times at their code's rate."""
    use_utc(spark)
    rows = valid_actions(spark, data_dir).select("user_id", "item_id", "behavior_type", "item_category", "event_hour")
    return sample_by_key_with_replacement(rows, "behavior_type", fractions, seed)


def stratified_sample_exact(
    spark: SparkSession, data_dir: str, fractions: Mapping = DEFAULT_FRACTIONS, seed: int = 42,
    out: str | None = None,
) -> DataFrame:
    """Exactly ceil(f * n) rows per code, with replacement; shares of all valid and of all drawn rows.

    A code without a fraction has its row, with nothing drawn.  The drawn rows
    are written as a side output.
    """
    use_utc(spark)
    out = out or output_dir(spark, "stratified_sample_exact")
    rows = valid_actions(spark, data_dir).select("user_id", "item_id", "behavior_type", "item_category", "event_hour")
    n_input = {r["behavior_type"]: r["n"] for r in rows.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: math.ceil(fractions.get(c, 0) * n) for c, n in n_input.items()}
    draw_with_replacement(rows, sizes, "behavior_type", seed).write.mode("overwrite").parquet(out)
    drawn = spark.read.parquet(out)
    per_code = drawn.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("n_sample"))
    inputs = rows.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("n_input"))
    summary = inputs.join(per_code, "behavior_type", "left").fillna(0, ["n_sample"])
    summary = share_of_total(summary, "n_input", "share_input")
    summary = share_of_total(summary, "n_sample", "share_sample")
    return summary.select(
        "behavior_type", F.col("n_input").cast("bigint"), F.col("n_sample").cast("bigint"), "share_input", "share_sample"
    )


ACTION_MIX_SQL = """
SELECT behavior_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM user_actions GROUP BY behavior_type"""

SKEWED_USER_COUNTS_SQL = "SELECT user_id, count(*) AS n FROM user_actions GROUP BY user_id"

LAST_ACTION_PER_USER_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT user_id, m.item_id, m.behavior_type, m.event_hour FROM (
  SELECT user_id, max({'event_hour': event_hour, 'received_at': received_at, 'item_id': item_id,
                       'behavior_type': behavior_type}) AS m
  FROM valid GROUP BY user_id)"""

USER_ITEM_PATH_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT user_id, list(item_id ORDER BY event_hour, received_at, item_id, behavior_type) AS items, count(*) AS n
FROM valid GROUP BY user_id"""

LOOKUP_USER_ACTIONS_SQL = """
SELECT * FROM user_actions WHERE user_id = (
  SELECT user_id FROM user_actions GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""

BOUGHT_CATALOG_ITEMS_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT DISTINCT item_id FROM valid WHERE behavior_type = 4 AND item_id IN (SELECT item_id FROM catalog_items)"""
