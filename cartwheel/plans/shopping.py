"""What customers buy together, how long a cart waits for its purchase, who buys what tomorrow, and who comes back."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import top_k, top_k_per_group
from cartwheel.plans.behavior import BUY, CART, FAVOURITE, VALID_ACTIONS_SQL, VIEW, pair_counts, purchases_on, valid_actions
from cartwheel.session import checkpoint, output_dir, use_utc
from cartwheel.sources.tables import read_table

# ---------------------------------------------------------------- products bought together


def bought_together(baskets: DataFrame, k: int = 10, block: int = 500) -> DataFrame:
    """For every product the ``k`` others that most of its customers also have, from distinct rows (user_id, prod_id).

    Each pair is made once, with the smaller id first, and counted before it is
    shuffled.  The products of a customer are dealt into blocks of about
    ``block``, which meet the whole basket one by one, so a very large basket is
    the work of many tasks.
    """
    baskets = checkpoint(baskets)
    blocks = baskets.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = baskets.join(blocks, "user_id")
    left = dealt.select("user_id", F.col("prod_id").alias("a"), F.pmod(F.xxhash64("prod_id"), F.col("blocks")).cast("int").alias("block"))
    right = dealt.select("user_id", F.col("prod_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = left.join(right, ["user_id", "block"]).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("prod_id"), F.col("b").alias("other_prod_id")), F.struct(F.col("b").alias("prod_id"), F.col("a").alias("other_prod_id"))))
    ranked = top_k_per_group(pairs.select(both_ways.alias("p"), "n_both").select("p.*", "n_both"), ["prod_id"], k, [F.desc("n_both"), F.asc("other_prod_id")])
    customers = baskets.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(customers, "prod_id").select("prod_id", F.col("rank").cast("int"), "other_prod_id", "n_both", (F.col("n_both") / F.col("n")).alias("share"))


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Products of the order feed that share customers; orders without a positive quantity do not count."""
    orders = read_table(spark, data_dir, "product_orders").where("quantity > 0")
    return bought_together(orders.select("user_id", "prod_id").distinct(), k)


# ---------------------------------------------------------------- cart to purchase

def cart_purchase_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of cart events per hours until the pair is next bought; null for those that never are.

    Rows are first counted per pair and hour, so only these counts are ordered.
    """
    use_utc(spark)
    hours = valid_actions(spark, data_dir).where(F.col("behavior_type").isin(CART, BUY)).groupBy("user_id", "item_id", "event_hour").agg(
        F.count_if(F.col("behavior_type") == CART).alias("n"), F.max(F.when(F.col("behavior_type") == BUY, F.col("event_hour"))).alias("bought")
    )
    from_now_on = Window.partitionBy("user_id", "item_id").orderBy("event_hour").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    delay = (F.unix_seconds(F.min("bought").over(from_now_on)) - F.unix_seconds("event_hour")) / 3600
    carts = hours.withColumn("delay_hours", delay.cast("bigint")).where("n > 0").groupBy("delay_hours").agg(F.sum("n").alias("n_carts"))
    # one row per delay: a small table
    return carts.select("delay_hours", "n_carts", (F.col("n_carts") / F.sum("n_carts").over(Window.partitionBy())).alias("share"))


# ---------------------------------------------------------------- purchase forecast

_KINDS = {"view": VIEW, "fav": FAVOURITE, "cart": CART, "buy": BUY}
_FEATURES = [f"n_{kind}" for kind in _KINDS] + [f"last_{kind}" for kind in _KINDS]


def pair_features(valid: DataFrame, day: dt.date) -> DataFrame:
    """Logarithms of a pair's action counts before ``day``, and of those on the day just before it."""
    last = valid.where(F.col("event_day") == F.lit(day - dt.timedelta(days=1))).groupBy("user_id", "item_id").agg(
        *[F.count_if(F.col("behavior_type") == code).alias(f"last_{kind}") for kind, code in _KINDS.items()]
    )
    both = pair_counts(valid, day).join(last, ["user_id", "item_id"], "left")
    return both.select("user_id", "item_id", *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in _FEATURES])


def _bought(valid: DataFrame, day: dt.date) -> DataFrame:
    return purchases_on(valid, day).select("user_id", "item_id").distinct().withColumn("bought", F.lit(True))


def next_day_purchases(spark: SparkSession, data_dir: str, day: str | dt.date = "2014-12-18", k: int = 1000, out: str | None = None) -> DataFrame:
    """Learn from the purchases of the day before ``day``, list the ``k`` likeliest ones of ``day``, and check them.

    A logistic regression scores every pair with a history before ``day`` whose
    item is in the catalogue; nothing from ``day`` on has a part in it.  The pairs
    are written as ``user_id,item_id`` text to ``out``/answer, and the numbers of
    candidates and hits to ``out``/report.
    """
    use_utc(spark)
    day = dt.date.fromisoformat(str(day))
    out = out or output_dir(spark, "next_day_purchases")
    valid, pairs = valid_actions(spark, data_dir), ["user_id", "item_id"]
    vector = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    before = day - dt.timedelta(days=1)
    known = pair_features(valid, before).join(_bought(valid, before), pairs, "left").withColumn("label", F.when(F.col("bought"), 1.0).otherwise(0.0))
    known = checkpoint(vector.transform(known).select("features", "label"))
    listed = pair_features(valid, day).join(read_table(spark, data_dir, "catalog_items").select("item_id"), "item_id", "left_semi")
    candidates = vector.transform(listed)
    if known.isEmpty():
        scored = candidates.select(*pairs, F.lit(0.0).alias("score"))
    else:
        model = LogisticRegression(regParam=0.001).fit(known)
        scored = model.transform(candidates).select(*pairs, vector_to_array("probability")[1].alias("score"))
    scored = checkpoint(scored)
    top = top_k(scored, k, [F.desc("score"), F.asc("user_id"), F.asc("item_id")]).join(_bought(valid, day), pairs, "left")
    top = checkpoint(top.select("rank", *pairs, "score", F.coalesce("bought", F.lit(False)).alias("bought")))
    top.orderBy("rank").select(*pairs).write.csv(f"{out}/answer")
    top.agg(F.count_if("bought").alias("hits")).withColumn("candidates", F.lit(scored.count())).write.json(f"{out}/report")
    return top


# ---------------------------------------------------------------- retention


def retention_of(valid: DataFrame) -> DataFrame:
    """Per day of first activity and days later: how many users of that day are active again.

    A user is reduced to a set of days before the shuffle, so it is as small as
    the calendar however much a user does.  Rows without a user are not counted.
    """
    users = valid.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("event_day").alias("cohort_day"), F.collect_set("event_day").alias("days"))
    later = F.transform("days", lambda day: F.date_diff(day, F.col("cohort_day")))
    active = users.select("cohort_day", F.explode(later).alias("days_later")).groupBy("cohort_day", "days_later").agg(F.count(F.lit(1)).alias("n_active"))
    # everyone is active on the first day; the window holds one row per day of the calendar
    size = F.max(F.when(F.col("days_later") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("n_active") / F.col("cohort_size"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return retention_of(valid_actions(spark, data_dir))


USER_RETENTION_SQL = "WITH" + VALID_ACTIONS_SQL + """,
d AS (SELECT DISTINCT user_id, event_day FROM valid),
f AS (SELECT user_id, min(event_day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(event_day - cohort_day AS INTEGER) AS days_later, count(*) AS n_active, cohort_size, count(*) / cohort_size AS share
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, days_later, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, prod_id FROM product_orders WHERE quantity > 0),
p AS (SELECT x.prod_id, y.prod_id AS other_prod_id, count(*) AS n_both FROM b x JOIN b y ON x.user_id = y.user_id AND x.prod_id <> y.prod_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY prod_id ORDER BY n_both DESC, other_prod_id) AS INTEGER) AS rank FROM p)
SELECT r.prod_id, rank, other_prod_id, n_both, n_both / c.n AS share
FROM r JOIN (SELECT prod_id, count(*) AS n FROM b GROUP BY prod_id) c ON c.prod_id = r.prod_id WHERE rank <= 10"""

CART_PURCHASE_DELAY_SQL = "WITH" + VALID_ACTIONS_SQL + """,
c AS (SELECT (SELECT min(epoch(b.event_hour)) FROM valid b WHERE b.behavior_type = 4 AND b.user_id = a.user_id AND b.item_id = a.item_id
              AND b.event_hour >= a.event_hour) - epoch(a.event_hour) AS s FROM valid a WHERE a.behavior_type = 3)
SELECT CAST(s / 3600 AS BIGINT) AS delay_hours, count(*) AS n_carts, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY delay_hours"""
