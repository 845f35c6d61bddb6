"""Shopping-behaviour analytics over the raw action log.

The log holds one row per user action: 1 view, 2 favourite, 3 add-to-cart,
4 purchase.  Rows are validated once (``validate_actions``); every later step
works on the typed valid rows.  All counting is a grouped aggregate with a
map-side partial step, so a hot user or item is pre-aggregated before any
shuffle, and no step collects a group in one place.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import hour_text, parse_event_hour
from cartwheel.operators.ranking import row_index, top_k
from cartwheel.session import output_dir, use_utc
from cartwheel.sources.tables import read_table

VIEW, FAVOURITE, CART, BUY = 1, 2, 3, 4
# weights of the interest score in tenths: 0.1 per view, 0.2 per favourite, 0.5 per cart, -5 per purchase
SCORE_TENTHS = {VIEW: 1, FAVOURITE: 2, CART: 5, BUY: -50}

VALID_COLUMNS = [
    "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "event_hour", "event_day", "received_at",
]
RAW_COLUMNS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time", "received_at"]


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# ---------------------------------------------------------------- validation

def with_validity(raw: DataFrame) -> DataFrame:
    """Add ``event_hour``, ``event_day`` and a boolean ``_valid`` to raw log rows."""
    hour = parse_event_hour(F.col("time"))
    return (
        raw.withColumn("event_hour", hour)
        .withColumn("event_day", F.to_date("event_hour"))
        .withColumn(
            "_valid",
            F.coalesce(F.col("behavior_type").isin(VIEW, FAVOURITE, CART, BUY) & F.col("event_hour").isNotNull(), F.lit(False)),
        )
    )


def validate_actions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw log rows into typed valid rows and unchanged quarantined rows.

    A row is valid when its action code is 1-4 and its time text is a real
    date and hour.  Valid plus quarantined rows are the input bag.
    """
    flagged = with_validity(raw)
    valid = flagged.where("_valid").select(*VALID_COLUMNS)
    quarantine = flagged.where(~F.col("_valid")).select(*raw.columns)
    return valid, quarantine


def valid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_actions(read_table(spark, data_dir, "user_actions"))[0]


def clean_user_actions(spark: SparkSession, data_dir: str, out: str | None = None, report: dict | None = None) -> DataFrame:
    """Validate the log, write quarantined rows unchanged and report both counts."""
    use_utc(spark)
    out = out or output_dir(spark, "clean_user_actions")
    raw = read_table(spark, data_dir, "user_actions")
    valid, quarantine = validate_actions(raw)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    if report is not None:
        report["quarantined"] = spark.read.parquet(f"{out}/quarantine").count()
        report["valid"] = spark.read.parquet(f"{out}/valid").count()
    return spark.read.parquet(f"{out}/valid").select(*VALID_COLUMNS)


def ingest_user_actions(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    database: str = "cartwheel",
    report: dict | None = None,
) -> DataFrame:
    """Add the valid rows of one feed to a managed catalog table partitioned by feed and event day.

    A feed is a source folder.  Running the job again replaces what that feed
    wrote before and leaves all other feeds alone, also where they share a
    day.  Invalid rows go unchanged to a quarantine table.  Without a name the
    table belongs to this application, as its catalog may end with it.
    """
    use_utc(spark)
    feed = data_dir.rstrip("/")
    table = table or "user_actions_" + hashlib.sha1(f"{spark.sparkContext.applicationId} {feed}".encode()).hexdigest()[:12]
    target = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {target} (
            user_id BIGINT, item_id BIGINT, behavior_type INT, user_geohash STRING, item_category BIGINT,
            event_hour TIMESTAMP, received_at TIMESTAMP, feed STRING, event_day DATE)
        USING parquet PARTITIONED BY (feed, event_day)"""
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {target}_quarantine (
            user_id BIGINT, item_id BIGINT, behavior_type INT, user_geohash STRING, item_category BIGINT,
            time STRING, received_at TIMESTAMP, feed STRING)
        USING parquet PARTITIONED BY (feed)"""
    )
    valid, quarantine = validate_actions(read_table(spark, data_dir, "user_actions"))
    name = feed.replace("\\", "\\\\").replace("'", "\\'")
    for rows, into, days in ((valid, target, ", event_day"), (quarantine, f"{target}_quarantine", "")):
        columns = [c for c in spark.table(into).columns if c != "feed"]
        spark.sql(f"INSERT OVERWRITE TABLE {into} PARTITION (feed = '{name}'{days}) SELECT * FROM {{rows}}", rows=rows.select(*columns))
    if report is not None:
        report["quarantined"] = spark.table(f"{target}_quarantine").where(F.col("feed") == feed).count()
    return spark.table(target).select(*VALID_COLUMNS)


# ---------------------------------------------------------------- slices

def slice_days(valid: DataFrame, days: Sequence, exclude: bool = False) -> DataFrame:
    """Valid rows on the given days, or on every other day; time as normalized text."""
    wanted = [F.lit(_day(d)) for d in days]
    cond = F.col("event_day").isin(*wanted)
    return valid.where(~cond if exclude else cond).select(
        "user_id", "item_id", "behavior_type", "user_geohash", "item_category",
        hour_text(F.col("event_hour")).alias("time"), "event_day",
    )


def actions_by_day(
    spark: SparkSession, data_dir: str, days: Sequence = ("2014-12-17", "2014-12-18"), exclude: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Write a slice of the log, one folder per event day (partition pruning for later reads)."""
    use_utc(spark)
    out = out or output_dir(spark, "actions_by_day")
    slice_days(valid_actions(spark, data_dir), days, exclude).write.mode("overwrite").partitionBy("event_day").parquet(out)
    return spark.read.parquet(out).select(
        "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time", "event_day"
    )


def purchases_on(valid: DataFrame, day) -> DataFrame:
    return valid.where((F.col("behavior_type") == BUY) & (F.col("event_day") == F.lit(_day(day))))


def purchases_on_day(spark: SparkSession, data_dir: str, day="2014-12-18", out: str | None = None) -> DataFrame:
    """All purchases of one day, written as one output folder."""
    use_utc(spark)
    out = out or output_dir(spark, "purchases_on_day")
    purchases_on(valid_actions(spark, data_dir), day).select(
        "user_id", "item_id", "item_category", hour_text(F.col("event_hour")).alias("time")
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- pair counts and scores

def _count(code: int) -> Column:
    return F.count_if(F.col("behavior_type") == code).cast("bigint")


def pair_counts(valid: DataFrame, before=None, *more: Column) -> DataFrame:
    """Views, favourites, carts and buys per (user, item), dropping pairs with one view and nothing else.

    The pair's category is the one of its latest row (by event hour, then
    arrival, then the larger category).  Rows without an action code count
    only in the aggregates ``more``.
    """
    if before is not None:
        valid = valid.where(F.col("event_day") < F.lit(_day(before)))
    counts = valid.groupBy("user_id", "item_id").agg(
        _count(VIEW).alias("n_view"),
        _count(FAVOURITE).alias("n_fav"),
        _count(CART).alias("n_cart"),
        _count(BUY).alias("n_buy"),
        F.max_by("item_category", F.when(F.col("behavior_type").isNotNull(), F.struct("event_hour", "received_at", "item_category"))).alias("item_category"),
        *more,
    )
    return counts.where(~((F.col("n_view") <= 1) & (F.col("n_fav") + F.col("n_cart") + F.col("n_buy") == 0)))


def score_tenths() -> Column:
    """The interest score in integer tenths, so that equal scores tie exactly."""
    return (
        F.col("n_view") * SCORE_TENTHS[VIEW] + F.col("n_fav") * SCORE_TENTHS[FAVOURITE]
        + F.col("n_cart") * SCORE_TENTHS[CART] + F.col("n_buy") * SCORE_TENTHS[BUY]
    ).cast("bigint")


def score_order() -> list[Column]:
    """Best score first, then user and item ascending: a total, numeric order."""
    return [F.col("score_tenths").desc(), F.col("user_id").asc(), F.col("item_id").asc()]


def scored_pairs(counts: DataFrame) -> DataFrame:
    return counts.select("user_id", "item_id", score_tenths().alias("score_tenths"))


def user_item_behavior_set(spark: SparkSession, data_dir: str, before=None) -> DataFrame:
    use_utc(spark)
    return pair_counts(valid_actions(spark, data_dir), before).select(
        "user_id", "item_id", "n_view", "n_fav", "n_cart", "n_buy", "item_category"
    )


def interest_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score every kept pair, number them best first and write them as sorted text."""
    use_utc(spark)
    out = out or output_dir(spark, "interest_scores")
    scored = scored_pairs(pair_counts(valid_actions(spark, data_dir)))
    ranked = row_index(scored, score_order(), "rank").withColumn("score", F.col("score_tenths") / 10.0)
    ranked = ranked.select("user_id", "item_id", "score_tenths", "score", "rank")
    ranked.write.mode("overwrite").csv(out)  # the rows are in the order of their rank already
    return ranked


def catalogue_candidates(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scored pairs whose item is listed; a semi-join, so repeated listings add nothing."""
    return scored.join(catalog.select("item_id"), "item_id", "left_semi")


def top_candidate_pairs(valid: DataFrame, catalog: DataFrame, k: int = 1000, before=None) -> DataFrame:
    cands = catalogue_candidates(scored_pairs(pair_counts(valid, before)), catalog)
    return top_k(cands, k, score_order()).select("rank", "user_id", "item_id", "score_tenths")


def top_candidates(spark: SparkSession, data_dir: str, k: int = 1000, out: str | None = None) -> DataFrame:
    """The k best-scoring catalogue pairs, from the raw log to a written answer.

    Flow: scan (pruned to six columns) -> validate -> partial and final count
    per pair -> semi-join with the catalogue -> per-partition top-k -> rank.
    The answer is written as ``user_id,item_id`` text and read back.
    """
    use_utc(spark)
    out = out or output_dir(spark, "top_candidates")
    catalog = read_table(spark, data_dir, "catalog_items")
    answer = top_candidate_pairs(valid_actions(spark, data_dir), catalog, k)
    answer.write.mode("overwrite").parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    ranked.orderBy("rank").select("user_id", "item_id").write.mode("overwrite").csv(f"{out}/answer")
    return ranked.select("rank", "user_id", "item_id", "score_tenths")


def backtest_candidates(
    spark: SparkSession, data_dir: str, target_day="2014-12-18", k: int = 1000, report: dict | None = None
) -> DataFrame:
    """Which of the top-k candidates built before the target day were bought on it."""
    use_utc(spark)
    valid = valid_actions(spark, data_dir)
    catalog = read_table(spark, data_dir, "catalog_items")
    cands = catalogue_candidates(scored_pairs(pair_counts(valid, target_day)), catalog)
    top = top_k(cands, k, score_order())
    bought = purchases_on(valid, target_day).select("user_id", "item_id")
    hits = top.join(bought, ["user_id", "item_id"], "left_semi").select("user_id", "item_id", "rank", "score_tenths")
    if report is not None:
        report["hits"] = hits.count()
        report["catalogue_candidates"] = cands.count()
    return hits


# ---------------------------------------------------------------- carts and conversion

def abandoned_cart_rows(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cart rows on listed items with no purchase of the pair at or after the cart hour.

    The inequality anti-join becomes an equi-join: a purchase at or after
    the cart exists exactly when the pair's latest purchase hour is at or
    after it, and that latest hour is one row per pair.
    """
    carts = valid.where(F.col("behavior_type") == CART).join(catalog.select("item_id"), "item_id", "left_semi")
    last_buy = (
        valid.where(F.col("behavior_type") == BUY).groupBy("user_id", "item_id").agg(F.max("event_hour").alias("_last_buy"))
    )
    return (
        carts.join(last_buy, ["user_id", "item_id"], "left")
        .where(F.col("_last_buy").isNull() | (F.col("_last_buy") < F.col("event_hour")))
        .select("user_id", "item_id", F.col("event_hour").alias("cart_hour"))
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return abandoned_cart_rows(valid_actions(spark, data_dir), read_table(spark, data_dir, "catalog_items"))


def first_unbought_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the earliest carted listed item the user never bought (ties: smallest item)."""
    use_utc(spark)
    valid = valid_actions(spark, data_dir)
    catalog = read_table(spark, data_dir, "catalog_items").select("item_id")
    bought = valid.where(F.col("behavior_type") == BUY).select("user_id", "item_id")
    carts = (
        valid.where(F.col("behavior_type") == CART)
        .join(catalog, "item_id", "left_semi")
        .join(bought, ["user_id", "item_id"], "left_anti")
    )
    first = carts.groupBy("user_id").agg(F.min(F.struct("event_hour", "item_id")).alias("_f"))
    return first.select("user_id", F.col("_f.item_id").alias("item_id"), F.col("_f.event_hour").alias("first_cart_hour"))


def user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per cart event for each user; 0 when the user has no carts."""
    use_utc(spark)
    g = valid_actions(spark, data_dir).groupBy("user_id").agg(_count(CART).alias("n_cart"), _count(BUY).alias("n_buy"))
    return g.withColumn("ratio", F.coalesce(F.try_divide(F.col("n_buy").cast("double"), F.col("n_cart")), F.lit(0.0)))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per cart event for each item category; null when it has no carts."""
    use_utc(spark)
    g = valid_actions(spark, data_dir).groupBy("item_category").agg(_count(CART).alias("n_cart"), _count(BUY).alias("n_buy"))
    return g.withColumn("ratio", F.try_divide(F.col("n_buy").cast("double"), F.col("n_cart")))


# ---------------------------------------------------------------- training data

def labelled_pairs(valid: DataFrame, target_day="2014-12-17") -> DataFrame:
    """History counts before the target day, labelled 1 when the pair was bought on it.

    One pass over the log: purchases of the target day take part without their
    action code, so that they make the label and nothing else.
    """
    day = F.lit(_day(target_day))
    past = F.col("event_day") < day
    rows = valid.where(past | ((F.col("event_day") == day) & (F.col("behavior_type") == BUY)))
    label = F.max(F.when(F.col("behavior_type").isNull(), 1).otherwise(0)).alias("label")
    return pair_counts(rows.withColumn("behavior_type", F.when(past, F.col("behavior_type"))), None, label).select(
        "user_id", "item_id", "n_view", "n_fav", "n_cart", "n_buy", "item_category", "label"
    )


def purchase_training_set(
    spark: SparkSession, data_dir: str, target_day="2014-12-17", out: str | None = None, report: dict | None = None
) -> DataFrame:
    use_utc(spark)
    out = out or output_dir(spark, "purchase_training_set")
    labelled_pairs(valid_actions(spark, data_dir), target_day).write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    if report is not None:
        report["positives"] = result.where("label = 1").count()
    return result


def ranking_areas(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact areas under the ROC and precision-recall curves, in one row.

    Rows are first reduced to one row per distinct score (positives and
    negatives), so only that small table is ordered.  ROC counts a tie as
    one half.  PR joins (recall, precision) at each score threshold from the
    top with the trapezoid rule, starting at recall 0 with the first precision.
    """
    from pyspark.sql import Window

    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("neg"),
    )
    desc = Window.orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = per_score.select(
        "s", "pos", "neg",
        F.sum("pos").over(desc).alias("tp"),
        F.sum("neg").over(desc).alias("fp"),
        F.sum("pos").over(totals).alias("P"),
        F.sum("neg").over(totals).alias("N"),
    )
    lagw = Window.orderBy(F.col("s").desc())
    pts = cum.select(
        "*",
        F.try_divide("tp", "P").alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
    pts = pts.select(
        "*",
        F.coalesce(F.lag("recall").over(lagw), F.lit(0.0)).alias("prev_recall"),
        F.coalesce(F.lag("precision").over(lagw), F.col("precision")).alias("prev_precision"),
    )
    return pts.agg(
        F.when(
            (F.first("P") > 0) & (F.first("N") > 0),
            F.sum(F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") / 2.0)) / (F.first("P") * F.first("N")),
        ).alias("area_under_roc"),
        F.when(
            (F.first("P") > 0) & (F.first("N") > 0),
            F.sum((F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2.0),
        ).alias("area_under_pr"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def purchase_score_auc(spark: SparkSession, data_dir: str, target_day="2014-12-17") -> DataFrame:
    """How well the interest score ranks the next day's purchases."""
    use_utc(spark)
    labelled = labelled_pairs(valid_actions(spark, data_dir), target_day)
    return ranking_areas(labelled.select(score_tenths().alias("score"), "label"))


def behavior_ratings_of(valid: DataFrame) -> DataFrame:
    """The strongest action of each pair as a rating, and its first arrival as a split key."""
    return valid.groupBy("user_id", "item_id").agg(
        F.max("behavior_type").cast("double").alias("rating"),
        F.min(F.unix_seconds("received_at")).alias("split_key"),
    )


def behavior_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return behavior_ratings_of(valid_actions(spark, data_dir))


# ---------------------------------------------------------------- plain-SQL statements of the results

VALID_ACTIONS_SQL = r"""
valid AS (
  SELECT user_id, item_id, behavior_type, user_geohash, item_category, event_hour,
         CAST(event_hour AS DATE) AS event_day, received_at
  FROM (
    SELECT *, try_strptime(
             regexp_extract(time, '^\s*(\d{4}-\d{2}-\d{2}) (\d{1,2})\s*$', 1) || ' ' ||
             lpad(regexp_extract(time, '^\s*(\d{4}-\d{2}-\d{2}) (\d{1,2})\s*$', 2), 2, '0'),
             '%Y-%m-%d %H') AS event_hour
    FROM user_actions) r
  WHERE behavior_type IN (1, 2, 3, 4) AND event_hour IS NOT NULL)
"""

PAIR_COUNTS_SQL = r"""
counts AS (
  SELECT user_id, item_id,
         count(*) FILTER (WHERE behavior_type = 1) AS n_view,
         count(*) FILTER (WHERE behavior_type = 2) AS n_fav,
         count(*) FILTER (WHERE behavior_type = 3) AS n_cart,
         count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
         arg_max(item_category, (event_hour, received_at, item_category)) AS item_category
  FROM valid {where}
  GROUP BY user_id, item_id
  HAVING NOT (count(*) FILTER (WHERE behavior_type = 1) <= 1 AND count(*) FILTER (WHERE behavior_type <> 1) = 0))
"""

CLEAN_USER_ACTIONS_SQL = "WITH" + VALID_ACTIONS_SQL + "SELECT * FROM valid"

USER_ITEM_BEHAVIOR_SET_SQL = (
    "WITH" + VALID_ACTIONS_SQL + "," + PAIR_COUNTS_SQL.format(where="")
    + "SELECT user_id, item_id, n_view, n_fav, n_cart, n_buy, item_category FROM counts"
)

INTEREST_SCORES_SQL = (
    "WITH" + VALID_ACTIONS_SQL + "," + PAIR_COUNTS_SQL.format(where="")
    + """, s AS (SELECT user_id, item_id, n_view + 2 * n_fav + 5 * n_cart - 50 * n_buy AS score_tenths FROM counts)
SELECT user_id, item_id, score_tenths, score_tenths / 10.0 AS score,
       row_number() OVER (ORDER BY score_tenths DESC, user_id, item_id) AS rank
FROM s"""
)

TOP_CANDIDATES_SQL = (
    "WITH" + VALID_ACTIONS_SQL + "," + PAIR_COUNTS_SQL.format(where="")
    + """, s AS (SELECT user_id, item_id, n_view + 2 * n_fav + 5 * n_cart - 50 * n_buy AS score_tenths FROM counts
           WHERE item_id IN (SELECT item_id FROM catalog_items))
SELECT row_number() OVER (ORDER BY score_tenths DESC, user_id, item_id) AS rank, user_id, item_id, score_tenths
FROM s ORDER BY score_tenths DESC, user_id, item_id LIMIT 1000"""
)

BACKTEST_CANDIDATES_SQL = (
    "WITH" + VALID_ACTIONS_SQL + "," + PAIR_COUNTS_SQL.format(where="WHERE event_day < DATE '2014-12-18'")
    + """, s AS (SELECT user_id, item_id, n_view + 2 * n_fav + 5 * n_cart - 50 * n_buy AS score_tenths FROM counts
           WHERE item_id IN (SELECT item_id FROM catalog_items)),
top AS (SELECT row_number() OVER (ORDER BY score_tenths DESC, user_id, item_id) AS rank, user_id, item_id, score_tenths
        FROM s ORDER BY score_tenths DESC, user_id, item_id LIMIT 1000)
SELECT user_id, item_id, rank, score_tenths FROM top
WHERE (user_id, item_id) IN (SELECT user_id, item_id FROM valid WHERE behavior_type = 4 AND event_day = DATE '2014-12-18')"""
)

PURCHASES_ON_DAY_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT user_id, item_id, item_category, strftime(event_hour, '%Y-%m-%d %H') AS time
FROM valid WHERE behavior_type = 4 AND event_day = DATE '2014-12-18'"""

ACTIONS_BY_DAY_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, strftime(event_hour, '%Y-%m-%d %H') AS time, event_day
FROM valid WHERE event_day IN (DATE '2014-12-17', DATE '2014-12-18')"""

ABANDONED_CARTS_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT c.user_id, c.item_id, c.event_hour AS cart_hour
FROM valid c
WHERE c.behavior_type = 3 AND c.item_id IN (SELECT item_id FROM catalog_items)
  AND NOT EXISTS (SELECT 1 FROM valid b WHERE b.behavior_type = 4 AND b.user_id = c.user_id
                  AND b.item_id = c.item_id AND b.event_hour >= c.event_hour)"""

FIRST_UNBOUGHT_CART_SQL = "WITH" + VALID_ACTIONS_SQL + """,
c AS (SELECT user_id, item_id, event_hour FROM valid c
      WHERE behavior_type = 3 AND item_id IN (SELECT item_id FROM catalog_items)
        AND NOT EXISTS (SELECT 1 FROM valid b WHERE b.behavior_type = 4 AND b.user_id = c.user_id AND b.item_id = c.item_id))
SELECT user_id, arg_min(item_id, (event_hour, item_id)) AS item_id, min(event_hour) AS first_cart_hour
FROM c GROUP BY user_id"""

USER_CONVERSION_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT user_id, count(*) FILTER (WHERE behavior_type = 3) AS n_cart, count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
       coalesce(CAST(count(*) FILTER (WHERE behavior_type = 4) AS DOUBLE) / nullif(count(*) FILTER (WHERE behavior_type = 3), 0), 0.0) AS ratio
FROM valid GROUP BY user_id"""

CATEGORY_CONVERSION_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT item_category, count(*) FILTER (WHERE behavior_type = 3) AS n_cart, count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
       CAST(count(*) FILTER (WHERE behavior_type = 4) AS DOUBLE) / nullif(count(*) FILTER (WHERE behavior_type = 3), 0) AS ratio
FROM valid GROUP BY item_category"""

PURCHASE_TRAINING_SET_SQL = (
    "WITH" + VALID_ACTIONS_SQL + "," + PAIR_COUNTS_SQL.format(where="WHERE event_day < DATE '2014-12-17'")
    + """
SELECT c.user_id, c.item_id, n_view, n_fav, n_cart, n_buy, item_category,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM valid b WHERE b.behavior_type = 4 AND b.event_day = DATE '2014-12-17'
                              AND b.user_id = c.user_id AND b.item_id = c.item_id) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM counts c"""
)

BEHAVIOR_RATINGS_SQL = "WITH" + VALID_ACTIONS_SQL + """
SELECT user_id, item_id, CAST(max(behavior_type) AS DOUBLE) AS rating, CAST(floor(min(epoch(received_at))) AS BIGINT) AS split_key
FROM valid GROUP BY user_id, item_id"""
