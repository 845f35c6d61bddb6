"""Page views of the web-traffic table: by registered user, by url, cut into visits, and how far visits get."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.relational import cogroup
from cartwheel.session import checkpoint, use_utc
from cartwheel.sources.tables import read_table


def user_views_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id of either table: the urls viewed and the registered names, each sorted."""
    views = read_table(spark, data_dir, "web_views")
    users = read_table(spark, data_dir, "site_users")
    return cogroup(views, users, "user_id", "url", "user_name", "urls", "names")


def user_url_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered user against every viewed url, with the view count (zero included).

    The answer is a full user-by-url grid by definition, so its size is the
    product of the two.  The grid is built from the two distinct key lists
    and the counts are one aggregate of the views joined onto it.
    """
    views = read_table(spark, data_dir, "web_views")
    users = read_table(spark, data_dir, "site_users").select("user_id").distinct()
    urls = views.where(F.col("url").isNotNull()).select("url").distinct()
    counts = views.groupBy("user_id", "url").agg(F.count(F.lit(1)).alias("views"))
    grid = users.crossJoin(urls)
    return grid.join(counts, ["user_id", "url"], "left").select(
        "user_id", "url", F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views")
    )


USER_VIEWS_COGROUP_SQL = """
WITH keys AS (SELECT user_id FROM web_views UNION SELECT user_id FROM site_users)
SELECT k.user_id,
       coalesce((SELECT list(url ORDER BY url) FROM web_views v WHERE v.user_id IS NOT DISTINCT FROM k.user_id), []) AS urls,
       coalesce((SELECT list(user_name ORDER BY user_name) FROM site_users s WHERE s.user_id IS NOT DISTINCT FROM k.user_id), [])
         AS names
FROM keys k"""

USER_URL_GRID_SQL = """
SELECT u.user_id, p.url, (SELECT count(*) FROM web_views v WHERE v.user_id = u.user_id AND v.url = p.url) AS views
FROM (SELECT DISTINCT user_id FROM site_users) u, (SELECT DISTINCT url FROM web_views WHERE url IS NOT NULL) p"""


def _with_start(slots: DataFrame, gap: int) -> DataFrame:
    """Add to each slot of a user (user_id, slot, first, last) the ``start`` of the visit that it belongs to."""
    in_time = Window.partitionBy("user_id").orderBy("slot")
    new = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    return slots.withColumn("start", F.when(new, F.col("first"))).withColumn("start", F.last("start", ignorenulls=True).over(in_time))


def visits_of(views: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Cut each user's views into visits that more than ``gap_seconds`` of silence separate.

    Views whose time falls into the same slot of ``gap_seconds`` always belong
    together.  So a user's views are first reduced to one row per slot, in any
    number of tasks, and only these few rows are put in order.
    """
    at = F.unix_micros("view_time")
    gap = gap_seconds * 1_000_000
    urls = checkpoint(
        views.groupBy("user_id", F.floor(at / gap).alias("slot"), "url").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
    )
    # of several urls at the same time, the smallest
    ends = F.min(F.struct("first", "url")).alias("entry"), F.min(F.struct(-F.col("last"), "url")).alias("exit")
    slots = _with_start(urls.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")), gap)
    starts = slots.select(F.col("user_id").alias("_user"), F.col("slot").alias("_slot"), "start")
    visits = urls.join(starts, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("slot") == F.col("_slot")))
    per_url = visits.groupBy("user_id", "start", "url").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    return per_url.groupBy("user_id", "start").agg(F.max("last").alias("end"), F.sum("n").alias("n_views"), F.count("url").alias("n_urls"), *ends).select(
        "user_id", F.timestamp_micros("start").alias("visit_start"), F.timestamp_micros("end").alias("visit_end"), "n_views", "n_urls",
        F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"),
    )


def web_visits(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    use_utc(spark)
    return visits_of(read_table(spark, data_dir, "web_views"), gap_seconds)


def funnel_of(views: DataFrame, steps: Sequence[str], gap_seconds: int = 1800) -> DataFrame:
    """How many visits view the urls ``steps`` in this order, other pages between them allowed.

    A visit gets furthest if it takes each step at the first chance, so one time
    per visit is all that a step hands to the next.  Views meet it by user and
    slot of time (see ``visits_of``), which spreads a busy user over many tasks.
    Views without a user or a time belong to no visit.
    """
    if len(set(steps)) != len(steps):
        raise ValueError("the steps of a funnel must differ")
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("view_time")
    views = views.where("user_id IS NOT NULL AND view_time IS NOT NULL").select("user_id", "url", at.alias("at"), F.floor(at / gap).alias("slot"))
    slots = checkpoint(_with_start(views.groupBy("user_id", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last")), gap))
    on_path = checkpoint(views.where(F.col("url").isin(*steps)).distinct())
    visits = slots.select("user_id", "start").distinct().count()
    reached, rows, before = slots.withColumn("since", F.col("start")), [], visits
    for number, url in enumerate(steps, 1):
        later = on_path.where(F.col("url") == url).join(reached, ["user_id", "slot"]).where(F.col("at") >= F.col("since"))
        times = checkpoint(later.groupBy("user_id", "start").agg(F.min("at").alias("since")))
        n = times.count()
        rows.append((number, url, n, n / visits if visits else None, n / before if before else None))
        reached, before = slots.join(times, ["user_id", "start"]), n
    return views.sparkSession.createDataFrame(rows, "step int, url string, n_visits bigint, share double, kept double")


def checkout_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = ("/search", "/cart", "/checkout"), gap_seconds: int = 1800
) -> DataFrame:
    """Visits that get from search to cart to checkout, as shares of all visits and of those one step before."""
    use_utc(spark)
    return funnel_of(read_table(spark, data_dir, "web_views"), steps, gap_seconds)


WEB_VISITS_SQL = """
WITH s AS (SELECT *, CASE WHEN view_time - lag(view_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
           FROM web_views WINDOW w AS (PARTITION BY user_id ORDER BY view_time)),
v AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY view_time ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, min(view_time) AS visit_start, max(view_time) AS visit_end, count(*) AS n_views, count(DISTINCT url) AS n_urls,
       first(url ORDER BY view_time, url) AS entry_url, first(url ORDER BY view_time DESC, url) AS exit_url
FROM v GROUP BY user_id, visit"""

CHECKOUT_FUNNEL_SQL = """
WITH s AS (SELECT *, CASE WHEN view_time - lag(view_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
           FROM web_views WINDOW w AS (PARTITION BY user_id ORDER BY view_time)),
v AS (SELECT user_id, url, view_time, sum(new) OVER (PARTITION BY user_id ORDER BY view_time ROWS UNBOUNDED PRECEDING) AS visit FROM s),
n0 AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, visit FROM v)),
n1 AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, visit FROM v WHERE url = '/search')),
n2 AS (SELECT count(*) AS n FROM (SELECT DISTINCT a.user_id, a.visit FROM v a JOIN v b USING (user_id, visit)
       WHERE a.url = '/search' AND b.url = '/cart' AND a.view_time <= b.view_time)),
n3 AS (SELECT count(*) AS n FROM (SELECT DISTINCT a.user_id, a.visit FROM v a JOIN v b USING (user_id, visit) JOIN v c USING (user_id, visit)
       WHERE a.url = '/search' AND b.url = '/cart' AND c.url = '/checkout' AND a.view_time <= b.view_time AND b.view_time <= c.view_time))
SELECT 1 AS step, '/search' AS url, n1.n AS n_visits, n1.n / nullif(n0.n, 0) AS share, n1.n / nullif(n0.n, 0) AS kept FROM n0, n1
UNION ALL SELECT 2, '/cart', n2.n, n2.n / nullif(n0.n, 0), n2.n / nullif(n1.n, 0) FROM n0, n1, n2
UNION ALL SELECT 3, '/checkout', n3.n, n3.n / nullif(n0.n, 0), n3.n / nullif(n2.n, 0) FROM n0, n2, n3"""
