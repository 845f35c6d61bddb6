"""Click-stream metrics over the page-view stream, in event time.

Windows are ``[start, end)`` on ``view_time`` aligned to the epoch.  Each
micro-batch is reduced to partial counts per window and key and written
idempotently; the answer sums the partials, so rows count however late
they arrive, and empty windows give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import output_dir, use_utc
from cartwheel.sources.tables import read_table
from cartwheel.streaming.runner import (
    partials_writer,
    read_batches,
    run_to_end,
    start,
    sum_partials,
    table_stream,
)


def _window(length: str, slide: str | None = None, start_time: str | None = None):
    if slide is None:
        return F.window("view_time", length)
    if start_time:
        return F.window("view_time", length, slide, start_time)
    return F.window("view_time", length, slide)


def _run_partials(spark: SparkSession, stream: DataFrame, job: str, aggregate, schema: str) -> DataFrame:
    out = output_dir(spark, job)
    run_to_end(start(stream, partials_writer(f"{out}/parts", aggregate), f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/parts", schema)


def windowed_url_counts(batch: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    return batch.groupBy(_window(length, slide).alias("w"), "url").agg(F.count(F.lit(1)).alias("views")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "url", "views"
    )


def stream_page_counts(spark: SparkSession, data_dir: str, window: str = "1 second") -> DataFrame:
    """Views per URL in each tumbling event-time window."""
    use_utc(spark)
    parts = _run_partials(
        spark, table_stream(spark, data_dir, "web_views"), "stream_page_counts",
        lambda b, _i: windowed_url_counts(b, window),
        "window_start timestamp, window_end timestamp, url string, views bigint",
    )
    return sum_partials(parts, ["window_start", "window_end", "url"], ["views"])


def stream_sliding_page_counts(
    spark: SparkSession, data_dir: str, length: str = "10 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Views per URL over sliding windows; each view lies in length / slide windows."""
    use_utc(spark)
    parts = _run_partials(
        spark, table_stream(spark, data_dir, "web_views"), "stream_sliding_page_counts",
        lambda b, _i: windowed_url_counts(b, length, slide),
        "window_start timestamp, window_end timestamp, url string, views bigint",
    )
    return sum_partials(parts, ["window_start", "window_end", "url"], ["views"])


def stream_zip_error_rate(
    spark: SparkSession, data_dir: str, length: str = "30 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Share of non-200 responses per zip code and sliding window; flagged when 20 * errors >= views."""
    use_utc(spark)

    def agg(b: DataFrame, _i: int) -> DataFrame:
        return b.groupBy(_window(length, slide).alias("w"), "zip_code").agg(
            F.count(F.lit(1)).alias("n_views"), F.count_if(F.col("status") != 200).alias("n_errors")
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "zip_code", "n_views", "n_errors")

    parts = _run_partials(
        spark, table_stream(spark, data_dir, "web_views"), "stream_zip_error_rate", agg,
        "window_start timestamp, window_end timestamp, zip_code int, n_views bigint, n_errors bigint",
    )
    s = sum_partials(parts, ["window_start", "window_end", "zip_code"], ["n_views", "n_errors"])
    return s.select(
        "*", (F.col("n_errors") / F.col("n_views")).alias("error_ratio"),
        (F.col("n_errors") * 20 >= F.col("n_views")).alias("flagged"),
    )


def stream_active_users(
    spark: SparkSession, data_dir: str, length: str = "15 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Exact distinct users over windows that end on multiples of the slide.

    Each batch writes its distinct (window, user) pairs; the answer counts
    distinct users per window over all batches.
    """
    use_utc(spark)
    # windows start on multiples of the slide shifted so that they end on multiples of it
    shift = _end_aligned_start(length, slide)

    def agg(b: DataFrame, _i: int) -> DataFrame:
        return b.where(F.col("user_id").isNotNull()).select(
            _window(length, slide, shift).alias("w"), "user_id"
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id").distinct()

    parts = _run_partials(
        spark, table_stream(spark, data_dir, "web_views"), "stream_active_users", agg,
        "window_start timestamp, window_end timestamp, user_id bigint",
    )
    return parts.groupBy("window_start", "window_end").agg(F.count_distinct("user_id").alias("active_users"))


def _seconds(interval: str) -> int:
    n, unit = interval.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def _end_aligned_start(length: str, slide: str) -> str:
    return f"{_seconds(length) % _seconds(slide)} seconds"


def stream_known_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view by a registered user, joined to the user's name (a stream-static join)."""
    use_utc(spark)
    users = read_table(spark, data_dir, "site_users")
    joined = table_stream(spark, data_dir, "web_views").join(users, "user_id").select(
        "view_time", "url", "status", "zip_code", "user_id", "user_name"
    )
    return _run_partials(
        spark, joined, "stream_known_user_views", lambda b, _i: b,
        "view_time timestamp, url string, status int, zip_code int, user_id bigint, user_name string",
    ).drop("batch_id")


def stream_replay_mod_counts(spark: SparkSession, data_dir: str, window: str = "1 minute") -> DataFrame:
    """Views per user id modulo ten in each replay window (null id: null bucket)."""
    use_utc(spark)

    def agg(b: DataFrame, _i: int) -> DataFrame:
        return b.groupBy(
            F.window("view_time", window).start.alias("window_start"),
            F.pmod(F.col("user_id"), F.lit(10)).cast("bigint").alias("bucket"),
        ).agg(F.count(F.lit(1)).alias("n"))

    parts = _run_partials(
        spark, table_stream(spark, data_dir, "web_views"), "stream_replay_mod_counts", agg,
        "window_start timestamp, bucket bigint, n bigint",
    )
    return sum_partials(parts, ["window_start", "bucket"], ["n"])


STREAM_PAGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, view_time) AS window_start,
       time_bucket(INTERVAL 1 SECOND, view_time) + INTERVAL 1 SECOND AS window_end, url, count(*) AS views
FROM web_views GROUP BY ALL"""

STREAM_SLIDING_PAGE_COUNTS_SQL = """
WITH s AS (SELECT url, time_bucket(INTERVAL 2 SECOND, view_time) - INTERVAL 2 SECOND * k AS window_start
           FROM web_views, range(0, 5) t(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, url, count(*) AS views FROM s GROUP BY ALL"""

STREAM_ZIP_ERROR_RATE_SQL = """
WITH s AS (SELECT zip_code, status, time_bucket(INTERVAL 2 SECOND, view_time) - INTERVAL 2 SECOND * k AS window_start
           FROM web_views, range(0, 15) t(k))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, zip_code, count(*) AS n_views,
       count(*) FILTER (WHERE status <> 200) AS n_errors,
       count(*) FILTER (WHERE status <> 200) / count(*) AS error_ratio,
       20 * count(*) FILTER (WHERE status <> 200) >= count(*) AS flagged
FROM s GROUP BY ALL"""

STREAM_ACTIVE_USERS_SQL = """
WITH s AS (SELECT user_id, view_time, time_bucket(INTERVAL 2 SECOND, view_time) + INTERVAL 2 SECOND * (k + 1) AS window_end
           FROM web_views, range(0, 8) t(k) WHERE user_id IS NOT NULL)
SELECT window_end - INTERVAL 15 SECOND AS window_start, window_end, count(DISTINCT user_id) AS active_users
FROM s WHERE window_end - INTERVAL 15 SECOND <= view_time GROUP BY ALL"""

STREAM_KNOWN_USER_VIEWS_SQL = """
SELECT v.view_time, v.url, v.status, v.zip_code, v.user_id, u.user_name FROM web_views v JOIN site_users u ON u.user_id = v.user_id"""

STREAM_REPLAY_MOD_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, view_time) AS window_start, CAST(((user_id % 10) + 10) % 10 AS BIGINT) AS bucket,
       count(*) AS n
FROM web_views GROUP BY ALL"""
