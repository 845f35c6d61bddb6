"""Word, tag and user statistics over the post and log-line streams, and an archive of the posts.

Windowed and whole-stream counts use per-batch partials; running word
counts keep per-word state in the state store.  Sketches (Count-Min and
HyperLogLog) are stored per batch and merged when read, so a restart loses
nothing and a re-run batch replaces its own contribution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartwheel.functions.text import hashtags, space_words
from cartwheel.session import output_dir, use_utc
from cartwheel.sources.tables import SCHEMAS
from cartwheel.streaming.runner import (
    latest_snapshot,
    merge_writer,
    partials_writer,
    read_batches,
    run_to_end,
    start,
    sum_partials,
    table_stream,
    write_batch,
)


def _partials(spark: SparkSession, stream: DataFrame, job: str, aggregate, schema: str) -> DataFrame:
    out = output_dir(spark, job)
    run_to_end(start(stream, partials_writer(f"{out}/parts", aggregate), f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/parts", schema)


def windowed_words(batch: DataFrame, window: str) -> DataFrame:
    return (
        batch.select(F.window("posted_at", window).start.alias("window_start"), F.explode(space_words(F.col("text"))).alias("word"))
        .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    )


def stream_word_count(spark: SparkSession, data_dir: str, window: str = "1 minute") -> DataFrame:
    """Word counts per event-time window of the post stream; windows do not accumulate."""
    use_utc(spark)
    parts = _partials(
        spark, table_stream(spark, data_dir, "posts"), "stream_word_count",
        lambda b, _i: windowed_words(b, window), "window_start timestamp, word string, n bigint",
    )
    return sum_partials(parts, ["window_start", "word"], ["n"])


def stream_running_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cumulative count per word over the whole stream, kept as state; keys never expire.

    Started again with the same ``out``, the job goes on with what is new.
    """
    out = out or output_dir(spark, "stream_running_word_count")
    counts = (
        table_stream(spark, data_dir, "posts").select(F.explode(space_words(F.col("text"))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )
    run_to_end(start(counts, lambda batch, batch_id: write_batch(batch, f"{out}/snapshots", batch_id), f"{out}/checkpoint", output_mode="update"))
    return latest_snapshot(read_batches(spark, f"{out}/snapshots", "word string, n bigint"), ["word"])


def recoverable_word_count(stream: DataFrame, out: str, checkpoint: str, window: str = "1 minute") -> DataFrame:
    """Per-window word counts written to ``out``, resumable from ``checkpoint``.

    The state store keeps each window's running counts; the rows that a batch
    changes replace the older ones in ``out``, which is divided by the hour of the
    window.  So the folder itself holds every (window, word) once, whenever the
    job was stopped and restarted.
    """
    spark = stream.sparkSession
    counts = stream.select(
        F.window("posted_at", window).start.alias("window_start"), F.explode(space_words(F.col("text"))).alias("word")
    ).groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    hour = F.floor(F.unix_seconds("window_start") / 3600)
    run_to_end(start(counts, merge_writer(out, f"{out.rstrip('/')}-changes", ["window_start", "word"], hour), checkpoint, output_mode="update"))
    return read_batches(spark, out, "window_start timestamp, word string, n bigint", "part").drop("part")


def stream_recoverable_word_count(spark: SparkSession, data_dir: str, window: str = "1 minute", out: str | None = None) -> DataFrame:
    """Started again with the same ``out``, the job goes on with what is new."""
    use_utc(spark)
    out = out or output_dir(spark, "stream_recoverable_word_count")
    return recoverable_word_count(table_stream(spark, data_dir, "posts"), f"{out}/counts", f"{out}/checkpoint", window)


def stream_trending_tags(
    spark: SparkSession, data_dir: str, length: str = "60 seconds", slide: str = "2 seconds", k: int = 10
) -> DataFrame:
    """Top k hashtags per sliding window (ties by tag), with the number of distinct tags on every row."""
    use_utc(spark)

    def agg(b: DataFrame, _i: int) -> DataFrame:
        return (
            b.select(F.window("posted_at", length, slide).alias("w"), F.explode(hashtags(F.col("text"))).alias("tag"))
            .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    parts = _partials(
        spark, table_stream(spark, data_dir, "posts"), "stream_trending_tags", agg,
        "window_start timestamp, window_end timestamp, tag string, n bigint",
    )
    counts = sum_partials(parts, ["window_start", "window_end", "tag"], ["n"])
    per_window = Window.partitionBy("window_start")
    ranked = counts.select(
        "*",
        F.row_number().over(per_window.orderBy(F.col("n").desc(), F.col("tag").asc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(per_window).alias("n_distinct_tags"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "window_start", "window_end", "rank", "tag", "n", "n_distinct_tags"
    )


# ---------------------------------------------------------------- archive

def archive_writer(out: str):
    """Add to the archive ``out`` the posts of a batch that it does not hold yet.

    Copies of a post share its day, so a batch is compared only with the days
    that it touches, and no list of all ids is kept in memory or state.  Each
    batch owns one folder per day.  A batch that was cut off is compared with
    earlier batches alone and replaces its own folders.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["post_id"]).withColumn("day", F.to_date("posted_at"))
        if batch_id:
            days = [r["day"] for r in new.where(F.col("day").isNotNull()).select("day").distinct().collect()]
            held = spark.read.schema(new.schema.add("batch_id", LongType())).parquet(out)
            held = held.where((F.col("day").isin(*days) | F.col("day").isNull()) & (F.col("batch_id") < batch_id)).select("post_id")
            new = new.join(held, "post_id", "left_anti")
        rows = new.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(out)

    return run


def stream_unique_posts(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Archive every post once, by day, however often and however late it is delivered; the archive's content.

    Started again with the same ``out``, the job goes on with files that are new.
    """
    use_utc(spark)
    out = out or output_dir(spark, "stream_unique_posts")
    run_to_end(start(table_stream(spark, data_dir, "posts", max_files), archive_writer(f"{out}/archive"), f"{out}/checkpoint"))
    columns = SCHEMAS["posts"]
    return read_batches(spark, f"{out}/archive", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns), "day").select(*columns.names)


# ---------------------------------------------------------------- sketches

def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a Count-Min sketch: width ceil(e / eps), depth ceil(ln(1 / delta))."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def count_min_cells(keys: DataFrame, key: str, depth: int, width: int, seed: int) -> DataFrame:
    """Counter increments of ``keys`` as (row, bucket, n): one hash per sketch row."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    return (
        keys.select(key, rows)
        .select("row", F.pmod(F.xxhash64(F.col(key), F.col("row"), F.lit(seed)), F.lit(width)).alias("bucket"))
        .groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("n"))
    )


def count_min_estimate(sketch: DataFrame, keys: DataFrame, key: str, depth: int, width: int, seed: int) -> DataFrame:
    """Estimated count of each key: the smallest of its counters."""
    probes = keys.select(key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")).withColumn(
        "bucket", F.pmod(F.xxhash64(F.col(key), F.col("row"), F.lit(seed)), F.lit(width))
    )
    return probes.join(sketch, ["row", "bucket"], "left").groupBy(key).agg(
        F.min(F.coalesce("n", F.lit(0))).cast("bigint").alias("estimate")
    )


def stream_heavy_hitters(
    spark: SparkSession, data_dir: str, eps: float = 0.01, delta: float = 0.001, seed: int = 1, k: int = 10,
    report: dict | None = None, out: str | None = None,
) -> DataFrame:
    """Most active posting users by Count-Min estimate, beside their exact counts.

    Each batch stores its sketch increments and its exact per-user counts;
    the sketch and the counts are merged by summing.  Estimates are taken
    for every user seen, so the top list is exact in membership up to the
    sketch's error bound.  Started again with the same ``out``, the job adds
    what is new to its sketch.
    """
    use_utc(spark)
    depth, width = count_min_shape(eps, delta)
    base = out or output_dir(spark, "stream_heavy_hitters")

    def write(batch: DataFrame, batch_id: int) -> None:
        users = batch.select("user_id").where(F.col("user_id").isNotNull())
        write_batch(count_min_cells(users, "user_id", depth, width, seed), f"{base}/sketch", batch_id)
        write_batch(users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), f"{base}/exact", batch_id)

    run_to_end(start(table_stream(spark, data_dir, "posts"), write, f"{base}/checkpoint"))
    sketch = sum_partials(read_batches(spark, f"{base}/sketch", "row int, bucket bigint, n bigint"), ["row", "bucket"], ["n"])
    exact = sum_partials(read_batches(spark, f"{base}/exact", "user_id bigint, n bigint"), ["user_id"], ["n"])
    est = count_min_estimate(sketch, exact, "user_id", depth, width, seed)
    scored = est.join(exact.withColumnRenamed("n", "exact"), "user_id")
    top = scored.orderBy(F.col("estimate").desc(), F.col("user_id").asc()).limit(k)
    listed = top.select(
        F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("user_id").asc())).cast("int").alias("rank"),
        "user_id", "estimate", F.col("exact").cast("bigint"),
    )
    if report is not None:
        per_batch = read_batches(spark, f"{base}/exact", "user_id bigint, n bigint")
        w = Window.partitionBy("batch_id").orderBy(F.col("n").desc(), F.col("user_id").asc())
        report["per_batch_top"] = (
            per_batch.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).orderBy("batch_id", "r").collect()
        )
    return listed


def stream_distinct_users(spark: SparkSession, data_dir: str, lg_k: int = 12, report: dict | None = None, out: str | None = None) -> DataFrame:
    """Distinct posting users: a HyperLogLog sketch with 2^12 registers next to the exact number.

    Started again with the same ``out``, the job adds what is new to its sketch.
    """
    use_utc(spark)
    base = out or output_dir(spark, "stream_distinct_users")

    def write(batch: DataFrame, batch_id: int) -> None:
        users = batch.select("user_id").where(F.col("user_id").isNotNull())
        write_batch(users.agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")), f"{base}/sketch", batch_id)
        write_batch(users.distinct(), f"{base}/users", batch_id)

    run_to_end(start(table_stream(spark, data_dir, "posts"), write, f"{base}/checkpoint"))
    sketches = read_batches(spark, f"{base}/sketch", "sketch binary")
    users = read_batches(spark, f"{base}/users", "user_id bigint")
    error = ((F.col("estimate") / F.nullif(F.col("exact"), F.lit(0)) - 1) * 100.0).alias("error_pct")
    if report is not None:
        estimates = sketches.select("batch_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("estimate"))
        exact = users.groupBy("batch_id").agg(F.count(F.lit(1)).alias("exact"))
        report["per_batch"] = estimates.join(exact, "batch_id").select("batch_id", "estimate", "exact", error).orderBy("batch_id").collect()
    whole = sketches.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), F.lit(0)).cast("bigint").alias("estimate"))
    return whole.crossJoin(users.agg(F.count_distinct("user_id").alias("exact"))).select("estimate", "exact", error)


# ---------------------------------------------------------------- several sources, logs

def stream_multi_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept apart for each text stream (posts and log lines)."""
    posts = table_stream(spark, data_dir, "posts").select(F.lit("posts").alias("source"), F.col("text"))
    logs = table_stream(spark, data_dir, "log_lines").select(F.lit("log_lines").alias("source"), F.col("line").alias("text"))
    words = posts.unionByName(logs)

    def agg(b: DataFrame, _i: int) -> DataFrame:
        return b.select("source", F.explode(space_words(F.col("text"))).alias("word")).groupBy("source", "word").agg(
            F.count(F.lit(1)).alias("n")
        )

    parts = _partials(spark, words, "stream_multi_source_counts", agg, "source string, word string, n bigint")
    return sum_partials(parts, ["source", "word"], ["n"])


def stream_term_count(spark: SparkSession, data_dir: str, term: str = "GET") -> DataFrame:
    """All log lines and those containing ``term`` (case-sensitive), over the whole stream."""

    def agg(b: DataFrame, _i: int) -> DataFrame:
        return b.agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.coalesce(F.col("line").contains(term), F.lit(False))).alias("n_matching"),
        )

    parts = _partials(spark, table_stream(spark, data_dir, "log_lines"), "stream_term_count", agg,
                      "n_lines bigint, n_matching bigint")
    return parts.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_matching"), F.lit(0)).cast("bigint").alias("n_matching"),
    )


STREAM_WORD_COUNT_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, posted_at) AS window_start, word, count(*) AS n
FROM (SELECT posted_at, unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY ALL"""

STREAM_UNIQUE_POSTS_SQL = "SELECT DISTINCT post_id, user_id, posted_at, text FROM posts"

STREAM_RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word"""

STREAM_TRENDING_TAGS_SQL = """
WITH t AS (SELECT posted_at, unnest(string_split(text, ' ')) AS tag FROM posts WHERE text IS NOT NULL),
w AS (SELECT tag, time_bucket(INTERVAL 2 SECOND, posted_at) - INTERVAL 2 SECOND * k AS window_start
      FROM t, range(0, 30) r(k) WHERE starts_with(tag, '#')),
c AS (SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, tag, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY window_start) AS n_distinct_tags FROM c)
SELECT window_start, window_end, rank, tag, n, n_distinct_tags FROM r WHERE rank <= 10"""

STREAM_MULTI_SOURCE_COUNTS_SQL = """
SELECT source, word, count(*) AS n FROM (
  SELECT 'posts' AS source, unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL
  UNION ALL SELECT 'log_lines', unnest(string_split(line, ' ')) FROM log_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY ALL"""

STREAM_TERM_COUNT_SQL = """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE contains(line, 'GET')) AS n_matching FROM log_lines"""
