"""Streaming ingest and running counts of the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.behavior import BUY, CART, FAVOURITE, VALID_COLUMNS, VIEW, with_validity
from cartwheel.session import output_dir, use_utc
from cartwheel.streaming.runner import partials_writer, read_batches, run_to_end, start, sum_partials, table_stream


def ingest_stream(raw: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True):
    """Validate a raw log stream into a day-partitioned table and a quarantine folder.

    Both outputs are file sinks, whose commit log makes every input file
    land exactly once, also when the job is stopped and restarted from its
    checkpoint.  Returns the two running queries.
    """
    flagged = with_validity(raw)
    valid = flagged.where("_valid").select(*VALID_COLUMNS)
    bad = flagged.where(~F.col("_valid")).select(*raw.columns)

    def sink(df: DataFrame, path: str, cp: str, partition: str | None):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", cp).outputMode("append")
        if partition:
            w = w.partitionBy(partition)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()

    return (
        sink(valid, target, f"{checkpoint}/valid", "event_day"),
        sink(bad, quarantine, f"{checkpoint}/quarantine", None),
    )


def stream_ingest_actions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the log files of ``data_dir`` as they appear; the target table's content afterwards.

    Started again with the same ``out``, the job ingests only files that are new.
    """
    use_utc(spark)
    base = out or output_dir(spark, "stream_ingest_actions")
    for q in ingest_stream(table_stream(spark, data_dir, "user_actions"), f"{base}/table", f"{base}/quarantine",
                           f"{base}/checkpoint"):
        run_to_end(q)
    return spark.read.parquet(f"{base}/table").select(*VALID_COLUMNS)


def hourly_action_counts(valid: DataFrame) -> DataFrame:
    """Counts of each action per (event hour, category)."""
    def n(code: int):
        return F.count_if(F.col("behavior_type") == code).cast("bigint")

    return valid.groupBy("event_hour", "item_category").agg(
        n(VIEW).alias("n_view"), n(FAVOURITE).alias("n_fav"), n(CART).alias("n_cart"), n(BUY).alias("n_buy")
    )


def stream_hourly_action_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Counts of each action per category and event hour; a row counts however late it arrives.

    Each batch writes its own counts and the answer sums them.  Called again
    with the same ``out`` and ``checkpoint``, the stream goes on where it stopped.
    """
    use_utc(spark)
    base = output_dir(spark, "stream_hourly_action_counts")
    out, checkpoint = out or f"{base}/counts", checkpoint or f"{base}/checkpoint"
    flagged = with_validity(table_stream(spark, data_dir, "user_actions", max_files))
    valid = flagged.where("_valid").select(*VALID_COLUMNS)
    run_to_end(start(valid, partials_writer(out, lambda batch, _: hourly_action_counts(batch)), checkpoint))
    parts = read_batches(
        spark, out, "event_hour timestamp, item_category bigint, n_view bigint, n_fav bigint, n_cart bigint, n_buy bigint"
    )
    return sum_partials(parts, ["event_hour", "item_category"], ["n_view", "n_fav", "n_cart", "n_buy"])


def _hourly_sql() -> str:
    from cartwheel.plans.behavior import VALID_ACTIONS_SQL

    return "WITH" + VALID_ACTIONS_SQL + """
SELECT event_hour, item_category,
       count(*) FILTER (WHERE behavior_type = 1) AS n_view, count(*) FILTER (WHERE behavior_type = 2) AS n_fav,
       count(*) FILTER (WHERE behavior_type = 3) AS n_cart, count(*) FILTER (WHERE behavior_type = 4) AS n_buy
FROM valid GROUP BY ALL"""


STREAM_HOURLY_ACTION_COUNTS_SQL = _hourly_sql()
