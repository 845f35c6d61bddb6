"""Sources, sinks and a runner shared by the streaming jobs.

Two sink patterns give exactly-once results across restarts:

* **Partials**: each micro-batch is aggregated on its own and written to
  ``<out>/batch_id=<n>`` with overwrite, so a re-run batch replaces its
  folder.  The answer sums the partials, so a row counts however late it
  arrives and no state is kept between batches.
* **Snapshots**: a stateful aggregation (state store, checkpointed) emits
  updated rows per batch into the same layout; the answer keeps each key's
  row from the latest batch.  ``merge_writer`` keeps a table that holds each
  key once, by replacing the parts of it that a batch changes.

Batch boundaries are recorded in the checkpoint's offset log, so a restarted
query replays the same batches and rewrites the same folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from cartwheel.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table, which may be a single file or a folder of part files.

    The path is a pattern that matches only the table itself, since a stream
    reads a folder or a pattern but no plain file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = 1) -> DataFrame:
    """Stream every Parquet file of ``folder`` with the table's schema, ``max_files`` per batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Replace this batch's folder: a re-run of the batch never duplicates rows."""
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def partials_writer(out: str, aggregate: Callable[[DataFrame, int], DataFrame]):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(aggregate(batch, batch_id), out, batch_id)

    return run


def merge_writer(out: str, changes: str, keys: Sequence[str], part: Column):
    """Keep in ``out`` each key's latest row, once, from a stream of updated rows.

    The table is divided by ``part``, a whole number made from the keys.  Each
    batch is logged in its own folder of ``changes``; then the parts it touches
    are worked out anew from the log and replaced.  A batch that was cut off
    anywhere does the same again when it is re-run.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.withColumn("part", part.cast("bigint"))
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{changes}/batch_id={batch_id}")
        log = spark.read.schema(rows.schema.add("batch_id", LongType())).parquet(changes).where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("part").distinct()
        merged = latest_snapshot(log.join(touched, "part", "left_semi"), keys)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(out)

    return run


def start(
    stream: DataFrame, fn, checkpoint: str, name: str | None = None, output_mode: str = "append",
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query with a checkpoint; by default process what is available and stop."""
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now and not processing_time:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, out: str, schema: str | None = None, folders: str = "batch_id") -> DataFrame:
    """All batch folders written so far, or those of another name (empty frame of ``schema`` when none)."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/{folders}=*")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.globStatus(pattern):
        if schema is None:
            raise FileNotFoundError(out)
        return spark.createDataFrame([], f"{schema}, {folders} int")
    return spark.read.parquet(out)


def sum_partials(parts: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def latest_snapshot(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return parts.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
