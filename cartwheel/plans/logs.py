"""Access-log parsing, roll-up, and streaming slices through an external command."""

from __future__ import annotations

import io
import subprocess
import tempfile
import threading
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.logs import ACCESS_LOG_PATTERN
from cartwheel.functions.logs import parse_access_log as parse_fields
from cartwheel.session import use_utc
from cartwheel.sources.tables import read_table


def parsed_log(lines: DataFrame) -> DataFrame:
    return lines.select("line", *parse_fields(F.col("line")))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per log line, ``parsed`` false (and fields null) where the line does not parse."""
    use_utc(spark)
    return parsed_log(read_table(spark, data_dir, "log_lines"))


def rollup(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); unparsed and quoted-"-" lines share the all-null group."""
    named = F.col("parsed") & (F.col("user") != F.lit('"-"'))
    keyed = parsed.select(
        *[F.when(named, F.col(c)).alias(c) for c in ("ip", "user", "request")],
        F.when(F.col("parsed"), F.coalesce(F.col("bytes"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("b"),
    )
    return keyed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").cast("bigint").alias("bytes")
    )


def log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rollup(parsed_log(read_table(spark, data_dir, "log_lines")))


def pipe_through(lines: DataFrame, command: Sequence[str], column: str = "line", check: bool = False) -> DataFrame:
    """Run ``command`` once per partition with the partition's lines on stdin; rows are its output lines.

    Lines are fed while output is read, so neither is held in memory.  Exit status 1 (grep's "no match") is accepted unless ``check`` is set.
    """
    cmd = list(command)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failed: list[Exception] = []

        def feed(stdin: IO[bytes]) -> None:
            try:
                with stdin:
                    for b in batches:
                        stdin.write("".join(f"{v}\n" for v in b[column].fillna("").astype(str)).encode("utf-8"))
            except BrokenPipeError:
                for _ in batches:  # the command has read as much as it wants
                    pass
            except Exception as error:
                failed.append(error)

        with tempfile.TemporaryFile() as errors, subprocess.Popen(cmd, stdin=subprocess.PIPE, stdout=subprocess.PIPE, stderr=errors) as proc:
            feeder = threading.Thread(target=feed, args=(proc.stdin,), daemon=True)
            feeder.start()
            lines = io.TextIOWrapper(proc.stdout, encoding="utf-8", errors="replace", newline="\n")
            while rows := [line.removesuffix("\n") for line in islice(lines, 10_000)]:
                yield pd.DataFrame({"line": rows}, dtype=object)
            feeder.join()
            status = proc.wait()
            errors.seek(0)
            if failed:
                raise failed[0]
            if status not in (0, 1) or (check and status != 0):
                raise RuntimeError(f"{cmd!r} exited with {status}: {errors.read(500)!r}")

    return lines.select(column).mapInPandas(run, "line string")


def pipe_lines_through_command(
    spark: SparkSession, data_dir: str, command: Sequence[str] = ("grep", "-F", "GET")
) -> DataFrame:
    return pipe_through(read_table(spark, data_dir, "log_lines"), command)


_LOG_RE = ACCESS_LOG_PATTERN

PARSE_ACCESS_LOG_SQL = f"""
WITH p AS (SELECT line, coalesce(regexp_matches(line, '{_LOG_RE}'), false) AS ok FROM log_lines)
SELECT line, ok AS parsed,
  CASE WHEN ok THEN regexp_extract(line, '{_LOG_RE}', 1) END AS ip,
  CASE WHEN ok THEN regexp_extract(line, '{_LOG_RE}', 2) END AS ident,
  CASE WHEN ok THEN regexp_extract(line, '{_LOG_RE}', 3) END AS "user",
  CASE WHEN ok THEN try_strptime(regexp_extract(line, '{_LOG_RE}', 4), '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMPTZ
       AT TIME ZONE 'UTC' END AS time,
  CASE WHEN ok THEN regexp_extract(line, '{_LOG_RE}', 5) END AS request,
  CASE WHEN ok THEN CAST(regexp_extract(line, '{_LOG_RE}', 6) AS INTEGER) END AS status,
  CASE WHEN ok AND regexp_extract(line, '{_LOG_RE}', 7) <> '-' THEN CAST(regexp_extract(line, '{_LOG_RE}', 7) AS BIGINT) END
    AS bytes,
  CASE WHEN ok THEN regexp_extract(line, '{_LOG_RE}', 8) END AS referrer,
  CASE WHEN ok THEN regexp_extract(line, '{_LOG_RE}', 9) END AS agent
FROM p"""

LOG_ROLLUP_SQL = f"""
WITH p AS (SELECT line, coalesce(regexp_matches(line, '{_LOG_RE}'), false) AS ok FROM log_lines),
f AS (SELECT ok, regexp_extract(line, '{_LOG_RE}', 1) AS ip, regexp_extract(line, '{_LOG_RE}', 3) AS u,
             regexp_extract(line, '{_LOG_RE}', 5) AS req, regexp_extract(line, '{_LOG_RE}', 7) AS b FROM p),
k AS (SELECT CASE WHEN ok AND u <> '"-"' THEN ip END AS ip, CASE WHEN ok AND u <> '"-"' THEN u END AS "user",
             CASE WHEN ok AND u <> '"-"' THEN req END AS request,
             CASE WHEN ok AND b <> '-' THEN CAST(b AS BIGINT) ELSE 0 END AS b FROM f)
SELECT ip, "user", request, count(*) AS n, CAST(sum(b) AS BIGINT) AS bytes FROM k GROUP BY ip, "user", request"""
