"""Session settings and the shared work folder.

Every job in this package reads its tables with explicit schemas and treats
timestamps without a zone as UTC, so the session time zone is pinned to UTC.
Intermediate results that must survive the loss of an executor are written
to the folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def builder(app_name: str = "cartwheel", master: str | None = None, shuffle_partitions: int | None = None):
    """Return a SparkSession builder with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions.  Arrow moves batches to and from
    pandas code.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def use_utc(spark: SparkSession) -> None:
    """Read zone-less timestamps of the tables as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session that
    has none gets a fresh folder of its own, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cartwheel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return f"{work_root(spark)}/cartwheel-out/{job}/{uuid.uuid4().hex}"


def checkpoint(df):
    """Cut the lineage of ``df`` by writing it to the reliable checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file through Hadoop's file API, so ``path`` may be in any store Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Python functions that call package code are unpickled in the workers,
    which therefore need the package; its zip is written to the shared folder
    and added with ``addPyFile``, the standard way to ship code to executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cartwheel_shipped", False):
        return
    package = Path(__file__).resolve().parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(package.rglob("*.py")):
            z.write(f, f.relative_to(package.parent))
    target = f"{work_root(spark)}/pyfiles/{uuid.uuid4().hex}/cartwheel.zip"
    write_bytes(spark, target, packed.getvalue())
    sc.addPyFile(target)
    sc._cartwheel_shipped = True
