"""Write small hand-made tables into a folder laid out like the input tables."""

from __future__ import annotations

from cartwheel.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
