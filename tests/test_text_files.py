"""Readers of text files on lines that hold every kind of damage, and ranks against an exact solution."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from cartwheel.plans import graph, movies


def _file(folder: Path, *parts: str) -> str:
    folder.mkdir()
    for n, text in enumerate(parts):
        (folder / f"part-{n}.txt").write_text(text, encoding="utf-8")
    return str(folder)


def _lines(folder: str) -> list[str]:
    return sorted(line for f in Path(folder).glob("part-*") for line in f.read_text(encoding="utf-8").splitlines())


def test_damaged_rating_lines_are_set_aside(spark, tmp_path):
    good = ["1::10::4.5::100", "1::10::4.5::100", "-2::11::3::7", "3::12::.5::8"]
    # damage made up for the test
    bad = ["1::10::4.5", "", "1::10::4.5::100::x", "1:10::4.5::100", "1.5::10::4::1", "1::10::high::1", " 1::10::4::1", "99999999999999999999::1::1::1", "::::::"]
    ratings = _file(tmp_path / "ratings", "\n".join(good[:2] + bad[:4]) + "\n", "\n".join(good[2:] + bad[4:]) + "\n")
    titles = _file(tmp_path / "titles", "10:: A: the \"B\"::C (1999) ::Drama|War\n", "11::Élan::\nno title\n13::x::y\n")
    found = movies.import_movie_files(spark, ratings, titles, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found)) == [(-2, 11, 3.0, 7, "Élan"), *[(1, 10, 4.5, 100, " A: the \"B\"::C (1999) ")] * 2, (3, 12, 0.5, 8, None)]
    assert _lines(f"{tmp_path}/out/quarantine") == sorted(bad)


def test_rounds_do_not_shuffle_their_edges(spark):
    edges = spark.range(100).selectExpr("id AS src", "id * 7 % 100 AS dst")
    links = graph.bucketed(edges, "src")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = links.join(spark.range(100).repartition(3).withColumnRenamed("id", "src"), "src")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    edges_side = plan.split("SortMergeJoin")[1].split("FileScan")[0]
    assert "Exchange" not in edges_side and "Bucketed: true" in plan
