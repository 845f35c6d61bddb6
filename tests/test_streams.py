"""Streams replayed in several batches, with a restart, equal the batch answer."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.plans.behavior import validate_actions
from cartwheel.sources.tables import SCHEMAS
from cartwheel.streaming import actions, learners, posts
from cartwheel.streaming.actions import ingest_stream
from cartwheel.streaming.posts import recoverable_word_count
from cartwheel.streaming.runner import folder_stream, partials_writer, read_batches, run_to_end, start, sum_partials
from cartwheel.streaming.views import windowed_url_counts

T0 = dt.datetime(2014, 12, 18, 10, 0, 0)


def _drop_file(spark, folder, table, rows, i):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _add_file(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _views(i):
    # made-up page views; the last row of each file is late by twenty seconds
    rows = [(f"/p{(i + j) % 3}", 200 if j % 4 else 404, j % 5, j, T0 + dt.timedelta(seconds=10 * i + j)) for j in range(8)]
    rows.append(("/late", 200, None, None, T0 + dt.timedelta(seconds=10 * i - 20)))
    return rows


def test_page_counts_replay_with_restart_equals_batch(spark, tmp_path):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "parts"), str(tmp_path / "cp")
    for i in range(2):
        _drop_file(spark, src, "web_views", _views(i), i)
    stream = spark.readStream.schema(SCHEMAS["web_views"]).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    writer = partials_writer(out, lambda b, _i: windowed_url_counts(b, "2 seconds"))
    run_to_end(start(stream, writer, cp))
    # the job stops; a new file arrives; the restarted job picks up from its checkpoint
    _drop_file(spark, src, "web_views", _views(2), 2)
    stream = spark.readStream.schema(SCHEMAS["web_views"]).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    run_to_end(start(stream, writer, cp))
    parts = read_batches(spark, out)
    assert parts.select("batch_id").distinct().count() == 3
    got = sorted(tuple(r) for r in sum_partials(parts, ["window_start", "url"], ["views"]).collect())
    everything = spark.read.schema(SCHEMAS["web_views"]).parquet(f"{src}/*")
    want = sorted(
        tuple(r) for r in windowed_url_counts(everything, "2 seconds").select("window_start", "url", "views").collect()
    )
    assert got == want


def _posts(i):
    # made-up posts
    return [(10 * i + j, j % 3, T0 + dt.timedelta(seconds=30 * i + j), f"a #t{j % 2}  b\tc" if j else None) for j in range(6)]


def test_recoverable_word_count_restart_gives_each_window_once(spark, tmp_path):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i in range(2):
        _drop_file(spark, src, "posts", _posts(i), i)
    recoverable_word_count(folder_stream(spark, f"{src}/*", "posts"), out, cp)
    _drop_file(spark, src, "posts", _posts(2), 2)
    got = recoverable_word_count(folder_stream(spark, f"{src}/*", "posts"), out, cp)
    rows = got.collect()
    # the folder itself holds each pair once
    assert spark.read.parquet(out).count() == len(rows) == len({(r.window_start, r.word) for r in rows})
    everything = spark.read.schema(SCHEMAS["posts"]).parquet(f"{src}/*")
    want = (
        everything.select(F.window("posted_at", "1 minute").start.alias("w"), F.explode(F.split("text", " ")).alias("word"))
        .where("word <> ''").groupBy("w", "word").count()
    )
    assert sorted((r.window_start, r.word, r.n) for r in rows) == sorted(tuple(r) for r in want.collect())


def test_ingest_stream_exactly_once_across_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    t = dt.datetime(2014, 12, 1, 5)
    # made-up raw log rows, one of them invalid per file
    files = [[(u, 7, 1, None, 3, f"2014-12-0{f + 1} 0{u}", t), (u, 7, 9, None, 3, "bad", t)] for f, u in [(0, 1), (1, 2), (2, 3)]]
    for i in range(2):
        _drop_file(spark, src, "user_actions", files[i], i)
    target, quarantine, cp = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "cp")
    for q in ingest_stream(folder_stream(spark, f"{src}/*", "user_actions"), target, quarantine, cp):
        run_to_end(q)
    _drop_file(spark, src, "user_actions", files[2], 2)
    for q in ingest_stream(folder_stream(spark, f"{src}/*", "user_actions"), target, quarantine, cp):
        run_to_end(q)
    got = spark.read.parquet(target)
    valid, bad = validate_actions(spark.read.schema(SCHEMAS["user_actions"]).parquet(f"{src}/*"))
    assert got.count() == valid.count() == 3
    assert got.select("event_day").distinct().count() == 3
    assert spark.read.parquet(quarantine).count() == bad.count() == 3


def _vectors(i):
    # made-up vectors around two points; later files hold longer ones
    return [(100 * i + j, [float(j % 2) * 10 + j / 50, None if j == 3 else 1.0] + [0.5] * i, j % 2) for j in range(30)]


def test_centres_are_the_means_of_the_points_learned(spark, sf0001, tmp_path):
    labels = learners.stream_kmeans(spark, sf0001, k=3, out=str(tmp_path)).collect()
    model = sorted(learners.read_model(spark, f"{tmp_path}/model"), key=lambda r: r["cluster"])
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding IS NOT NULL")
    fill = lambda rows: np.array([[x or 0.0 for x in r["embedding"]] for r in rows])
    learned = fill(table.where(learners._to_learn(0.8)).collect())
    nearest = ((learned[:, None] - np.random.default_rng(42).standard_normal((3, learned.shape[1]))) ** 2).sum(axis=2).argmin(axis=1)
    for r in model:
        if r["weight"]:
            assert np.allclose(r["centre"], learned[nearest == r["cluster"]].mean(axis=0))
    centres, others = np.array([r["centre"] for r in model]), {r["vec_id"]: fill([r])[0] for r in table.collect()}
    for r in labels:
        distances = ((centres - others[r["vec_id"]]) ** 2).sum(axis=1)
        assert r["cluster"] == distances.argmin() and r["distance_sq"] == pytest.approx(distances.min(), abs=1e-6)


def test_linear_weights_match_numpy(spark, sf0001):
    got = {r.vec_id: r.prediction for r in learners.stream_linear_regression(spark, sf0001, iterations=20).collect()}
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding IS NOT NULL").withColumn("learn", learners._to_learn(0.8)).collect()
    x = np.array([[v or 0.0 for v in r["embedding"]] for r in table])
    used = np.array([r["learn"] and r["label"] is not None for r in table])
    y = np.array([float(r["label"] or 0) for r in table])
    w = np.zeros(x.shape[1])
    for i in range(1, 21):
        w = w - (0.1 / math.sqrt(i)) * x[used].T @ (x[used] @ w - y[used]) / used.sum()
    want = {r["vec_id"]: p for r, p in zip(table, x @ w) if not r["learn"]}
    assert got.keys() == want.keys() and max(abs(got[i] - want[i]) for i in want) < 1e-9


def test_sketches_and_ingest_go_on_where_they_stopped(spark, tmp_path):
    src = str(tmp_path / "src")
    jobs = (posts.stream_heavy_hitters, posts.stream_distinct_users, posts.stream_running_word_count, posts.stream_recoverable_word_count)
    for i in range(2):
        _add_file(spark, src, "posts", [(*p[:1], p[1] + i, *p[2:]) for p in _posts(i)])
        resumed = [sorted(map(tuple, job(spark, src, out=f"{tmp_path}/{job.__name__}").collect())) for job in jobs]
    assert resumed == [sorted(map(tuple, job(spark, src).collect())) for job in jobs]
    assert resumed[1] == [(4, 4, 0.0)]
    report = {}
    posts.stream_distinct_users(spark, src, report=report, out=f"{tmp_path}/stream_distinct_users")
    assert [tuple(r)[1:] for r in report["per_batch"]] == [(3, 3, 0.0), (3, 3, 0.0)]
    t = dt.datetime(2014, 12, 1, 5)
    for i in range(2):
        _add_file(spark, src, "user_actions", [(i, 7, 1, None, 3, "2014-12-01 05", t)])
        assert actions.stream_ingest_actions(spark, src, out=f"{tmp_path}/ingest").count() == i + 1


def test_the_archive_holds_each_post_once_across_repeats_and_restarts(spark, tmp_path):
    out, every = str(tmp_path / "out"), []
    day = dt.timedelta(days=1)
    first = [(i, i % 3, T0 + day * (i % 4), [None, "", " A b"][i % 3]) for i in range(12)]
    more = [(i, 1, T0 + day * (i % 2), "same") for i in range(20, 26)] + first[3:7]
    last = first[:5] + more[:2] + [(99, None, None, None)] * 2
    for rows in (first + first[:3], more, last, [(99, None, None, None)]):
        _add_file(spark, tmp_path, "posts", rows)
        every += rows
        found = posts.stream_unique_posts(spark, str(tmp_path), out, max_files=1).collect()
        assert len(found) == len(set(every)) and {tuple(r) for r in found} == set(every)
    # a batch that is written again replaces what it wrote, and nothing else
    archive = posts.archive_writer(f"{out}/archive")
    archive(spark.createDataFrame(more, SCHEMAS["posts"]), 1)
    again = spark.read.parquet(f"{out}/archive")
    assert again.count() == len(set(every)) and again.select("day").distinct().count() == 5
