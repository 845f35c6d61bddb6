"""Models that learn from one stream and judge another: k-means centres and linear weights.

A learning query keeps one version of its model per batch id.  Batch n reads the
version of batch n - 1, updates it with one distributed aggregate of its rows and
writes version n; a batch that runs again after a restart reads the same
predecessor and replaces the same version.  A second query reads the newest
version for each of its batches.  Both resume from the folder they work in.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.vectors import cluster_partials
from cartwheel.plans.stats import assign_nearest, filled, gram, longest_length
from cartwheel.session import output_dir, ship_package
from cartwheel.streaming.runner import read_batches, run_to_end, start, table_stream, write_batch


def read_model(spark: SparkSession, model: str, before: int | None = None) -> list:
    """Rows of the newest model version, or of the newest one older than batch ``before``; none if there is none."""
    try:
        versions = read_batches(spark, model)
    except FileNotFoundError:
        return []
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    return [] if last is None else versions.where(F.col("batch_id") == last).drop("batch_id").collect()


def _longer(vectors: np.ndarray, size: int) -> np.ndarray:
    """Fill the last dimension up to ``size`` with zeros."""
    return np.pad(vectors, [(0, 0)] * (vectors.ndim - 1) + [(0, max(size - vectors.shape[-1], 0))])


# ---------------------------------------------------------------- k-means

def update_centres(centres: np.ndarray, weights: np.ndarray, sums: np.ndarray, counts: np.ndarray, decay: float = 1.0):
    """c' = (c * w * decay + sum) / (w * decay + m) per cluster; a cluster without points keeps its centre."""
    w = weights * decay
    new_w = w + counts
    out = centres.copy()
    moved = new_w > 0
    out[moved] = (centres[moved] * w[moved, None] + sums[moved]) / new_w[moved, None]
    return out, new_w


def _centres(rows: list) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(rows, key=lambda r: r["cluster"])
    return np.array([r["centre"] for r in rows], dtype=float), np.array([r["weight"] for r in rows], dtype=float)


def learn_centres(vectors: DataFrame, folder: str, k: int = 10, decay: float = 1.0, seed: int = 42) -> StreamingQuery:
    """Update ``k`` centres from a stream with the column ``embedding``; versions lie in ``folder``/model.

    Centres start at seeded random points with weight 0, so the first points
    that reach a cluster replace its random start.  Nulls and what a shorter
    vector lacks count as 0; centres grow with the longest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("embedding").isNotNull()).persist()
        size, known = longest_length(batch), read_model(spark, f"{folder}/model", batch_id)
        if known or size:
            centres, weights = _centres(known) if known else (np.random.default_rng(seed).standard_normal((k, size)), np.zeros(k))
            centres = _longer(centres, size)
            size = centres.shape[1]
            parts = batch.select(filled(size).alias("embedding")).mapInPandas(partial(cluster_partials, centres=centres), "cluster int, n long, sum array<double>")
            sums, counts = np.zeros_like(centres), np.zeros(len(centres))
            summed = F.array(*[F.sum(F.col("sum")[i]) for i in range(size)])
            for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), summed.alias("sum")).collect():
                sums[r["cluster"]], counts[r["cluster"]] = r["sum"], r["n"]
            centres, weights = update_centres(centres, weights, sums, counts, decay)
            rows = [(i, c.tolist(), float(w)) for i, (c, w) in enumerate(zip(centres, weights))]
            write_batch(spark.createDataFrame(rows, "cluster int, centre array<double>, weight double"), f"{folder}/model", batch_id)
        batch.unpersist()

    return start(vectors, step, f"{folder}/learning")


def label_vectors(vectors: DataFrame, folder: str) -> StreamingQuery:
    """Label a stream (vec_id, embedding) with the nearest of the current centres; results lie in ``folder``/labels.

    A batch that comes before the first model fails, and runs again when the query is restarted.
    """
    spark = vectors.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        centres, _ = _centres(_known(spark, folder))
        batch = batch.where(F.col("embedding").isNotNull())
        centres = _longer(centres, longest_length(batch))
        write_batch(assign_nearest(batch.select("vec_id", filled(centres.shape[1]).alias("embedding")), centres), f"{folder}/labels", batch_id)

    return start(vectors, step, f"{folder}/labelling")


def _known(spark: SparkSession, folder: str) -> list:
    rows = read_model(spark, f"{folder}/model")
    if not rows:
        raise RuntimeError(f"nothing has been learned yet in {folder}")
    return rows


def _to_learn(share: float) -> Column:
    """Whether a vector belongs to the stream that is learned from: about ``share`` of them, by a hash of the id."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(1000)) < int(1000 * share)


def stream_kmeans(spark: SparkSession, data_dir: str, k: int = 10, decay: float = 1.0, seed: int = 42, share: float = 0.8, out: str | None = None) -> DataFrame:
    """Learn centres from ``share`` of the embedding stream and label the rest with them.

    Started again with the same ``out``, the job goes on with what is new.
    """
    out = out or output_dir(spark, "stream_kmeans")
    stream = table_stream(spark, data_dir, "embeddings")
    run_to_end(learn_centres(stream.where(_to_learn(share)), out, k, decay, seed))
    run_to_end(label_vectors(stream.where(~_to_learn(share)), out))
    return read_batches(spark, f"{out}/labels", "vec_id bigint, cluster int, distance_sq double").drop("batch_id")


# ---------------------------------------------------------------- linear regression

def _weights(rows: list) -> np.ndarray:
    return np.array([r["weight"] for r in sorted(rows, key=lambda r: r["position"])], dtype=float)


def learn_weights(vectors: DataFrame, folder: str, iterations: int = 50, step: float = 0.1) -> StreamingQuery:
    """Update linear weights, from zero, by gradient steps on each batch of a stream (embedding, label).

    Each step is the mean squared-error gradient over the batch,
    (X^T X w - X^T y) / n, with step size step / sqrt(iteration).  One
    distributed pass per batch sums the Gram matrix of [x | y]; the steps
    then run on that (d + 1) x (d + 1) matrix.  The weights grow with the
    longest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("embedding").isNotNull() & F.col("label").isNotNull()).persist()
        weights = _longer(_weights(read_model(spark, f"{folder}/model", batch_id)), longest_length(rows))
        d = len(weights)
        if d:
            g, _, n = gram(rows.select(F.concat(filled(d), F.array(F.col("label").cast("double"))).alias("embedding")), d + 1)
            for i in range(1, iterations + 1):
                weights = weights - (step / math.sqrt(i)) * (g[:d, :d] @ weights - g[:d, d]) / max(n, 1)
            write_batch(spark.createDataFrame(list(enumerate(weights.tolist())), "position int, weight double"), f"{folder}/model", batch_id)
        rows.unpersist()

    return start(vectors, run, f"{folder}/learning")


def predict_targets(vectors: DataFrame, folder: str) -> StreamingQuery:
    """Predict a stream (vec_id, embedding, label) with the current weights; results lie in ``folder``/predictions.

    ``target`` is the label, which may be null; it has no part in the prediction.
    """
    spark = vectors.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("embedding").isNotNull())
        weights = _longer(_weights(_known(spark, folder)), longest_length(batch))
        products = F.zip_with(filled(len(weights)), F.array(*[F.lit(w) for w in weights.tolist()]), lambda a, b: a * b)
        prediction = F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("prediction")
        write_batch(batch.select("vec_id", F.col("label").cast("double").alias("target"), prediction), f"{folder}/predictions", batch_id)

    return start(vectors, run, f"{folder}/predicting")


def stream_linear_regression(
    spark: SparkSession, data_dir: str, iterations: int = 50, step: float = 0.1, share: float = 0.8, out: str | None = None
) -> DataFrame:
    """Learn linear weights from ``share`` of the labelled embedding stream and predict the rest.

    Started again with the same ``out``, the job goes on with what is new.
    """
    out = out or output_dir(spark, "stream_linear_regression")
    stream = table_stream(spark, data_dir, "embeddings")
    run_to_end(learn_weights(stream.where(_to_learn(share)), out, iterations, step))
    run_to_end(predict_targets(stream.where(~_to_learn(share)), out))
    return read_batches(spark, f"{out}/predictions", "vec_id bigint, target double, prediction double").drop("batch_id")
