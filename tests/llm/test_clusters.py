"""Clusters of integer points against a plain version with full distances."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np

from cartwheel.llm import clusters


def _plain(vectors, k, rounds, size):
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    nearest = lambda p, centres: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))
    centres = [points[i] for i in sorted(points, key=lambda i: sha256(b"1:%d" % i).hexdigest())[:k]]
    for _ in range(rounds):
        members = [[] for _ in centres]
        for p in points.values():
            members[nearest(p, centres)[1]].append(p)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return {i: nearest(p, centres)[::-1] for i, p in points.items()}, centres


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, v) for i, v in enumerate(np.round(draw.normal(size=(400, 4)), 1).tolist())]  # coarse values, so that distances tie
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4), (905, [float("inf"), 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id bigint, embedding array<double>, cluster string").repartition(5)
    for k, rounds in ((16, 3), (1, 1), (500, 1)):
        found, centres = clusters.cluster_vectors(frame, k=k, rounds=rounds, size=4)
        expected, plain = _plain(vectors, k, rounds, 4)
        assert centres == plain
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    empty, none = clusters.cluster_vectors(frame.limit(0))
    assert none == [] and empty.collect() == []


def test_rows_without_or_with_repeated_ids_each_count(spark):
    rows = [(1, [0.0]), (1, [0.0]), (None, [1.0]), (None, [9.0])]
    found, centres = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), k=2, rounds=1, size=1)
    # both centroids start at the repeated vector, so in the first round all points go to the first and move it to their mean
    assert centres == [[160], [0]]
    assert sorted((r["cluster"], r["distance"]) for r in found.collect()) == [(0, 416**2), (1, 0), (1, 0), (1, 64**2)]


def test_reports_of_all_embeddings(spark, sf0001):
    found = clusters.clustered_embeddings(spark, sf0001).collect()
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, centres = _plain([tuple(r) for r in table if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in r["embedding"])], 16, 3, 64)
    inertia = [sum(d for c, d in expected.values() if c == n) for n in range(len(centres))]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert {tuple(r) for r in found} == {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in expected.items()}
    assert len(found) == len(expected)
