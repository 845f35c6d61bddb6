"""Group vectors around centroids with exact integer arithmetic.

Which of two centroids is nearer to a vector is the side of their bisector that
it lies on: one integer scalar product against a threshold.  Normals and
thresholds of all pairs are worked out once a round; then each vector holds a
tournament, in which the nearest centroid so far meets the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint, ship_package
from cartwheel.sources.tables import table_path

#: Scaled components stay below this size, so that every sum of 64 products fits into 64 bits.
_LARGEST = 1 << 26


class Bisectors:
    """Finds the nearest of some centroids; of equally near ones, that with the smaller number."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, dtype=np.int64)
        norms = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None, :] - self.centroids[:, None])
        self.thresholds = norms[None, :] - norms[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each point, and the squared distance to it."""
        best = np.zeros(len(points), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            beyond = np.einsum("ij,ij->i", points, self.normals[best, rival]) > self.thresholds[best, rival]
            best[beyond] = rival
        return best, ((points - self.centroids[best]) ** 2).sum(axis=1)


def lattice_points(vectors: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """Scale the components of each vector and round them down: vec_id and point.

    Vectors that are null, of another size, or with a component that is null,
    not finite or too large (a million or more at a scale of 64) are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    whole = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & usable)
    return whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("point"))


def _batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["point"].flatten().to_numpy().reshape(-1, size)


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Replace each centroid by the mean of the points nearest to it, rounded down; one without points stays."""
    size, shared = len(centroids[0]), points.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one row per cluster; its last column counts the points
        total = np.zeros((len(shared.value.centroids), size + 1), dtype=np.int64)
        for _, some in _batches(batches, size):
            best, _ = shared.value.nearest(some)
            np.add.at(total, best, np.column_stack((some, np.ones(len(some), dtype=np.int64))))
        cluster, position = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster), pa.array(position), pa.array(total[cluster, position])], ["cluster", "position", "total"])

    parts = points.mapInArrow(sums, "cluster bigint, position bigint, total bigint")
    found = {(r["cluster"], r["position"]): r["total"] for r in parts.groupBy("cluster", "position").agg(F.sum("total").alias("total")).collect()}
    return [
        [found.get((c, i), 0) // found[c, size] for i in range(size)] if (c, size) in found else old for c, old in enumerate(centroids)
    ]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Assign the points of ``lattice_points`` to ``k`` centroids: vec_id, cluster and distance (squared); and the centroids.

    The first centroids are the points with the smallest digests of seed and
    vec_id; each round moves them to the rounded means of their points.  Points
    that repeat a vec_id each count; those without a vec_id only start a cluster
    if others are too few.  With fewer than ``k`` points there are as many
    centroids as points.  Other columns are not used.
    """
    ship_package(vectors.sparkSession)
    points = lattice_points(vectors, size, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r["point"]) for r in points.orderBy(digest.asc_nulls_last(), "point").limit(k).collect()]
    for _ in range(rounds if centroids else 0):
        centroids = _moved(points, centroids)
    shared = vectors.sparkSession.sparkContext.broadcast(Bisectors(centroids)) if centroids else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in _batches(batches, size):
            best, distance = shared.value.nearest(some)
            yield pa.record_batch([batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings, and add the inertia of each cluster and of all, and a digest of the centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    assigned = checkpoint(assigned)
    sums = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = [(c, sums.get(c, 0), sum(sums.values()), digest) for c, digest in enumerate(digests)]
    # one row per centroid
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
