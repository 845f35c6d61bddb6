"""Near-duplicate vectors: search graphs per shard, every vector looked up in every shard of its label."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.hnsw import Graph
from cartwheel.plans.graph import components_of
from cartwheel.session import checkpoint, ship_package
from cartwheel.sources.tables import table_path

#: Float32 similarities are off by less; what lies this close below the threshold is verified too.
_SLACK = 1e-4
#: Blocks of queries that a copy of a search graph serves.
_STRIP = 8
_AUDITED = 48


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(table: pa.Table, place: str, graph: bool) -> pa.Table:
    """One row that holds a shard with its search graph, or a block of queries."""
    table = table.sort_by("node")
    vectors = _unit(_matrix(table))
    held = {"node": table["node"].to_numpy(), "copies": table["copies"].to_numpy(), "vectors": vectors}
    if graph:
        held["graph"] = Graph(vectors)
    return pa.table({
        "label": table["label"][:1], "dim": table["dim"][:1], place: table[place][:1], f"{place}_data": pa.array([pickle.dumps(held)], pa.binary()),
    })


def _moved(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Some of the vectors, each moved a little: what it comes from surely lies within ``threshold``."""
    some = vectors[np.linspace(0, len(vectors) - 1, min(_AUDITED, len(vectors))).astype(int)].astype(np.float64)
    step = np.random.default_rng(3).normal(size=some.shape)
    step /= np.linalg.norm(step, axis=1, keepdims=True)
    return _unit(some + step * np.sqrt(max(0.0, 1 - ((1 + threshold) / 2) ** 2)))


def _beam_search(graph: Graph, queries: np.ndarray, beam: int, low: np.float32) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of the graph) from ``low`` on; a beam that ends full of them may have missed some, so it is widened."""
    n = len(graph.vectors)
    rows, width, found = np.arange(len(queries)), beam, []
    while len(rows):
        sims, ids = graph.search(queries[rows], min(width, n))
        full = (sims[:, -1] >= low) & (width < n)
        q, k = np.nonzero((sims >= low) & ~full[:, None])
        found.append((rows[q], ids[q, k]))
        rows, width = rows[full], width * 4
    q, v = (np.concatenate(x) for x in zip(*found))
    return q, v


def _matches(
    graph: Graph, queries: np.ndarray, threshold: float, recall: float, own: np.ndarray, held: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of the graph) at or just below the threshold.

    Two samples are compared with all vectors: slightly moved vectors of the
    graph, which surely have matches, and some of the queries, whose matches
    with themselves do not count (``own`` and ``held`` are the nodes of the
    queries and of the graph).  If too few matches of either were found, every
    beam is widened; in the end all queries are compared with all vectors.
    """
    n, low = len(graph.vectors), np.float32(threshold - _SLACK)
    near = lambda some: some.astype(np.float32) @ graph.vectors.T >= low
    audited = np.linspace(0, len(queries) - 1, min(_AUDITED, len(queries))).astype(int)
    truth = (near(queries[audited]) & (own[audited][:, None] != held)).sum()
    moved = _moved(graph.vectors, threshold)
    sure = near(moved).sum()
    beam = 64
    while beam < n:
        if len(_beam_search(graph, moved, beam, low)[0]) >= recall * sure:
            q, v = _beam_search(graph, queries, beam, low)
            if (np.isin(q, audited) & (own[q] != held[v])).sum() >= recall * truth:
                return q, v
        beam *= 2
    parts = [(q + a, v) for a in range(0, len(queries), 256) for q, v in [np.nonzero(near(queries[a : a + 256]))]]
    q, v = (np.concatenate(x) for x in zip(*parts))
    return q, v


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` positions that the links (a, b) connect each position with."""
    label = np.arange(n)
    while True:
        new, low = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search(table: pa.Table, threshold: float, recall: float) -> pa.Table:
    """Link counts of a block's vectors within one shard, and links that connect what belongs together."""
    block, shard = (pickle.loads(table[c][0].as_py()) for c in ("block_data", "shard_data"))
    q, v = _matches(shard["graph"], block["vectors"], threshold, recall, block["node"], shard["node"])
    exact = np.concatenate([np.einsum("nd,nd->n", block["vectors"][q[a : a + 65536]], shard["vectors"][v[a : a + 65536]]) for a in range(0, len(q) + 1, 65536)])
    keep = (exact >= threshold) & (block["node"][q] != shard["node"][v])
    q, v = q[keep], v[keep]
    links = np.bincount(q, weights=shard["copies"][v], minlength=len(block["node"])).astype(np.int64)
    nodes = np.unique(np.concatenate((block["node"], shard["node"][v])))
    top = _joined(np.searchsorted(nodes, block["node"][q]), np.searchsorted(nodes, shard["node"][v]), len(nodes))
    n_links = np.zeros(len(nodes), dtype=np.int64)
    n_links[np.searchsorted(nodes, block["node"])] = links
    return pa.table({"node": nodes, "linked": nodes[top], "n_links": n_links})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.98, shard_size: int = 16384, block_size: int = 2048
) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``, and group what the links connect.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable) and kept
    (it is the smallest of its component).  Rows with a null label or id, and
    vectors that are null, empty, zero or hold null or non-finite numbers,
    link with nothing, as do vectors of different lengths.

    Equal vectors are merged first and counted, so any number of copies is
    searched once.  Each label's vectors are split into shards with a search
    graph each, and into blocks of queries; every block meets every shard.
    Beams are widened until audits against full comparison find the share
    ``recall`` of the links.  Every pair found is verified in double precision.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    valid = rows.where(usable)
    merged = checkpoint(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).withColumn("dim", F.size("embedding"))
    )
    sizes = merged.groupBy("label", "dim").agg(F.count(F.lit(1)).alias("n"))
    place = lambda seed, size: F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil(F.col("n") / size)).cast("int")
    placed = merged.join(sizes, ["label", "dim"]).withColumns({"shard": place(1, shard_size), "block": place(2, block_size)}).drop("n")
    shards = placed.groupBy("label", "dim", "shard").applyInArrow(
        lambda t: _pack(t, "shard", True), "label bigint, dim int, shard int, shard_data binary"
    )
    blocks = placed.groupBy("label", "dim", "block").applyInArrow(
        lambda t: _pack(t, "block", False), "label bigint, dim int, block int, block_data binary"
    )
    # a task takes one shard and a strip of blocks, so a large label is the work of many tasks
    parts = sizes.select("label", "dim", F.ceil(F.col("n") / shard_size).cast("int").alias("shards"), F.ceil(F.col("n") / (block_size * _STRIP)).cast("int").alias("strips"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    queries = blocks.join(parts, ["label", "dim"]).select("label", "dim", "block", "block_data", F.expr("block % strips").alias("strip"), each("shards").alias("shard"))
    graphs = shards.join(parts, ["label", "dim"]).select("label", "dim", "shard", "shard_data", each("strips").alias("strip"))
    met = queries.join(graphs, ["label", "dim", "shard", "strip"]).groupBy("label", "dim", "shard", "strip", "block")
    found = checkpoint(met.applyInArrow(lambda t: _search(t, threshold, recall), "node bigint, linked bigint, n_links bigint"))
    groups = components_of(found.where("node != linked").select(F.col("node").alias("src"), F.col("linked").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("found"))
    per_class = (
        merged.join(counts, "node", "left")
        .join(groups, F.col("node") == F.col("id"), "left")
        .select("label", "embedding", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = valid.join(per_class, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group all embeddings with a cosine of 0.93 or more within their label."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
