"""Near-duplicate documents by SimHash fingerprints, matched with BK-trees.

Two fingerprints that differ in at most r of 64 bits agree in all but r of any
m blocks the bits are cut into.  Fingerprints are therefore spread into shards
by every choice of m - r blocks, and each shard is searched with a BK-tree of
its own, whose children are keyed by their Hamming distance to the parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.graph import components_of
from cartwheel.session import checkpoint, ship_package
from cartwheel.sources.tables import table_path

_BITS = 64
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    n = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(n))))
    count = len(found) - n + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype="<u8", count=count)
    ones = np.zeros(_BITS, dtype=np.int64)
    for i in range(0, count, _HASHES_AT_ONCE):
        some = hashes[i : i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


class BKTree:
    """Unsigned fingerprints with a payload; an edge's key is the Hamming distance to the parent."""

    def __init__(self):
        self.root = None

    def add(self, value: int, payload) -> None:
        new = (value, payload, {})
        if self.root is None:
            self.root = new
            return
        node = self.root
        while True:
            d = (value ^ node[0]).bit_count()
            if d not in node[2]:
                node[2][d] = new
                return
            node = node[2][d]

    def near(self, value: int, radius: int) -> list:
        """Payloads within ``radius``; only edges that can lead there are followed."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            own, payload, children = todo.pop()
            d = (value ^ own).bit_count()
            if d <= radius:
                found.append(payload)
            todo += [child for key, child in children.items() if d - radius <= key <= d + radius]
        return found


def _spanning_links(members: list[tuple[int, int]], guests: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links that join what lies within ``radius`` in one shard, none that the others already imply."""
    root = {node: node for _, node in members + guests}
    links = []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree = BKTree()
    for held, rows in ((True, members), (False, guests)):
        for value, node in rows:
            for other in tree.near(value, radius):
                a, b = top(node), top(other)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    links.append((node, other))
            if held:
                tree.add(value, node)
    return links


def _links_by_shard(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search the shards of one partition, whose rows arrive sorted by shard."""
    shard, members, guests = None, [], []

    def search():
        return _spanning_links(members, guests, radius) if len(members) + len(guests) > 1 else []

    for batch in batches:
        links = []
        keys = zip(batch["choice"].tolist(), batch["key"].tolist(), batch["tree"].tolist())
        values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64).tolist()
        for key, value, node, member in zip(keys, values, batch["node"].tolist(), batch["member"].tolist()):
            if key != shard:
                links += search()
                shard, members, guests = key, [], []
            (members if member else guests).append((value, node))
        yield pd.DataFrame(links, columns=["src", "dst"], dtype="int64")
    yield pd.DataFrame(search(), columns=["src", "dst"], dtype="int64")


def link_fingerprints(prints: DataFrame, radius: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links (src, dst) between the ``node`` ids of fingerprints at most ``radius`` bits apart.

    ``prints`` has distinct ``fingerprint`` values, each with its ``node``.
    The links connect everything that such pairs connect; a pair whose ends
    other links of the same shard already join is left out.  Blocks are made
    narrower as the table grows, so shards stay small.  A shard with more than
    ``tree_size`` fingerprints is split into several trees, and each of its
    fingerprints is looked up in all of them.
    """
    n = prints.count()
    blocks = next(m for m in range(radius + 1, _BITS) if m == radius + 3 or n >> (_BITS * (m - radius) // m) < 32)
    edges = [_BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]
    choices = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("key")) for i, m in enumerate(signed)
    ])
    keyed = prints.select("fingerprint", "node", F.explode(choices).alias("c")).select("fingerprint", "node", "c.choice", "c.key")
    sizes = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("fingerprint", "node"), F.col("trees"))
    placed = (
        keyed.join(sizes, ["choice", "key"])
        .withColumn("trees", F.ceil(F.col("n") / tree_size))
        .withColumn("own", own)
        .withColumn("tree", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("trees") - 1)))
        .select("choice", "key", "tree", (F.col("tree") == F.col("own")).alias("member"), "fingerprint", "node")
    )
    shards = placed.repartition("choice", "key", "tree").sortWithinPartitions("choice", "key", "tree")
    return shards.mapInPandas(lambda batches: _links_by_shard(batches, radius), "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of at most ``radius`` bits.

    ASCII letters are lower-cased, words end at ASCII white space, and a bit of
    the fingerprint is set if more than half of the ``words``-word shingles,
    repeats included, have it set in their XXH64.  Fewer words give one shingle;
    none, as for a null or empty text, gives fingerprint 0, which links like any
    other.  Returns one row per row of ``docs``: doc_id, fingerprint (signed)
    and component_id (the smallest doc_id reachable).  Rows without an id are
    fingerprinted and get the component of their fingerprint, or null if no
    row with an id is in it.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(text.as_py(), words) for text in texts), pa.int64())

    marked = checkpoint(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), simhash(F.col("text").cast("string")).alias("fingerprint")))
    prints = checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components_of(checkpoint(link_fingerprints(prints.where("node is not null"), radius)))
    labels = prints.join(groups, F.col("node") == F.col("id"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(labels, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
