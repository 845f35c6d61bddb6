"""Exact removal of repeated passages.

A passage is a window of a fixed number of words.  Wherever a window's word
sequence has already started earlier in the corpus, the words it covers are
removed, so the first copy stays and every later one goes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.rolling import NOT_SPACE, Words, covered, intervals, slices
from cartwheel.session import ship_package
from cartwheel.sources.tables import table_path

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _in_order(table: pa.Table) -> pa.Table:
    """The rows of one part by id, nulls last; equal ids by text, so that a rerun gives the same order."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _texts(table: pa.Table) -> list[bytes]:
    return [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]


def _hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Both hashes of every window."""
    hashes, checks = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)]
    for a, b in slices(texts):
        found = Words(texts[a:b], NOT_SPACE)
        start, h = found.windows(words)
        hashes.append(h)
        checks.append(found.checks(start, words))
    return np.concatenate(hashes), np.concatenate(checks)


def _in_turn(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal windows together, earlier ones first, and which of them repeat the one before."""
    order = np.lexsort((checks, hashes))
    h, c = hashes[order], checks[order]
    return order, np.concatenate((np.zeros(min(len(h), 1), dtype=bool), (h[1:] == h[:-1]) & (c[1:] == c[:-1])))


def pack(ascending: np.ndarray) -> bytes:
    """Ascending numbers as steps, all first bytes before all second ones: the high bytes are zeros, which a shuffle compresses."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _to_buckets(table: pa.Table, words: int, buckets: int) -> pa.Table:
    """The distinct windows of one part of the corpus, cut by hash into buckets; only buckets with windows get a row."""
    hashes, checks = _hashes(_texts(table), words)
    order, again = _in_turn(hashes, checks)
    order = order[~again]
    hashes, checks = hashes[order], checks[order]
    bucket = hashes // np.uint64(min(2**64 // buckets + 1, 2**64 - 1))
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = bucket[np.concatenate((np.zeros(min(len(bucket), 1), dtype=np.int64), cuts))].astype(np.int32)
    cut = lambda values: np.split(values, cuts) if len(values) else []
    return pa.table({
        "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()),
        "bucket": pa.array(rows, pa.int32()),
        "hashes": pa.array([pack(h) for h in cut(hashes)], pa.binary()),
        "checks": pa.array([c.tobytes() for c in cut(checks)], pa.binary()),
    })


def _seen_before(table: pa.Table) -> pa.Table:
    """For each part in one bucket, the hashes that an earlier part holds as well."""
    table = table.sort_by("part")
    parts = [unpack(h) for h in table["hashes"].to_pylist()]
    order, again = _in_turn(np.concatenate(parts), np.concatenate([np.frombuffer(c, dtype=np.uint32) for c in table["checks"].to_pylist()]))
    later = np.empty(len(order), dtype=bool)
    later[order] = again
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    blobs = [h[again].tobytes() for h, again in zip(parts, np.split(later, cuts))]
    keep = pa.array([bool(b) for b in blobs])
    return pa.table({"part": table["part"].combine_chunks(), "hashes": pa.array(blobs, pa.binary())}).filter(keep)


def _without_repeats(docs: pa.Table, seen: pa.Table, words: int, schema: pa.Schema) -> pa.Table:
    docs = _in_order(docs)
    texts = _texts(docs)
    known = np.sort(np.concatenate([np.frombuffer(h, dtype=np.uint64) for h in seen["hashes"].to_pylist()] or [np.empty(0, np.uint64)]))
    rows = []
    for a, b in slices(texts):
        found = Words(texts[a:b], NOT_SPACE)
        start, h = found.windows(words)
        value, first, which = np.unique(h, return_index=True, return_inverse=True)
        at = np.searchsorted(known, value)
        old = (known[np.minimum(at, len(known) - 1)] == value) if len(known) else np.zeros(len(value), dtype=bool)
        again = old[which] | (first[which] != np.arange(len(h)))
        gone = covered(len(found), start[again], words)
        if b < len(texts):  # what starts here is a repeat for the rest of this part
            known = np.union1d(known, value)
        for i, text in enumerate(texts[a:b]):
            mark = gone[found.first[i] : found.first[i + 1]]
            spans = intervals(mark)
            own, kept, last = text.split(), [], 0
            for s in spans:
                kept += own[last : s["start"]]
                last = s["end"]
            kept += own[last:]
            rows.append((len(own), int(mark.sum()), b" ".join(kept).decode(), spans))
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([docs["doc_id"].combine_chunks(), *(pa.array(c, t) for c, t in zip(columns, schema.types[1:]))], schema=schema)


def remove_repeated_passages(docs: DataFrame, words: int = 20, part_bytes: int = 16 << 20) -> DataFrame:
    """Remove every word covered by a ``words``-word window whose sequence starts earlier in ``docs``.

    Earlier means a smaller ``doc_id``, or an earlier start in the same
    document; windows are judged on the input, not on what is left of it.
    Returns doc_id, n_words, n_removed, text (the kept words joined by single
    spaces) and removed (the maximal removed intervals, in words).  A null
    text has no words; rows without an id come last in the order; rows that
    repeat an id each give a row; other columns of ``docs`` are not used.

    The corpus is cut by id into parts of about ``part_bytes`` of text.  Each
    part sends its distinct windows to buckets of hash values, so even a
    passage found in every document reaches its bucket once per part; the
    bucket answers which of them an earlier part holds.  The texts are
    shuffled once and met by those answers.  Windows of different parts are
    equal if two hashes with 96 bits together agree; within a part, the first
    64 bits tell its few million windows apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(size / part_bytes))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    # an id counts once for every 4 KB of its text, so that long documents in a row do not make a part too large
    weighted = texts.select(F.explode(F.array_repeat("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) / 4096).cast("int") + 1)).alias("doc_id"))
    bounds = np.array(weighted.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] or [], dtype=np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(bounds, ids.fillna(0).to_numpy(np.int64), side="left")
        return pd.Series(np.where(ids.isna(), len(bounds), part).astype(np.int32))

    spans = "array<struct<start:bigint,end:bigint>>"
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()), ("removed", _SPANS)])
    by_part = texts.withColumn("part", part_of("doc_id")).repartition(parts, "part")
    hashes = by_part.groupBy("part").applyInArrow(
        lambda t: _to_buckets(t, words, parts), "part int, bucket int, hashes binary, checks binary"
    )
    seen = hashes.groupBy("bucket").applyInArrow(_seen_before, "part int, hashes binary")
    return by_part.groupBy("part").cogroup(seen.groupBy("part")).applyInArrow(
        lambda d, s: _without_repeats(d, s, words, schema),
        f"doc_id bigint, n_words bigint, n_removed bigint, text string, removed {spans}",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages from all documents; one row per document with a digest of what is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    done = remove_repeated_passages(docs)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
