"""Find benchmark passages inside documents by a prefix-filtered join.

An item's windows are short runs of its words.  A document can only hold a
window if it holds the window's rarest shingle, so that shingle alone is looked
up; the position it must have inside the window gives the one place to verify.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.rolling import ALPHANUMERIC, Words, covered, intervals, slices
from cartwheel.session import checkpoint, ship_package
from cartwheel.sources.tables import table_path

_SHINGLE = 3
_FILTER_BITS = np.uint64(64 - 20)


class WindowIndex:
    """The windows of some benchmark items, found by their rarest shingle.

    Shingles are ``_SHINGLE`` words, or the whole window where it is shorter.
    """

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.items = [i for i, _ in items]
        found = Words([t for _, t in items], ALPHANUMERIC)
        rows = []
        for i in range(len(items)):
            a, b = int(found.first[i]), int(found.first[i + 1])
            length = min(window, b - a)
            rows += [(i, s, length) for s in range(a, b - length + 1) if length]
        shingles = {n: found.runs(np.arange(len(found) - n + 1), n).tolist() for n in range(1, _SHINGLE + 1) if len(found) >= n}
        seen = Counter(shingles[min(_SHINGLE, n)][s + k] for _, s, n in rows for k in range(n - min(_SHINGLE, n) + 1))
        chosen = []
        for i, s, n in rows:
            size = min(_SHINGLE, n)
            at = min(range(n - size + 1), key=lambda k: (seen[shingles[size][s + k]], shingles[size][s + k]))
            chosen.append((size, shingles[size][s + at], at, n, i, s))
        self.words = [found.text_of(s, n) for *_, n, _, s in chosen]
        self.tables = {}
        starts = np.array([c[5] for c in chosen], dtype=np.int64)
        lengths = np.array([c[3] for c in chosen], dtype=np.int64)
        whole = found.runs(starts, lengths) if chosen else np.empty(0, np.uint64)
        for size in sorted({c[0] for c in chosen}):
            mine = np.array([k for k, c in enumerate(chosen) if c[0] == size])
            keys = np.array([chosen[k][1] for k in mine], dtype=np.uint64)
            mine, keys = mine[np.argsort(keys)], np.sort(keys)
            bits = np.zeros(1 << 20, dtype=bool)
            bits[keys >> _FILTER_BITS] = True
            offsets = np.array([chosen[k][2] for k in mine], dtype=np.int64)
            self.tables[size] = (bits, keys, mine, offsets, lengths[mine], whole[mine], np.array([chosen[k][4] for k in mine]))

    def find(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item of every window that occurs in the texts of ``found``."""
        results = [(np.empty(0, np.int64),) * 3]
        for size, (bits, keys, windows, offsets, lengths, whole, item) in self.tables.items():
            at, h = found.windows(size)
            maybe = bits[h >> _FILTER_BITS]
            at, h = at[maybe], h[maybe]
            low, high = np.searchsorted(keys, h, "left"), np.searchsorted(keys, h, "right")
            n = high - low
            entry = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text = np.searchsorted(found.first, np.repeat(at, n), "right") - 1
            start = np.repeat(at, n) - offsets[entry]
            fits = (start >= found.first[text]) & (start + lengths[entry] <= found.first[text + 1])
            start, entry = start[fits], entry[fits]
            same = found.runs(start, lengths[entry]) == whole[entry]
            start, entry = start[same], entry[same]
            same = np.array([found.text_of(s, len(w.split(b" "))) == w for s, w in zip(start, (self.words[k] for k in windows[entry]))], dtype=bool)
            results.append((start[same], lengths[entry[same]], item[entry[same]]))
        return tuple(np.concatenate(r) for r in zip(*results))


def _blocks(items: DataFrame, window: int, limit: int) -> Iterator[WindowIndex]:
    """Indexes over as many items at a time as have ``limit`` windows together; a longer item stands alone."""
    held, size = [], 0
    for item_id, text in items.toLocalIterator():
        text = (text or "").encode().lower()
        n = len(Words([text], ALPHANUMERIC))
        if held and size + n > limit:
            yield WindowIndex(held, window)
            held, size = [], 0
        held.append((item_id, text))
        size += n
    yield WindowIndex(held, window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_windows: int = 200_000) -> DataFrame:
    """Mark the words of ``docs`` that lie in a ``window``-word run of a benchmark item.

    Words are runs of digits, ASCII letters (case ignored) and characters
    beyond ASCII.  An item with fewer words is one window; one without words
    matches nothing.  Returns doc_id, n_words, n_hit (words inside an
    occurrence), item_ids (items with an occurring window, sorted, once each)
    and hits (maximal intervals, in words).  A null text has no words; rows
    that repeat a document each give a row; repeated items count once per id,
    and an item without an id marks words but is not listed.

    The benchmark is broadcast in blocks of at most ``max_windows`` windows.
    Each further block costs one more pass over the documents, so neither side
    has to fit into memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spans = "array<struct<start:bigint,end:bigint>>"
    state = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<bigint>").alias("item_ids"), F.array().cast(spans).alias("hits"),
    )
    schema = f"doc_id bigint, text string, n_words bigint, n_hit bigint, item_ids array<bigint>, hits {spans}"

    def scan(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _scan(batch, index.value)

        return run

    items = benchmark.select(F.col("item_id").cast("bigint"), "text").orderBy("item_id", "text")
    for k, index in enumerate(_blocks(items, window, max_windows)):
        state = (checkpoint(state) if k else state).mapInArrow(scan(spark.sparkContext.broadcast(index)), schema)
    return state.drop("text")


def _scan(batch: pa.RecordBatch, index: WindowIndex) -> pa.RecordBatch:
    """Add the hits of one block of the benchmark to those found so far."""
    texts = [(t or b"").lower() for t in batch["text"].cast(pa.binary()).to_pylist()]
    before, ids = batch["hits"].to_pylist(), batch["item_ids"].to_pylist()
    n_words, n_hit, item_ids, hits = [], [], [], []
    for a, b in slices(texts):
        found = Words(texts[a:b], ALPHANUMERIC)
        start, length, item = index.find(found)
        marked = covered(len(found), start, length)
        owner = np.searchsorted(found.first, start, "right") - 1
        items: dict[int, set] = {}
        for text, i in set(zip(owner.tolist(), item.tolist())):
            items.setdefault(text, set()).add(index.items[i])
        for i in range(b - a):
            mark = marked[found.first[i] : found.first[i + 1]]
            for span in before[a + i]:
                mark[span["start"] : span["end"]] = True
            n_words.append(len(mark))
            n_hit.append(int(mark.sum()))
            item_ids.append(sorted(items.get(i, set()).union(ids[a + i]) - {None}))
            hits.append(intervals(mark))
    names = batch.schema.names
    return pa.record_batch(
        [batch["doc_id"], batch["text"], *(pa.array(c, batch.schema.field(n).type) for n, c in zip(names[2:], (n_words, n_hit, item_ids, hits)))], names
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for 10-word passages of every benchmark item; one row per document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    names = F.sort_array(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hits",
    )
