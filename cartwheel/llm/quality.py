"""A text classifier on learned subword embeddings.

Every word has hashed vectors for itself and its character n-grams; their mean
is the word's vector, the mean over the words is the document's, and a softmax
layer turns that into class probabilities.  Repetition has vectors of its own:
a word that repeats one of the two before it also counts as a repeat.  NumPy
trains the vectors by stochastic gradient descent on a bounded sample; Spark
scores all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from math import exp
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import ship_package
from cartwheel.sources.tables import table_path

#: Words that stand for a repeat: control characters, which ordinary texts do not hold.
_REPEATS = ("\1", "\2")
_SPREAD = np.uint32(0x9E3779B1)


def words_of(text: str | None) -> list[str]:
    """The words of a text, and a mark for each that repeats the word before it or the one before that."""
    words = (text or "").split()
    again, alternating = sum(map(eq, words, words[1:])), sum(map(eq, words, words[2:]))
    return words + [_REPEATS[0]] * again + [_REPEATS[1]] * alternating or [""]


class SubwordClassifier:
    """Two-class model: ``vectors`` per hash slot, ``output`` weights and biases per class."""

    def __init__(self, slots: int = 1 << 17, size: int = 12, longest: int = 4, seed: int = 1):
        self.rng = np.random.default_rng(seed)
        self.longest, self.slots = longest, slots
        self.vectors = self.rng.uniform(-1 / size, 1 / size, (slots, size)).astype(np.float32)
        self.output, self.bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)

    def slots_of(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hash slots of whole words and of their n-grams of 2 to 4 UTF-8 bytes, and the position of the word each belongs to."""
        raw = [b"<%s>" % w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw) + bytes(self.longest), dtype=np.uint8).astype(np.uint32)
        n = int(sizes.sum())
        word, left = np.repeat(np.arange(len(raw)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
        hashes, owners, gram = [np.fromiter(map(crc32, raw), dtype=np.uint32, count=len(raw))], [np.arange(len(raw))], data[:n]
        for k in range(1, self.longest):
            gram = gram | data[k : k + n] << np.uint32(8 * k)
            hashes.append(gram[left > k] + np.uint32(k))
            owners.append(word[left > k])
        mixed = np.concatenate(hashes) * _SPREAD
        return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(self.slots), np.concatenate(owners)

    def fit(self, texts: list[str | None], labels: list[int], epochs: int = 5, rate: float = 0.3) -> SubwordClassifier:
        """Minimise the log loss by one gradient step per document, at a rate that falls to zero."""
        docs = []
        for text in texts:
            words, counts = zip(*Counter(words_of(text)).items())
            at, owner = self.slots_of(words)
            share = (np.array(counts) / np.bincount(owner) / sum(counts))[owner]
            slots, which = np.unique(at, return_inverse=True)
            docs.append((slots, np.bincount(which, weights=share).astype(np.float32)))
        steps, done = epochs * len(docs), 0
        for _ in range(epochs):
            for i in self.rng.permutation(len(docs)):
                slots, share = docs[i]
                hidden = share @ self.vectors[slots]
                scores = hidden @ self.output + self.bias
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[labels[i]] -= 1
                step = np.float32(rate * (1 - done / steps))
                back = self.output @ error
                self.output -= step * np.outer(hidden, error)
                self.bias -= step * error
                # the shares of a long text are small, so its vectors are moved by their size relative to the largest
                self.vectors[slots] -= step * np.outer(share / share.max(), back)
                done += 1
        return self

    def weights(self) -> tuple[np.ndarray, float]:
        """What each slot adds to the log odds of class 1, and the bias: the softmax of two classes is linear before the exponent."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0]), float(self.bias[1] - self.bias[0])


class Scorer:
    """Scores texts with a fitted model; what a word adds is worked out once and remembered for about ``limit`` words."""

    def __init__(self, model: SubwordClassifier, limit: int = 250_000):
        self._model, self._limit, self._known = model, limit, {}
        self._weights, self._bias = model.weights()

    def __call__(self, texts: Iterable[str | None]) -> Iterator[float]:
        group, size = [], 0
        for text in texts:
            group.append(words_of(text))
            size += len(group[-1])
            if size > 1 << 16:
                yield from self._together(group)
                group, size = [], 0
        yield from self._together(group)

    def _together(self, group: list[list[str]]) -> Iterator[float]:
        known, every = self._known, set().union(*group)
        new = list(every.difference(known))
        if len(known) + len(new) > self._limit:
            known.clear()
            new = list(every)
        if new:
            slots, owner = self._model.slots_of(new)
            known.update(zip(new, (np.bincount(owner, weights=self._weights[slots]) / np.bincount(owner)).tolist()))
        for words in group:
            odds = self._bias + sum(map(known.__getitem__, words)) / len(words)
            yield 1 / (1 + exp(-max(-60.0, min(60.0, odds))))


def train(labelled: DataFrame, max_rows: int = 3000, key: str | None = None) -> SubwordClassifier:
    """Fit a model to the columns ``text`` and ``label`` (0 or 1; other labels are ignored).

    At most about ``max_rows`` rows are used, chosen by a hash of the text and
    of the column ``key``, so a rerun trains on the same rows; their texts must
    fit into the driver.  Rows that share both are chosen together: without a
    key that differs between copies of a text, all or none of them are used.
    Without rows the model gives every text 0.5.
    """
    rows = labelled.where("label in (0, 1)")
    share = max_rows / max(rows.count(), 1)
    if share < 1:
        drawn = F.xxhash64(*([key] if key else []), F.col("text").cast("string"), F.lit("sample"))
        rows = rows.where(F.pmod(drawn, F.lit(1_000_000)) < int(share * 1_000_000))
    sample = rows.select(F.col("text").cast("string").alias("text"), F.col("label").cast("int").alias("label")).toPandas().sort_values(["text", "label"])
    return SubwordClassifier().fit(sample["text"].tolist(), sample["label"].tolist())


def score(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row; it replaces a column of that name.

    Only ``text`` counts.  Null, empty and blank texts are scored alike, as a text of one empty word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = pa.array(list(scorer(text.as_py() for text in batch["text"])), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_documents(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Fit the quality labels of the documents that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return train(docs.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"), key="doc_id")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; ``held_out`` marks those that training never saw."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = score(docs, fit_documents(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
