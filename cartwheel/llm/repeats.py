"""Find stretches of a text that repeat themselves periodically, and collapse each to its first period.

Two suffixes that share their first L words and start p words apart, with
different words before them, are a maximal pair: the L + p words from the first
on have period p and no neighbouring word extends them.  Where p is small
against L, such pairs are exactly the periodic runs.  They are read off the tree
of LCP intervals, from the longest shared prefixes to the shortest; each interval
holds the positions of its suffixes, told apart by the word to their left.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import ship_package

#: About as many words are searched together.
_TOGETHER = 1 << 18
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _split(rank: np.ndarray, at: np.ndarray, ahead: int) -> np.ndarray:
    """Order suffixes of equal ``rank`` by the rank ``ahead`` words on, and return those that stay equal.

    ``at`` holds all suffixes that share their rank with another.  A rank is
    the number of suffixes that come before the first of its group, so a group
    that falls apart keeps its place among the others.
    """
    n = len(rank)
    later = np.where(at + ahead < n, rank[np.minimum(at + ahead, n - 1)] + 1, 0)
    key = rank[at] * (n + 1) + later
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    place, group = np.arange(len(at)), rank[at]
    first = lambda values: np.maximum.accumulate(np.where(np.concatenate(([True], values[1:] != values[:-1])), place, 0))
    start = first(key)
    rank[at] = group + start - first(group)
    return at[np.bincount(start, minlength=len(at))[start] > 1]


def _shared_prefixes(words: np.ndarray, shortest: int) -> tuple[list[int], list[int]]:
    """Suffixes whose first ``shortest`` words occur elsewhere, in order, and the words each shares with the one before it.

    ``shortest`` is a power of two; fewer shared words count as none.
    """
    _, rank, sizes = np.unique(words, return_inverse=True, return_counts=True)
    at = np.flatnonzero(sizes[rank] > 1)
    rank = (np.cumsum(sizes) - sizes)[rank]
    ahead = 1
    while len(at) and ahead < shortest:
        at = _split(rank, at, ahead)
        ahead *= 2
    if not len(at):
        return [], []
    found, group = np.sort(at), rank.copy()
    while len(at):
        at = _split(rank, at, ahead)
        ahead *= 2
    found = found[np.argsort(rank[found])]
    same = np.concatenate(([False], group[found[1:]] == group[found[:-1]]))
    shared, text, known, last = np.zeros(len(found), dtype=np.int64), words.tolist(), 0, -2
    # in the order of the text, a suffix shares at most one word less than the suffix before it did
    by_position = np.argsort(found)
    by_position = by_position[same[by_position]]
    for k, i, j in zip(by_position.tolist(), found[by_position].tolist(), found[by_position - 1].tolist()):
        known = max(known - 1, shortest) if i == last + 1 else shortest
        while max(i, j) + known < len(words) and text[i + known] == text[j + known]:
            known += 1
        shared[k], last = known, i
    return found.tolist(), shared.tolist()


def _maximal_pairs(suffixes: list[int], shared: list[int], before: Sequence[int], repeats: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs whose distance is at most 1 / (repeats - 1) of what they share, as start, length and distance."""

    def joined(a: list[int], b: list[int], match: int) -> Iterator[tuple[int, int, int]]:
        """Put the positions of ``b`` into ``a``; the suffixes of both share ``match`` words and no more.

        Matches that start within half their length of each other are evenly
        spaced, and only the first of them can have another word to its left.
        So one look to each side finds the partner of a position.
        """
        reach = match // (repeats - 1)
        for i in b:
            k = bisect_left(a, i - reach)
            if k < len(a) and a[k] < i and before[a[k]] != before[i]:
                yield a[k], match + i - a[k], i - a[k]
            k = bisect_right(a, i)
            if k < len(a) and a[k] <= i + reach and before[a[k]] != before[i]:
                yield i, match + a[k] - i, a[k] - i
        for i in b:
            insort(a, i)

    opened: list[tuple[int, list[int]]] = []
    for suffix, match in chain(zip(suffixes, shared), [(-1, 0)]):
        while len(opened) > 1 and opened[-1][0] > match:
            (deep, right), (outer, left) = opened.pop(), opened.pop()
            small, large = sorted((left, right), key=len)
            yield from joined(large, small, deep)
            opened.append((outer, large))
        if not match:
            opened.clear()
        opened.append((match, [suffix]))


def find_runs(texts: Sequence[Sequence[int]], min_words: int = 24, min_repeats: int = 3) -> list[list[tuple[int, int, int]]]:
    """Periodic runs of each text, given as numbers of words: start, length and smallest period, in order."""
    if min_repeats < 3:
        raise ValueError("a run repeats its period at least three times")
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    flat = np.fromiter(chain.from_iterable(texts), dtype=np.int64, count=int(sizes.sum()))
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    if len(flat):
        # equal words of different texts count as different, so that no match crosses texts
        words = owner * (int(flat.max()) + 1) + flat
        # L words in common at a distance of p make a run of L + p words
        needed = -(-min_words * (min_repeats - 1) // min_repeats)
        suffixes, shared = _shared_prefixes(words, 1 << max(needed.bit_length() - 1, 0))
        if suffixes:
            before = [-1, *words.tolist()]
            for start, length, period in _maximal_pairs(suffixes, shared, before, min_repeats):
                if length >= min_words:
                    text = int(owner[start])
                    key = start - int(ends[text] - sizes[text]), length
                    found[text][key] = min(period, found[text].get(key, period))
    return [sorted((start, length, period) for (start, length), period in runs.items()) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside the runs and in the first period of each, joined by spaces; a word that any run drops goes."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(w for w, k in zip(words, kept) if k) if runs else b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Remove the repeats of periodic runs from every whole text: doc_id, runs and text.

    Words stand between ASCII white space.  A run is a stretch of at least
    ``min_words`` words that repeats its smallest period ``min_repeats`` times or
    more and that no neighbouring word extends; ``runs`` lists start, length and
    period in words.  ``text`` holds the remaining words, with one space between
    them.  A null, empty or blank text has no runs and gives an empty text.  Each
    row of ``docs`` gives a row, whatever its doc_id; other columns are not used.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, group, size = 0, [], 0
            for text in batch["text"]:
                group.append((text.as_py() or "").encode().split())
                size += len(group[-1])
                if size >= _TOGETHER or start + len(group) == batch.num_rows:
                    number = defaultdict(count().__next__)
                    runs = find_runs([list(map(number.__getitem__, words)) for words in group], min_words, min_repeats)
                    texts = pa.array([_collapsed(*pair) for pair in zip(group, runs)], pa.binary()).cast(pa.string())
                    named = [[dict(zip(("start", "length", "period"), r)) for r in some] for some in runs]
                    yield pa.record_batch([batch["doc_id"].slice(start, len(group)), pa.array(named, _RUNS), texts], ["doc_id", "runs", "text"])
                    start, group, size = start + len(group), [], 0

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per text: the number of runs, the run with the most repeats, and digests of all runs and of what is left.

    Of runs with equally many repeats the first counts, then that of the smallest period.
    """
    # exact comparison of length / period, largest first
    more = lambda a, b: F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int")
    order = lambda a, b: F.when(more(a, b) != 0, more(a, b)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
        F.signum(a["period"] - b["period"]).cast("int")
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    top = collapsed.select("doc_id", "runs", "text", F.get(F.array_sort("runs", order), F.lit(0)).alias("top"))
    return top.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
