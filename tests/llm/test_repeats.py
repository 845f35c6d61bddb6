"""Periodic runs against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from cartwheel.llm import repeats


def _plain_runs(words, min_words=24, min_repeats=3):
    n, found = len(words), {}
    for p in range(1, n // min_repeats + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            length = end + p - start
            if length >= max(min_words, min_repeats * p):
                found.setdefault((start, length), p)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def _texts():
    draw, texts = random.Random(11), []
    for size in [0, 1, 23, 24, 25, 200, 400]:
        texts += [[draw.randrange(k) for _ in range(size)] for k in (1, 2, 3)]
    for _ in range(60):
        text = []
        for _ in range(draw.randint(1, 4)):
            unit = [draw.randrange(3) for _ in range(draw.randint(1, 12))]
            text += unit * draw.randint(1, 12) + unit[: draw.randrange(len(unit))] + [draw.randrange(4) for _ in range(draw.randrange(4))]
        texts.append(text)
    line = list(range(100, 120))
    texts.append([w for i in range(40) for w in (200 + i, *line)])  # one line after ever other words is no run
    return texts


def test_runs_equal_a_plain_search():
    texts = _texts()
    assert repeats.find_runs(texts) == [_plain_runs(t) for t in texts]
    assert [repeats.find_runs([t])[0] for t in texts] == [_plain_runs(t) for t in texts]
    assert repeats.find_runs(texts, 5, 4) == [_plain_runs(t, 5, 4) for t in texts]
    assert repeats.find_runs([]) == []


def test_reports_of_whole_texts(spark, docs, no_docs, rows):
    made = [" ".join(f"w{i}" for i in t) for t in _texts()]
    frame = docs.select("doc_id", "text", "source").union(spark.createDataFrame([(1000 + i, t, "") for i, t in enumerate(made)], "doc_id bigint, text string, source string"))
    expected = []
    for doc_id, text in [*((r[0], r[1]) for r in rows), *((1000 + i, t) for i, t in enumerate(made))]:
        words = (text or "").split()
        # the very long text without structure has short repeats only
        runs = _plain_runs(words) if len(words) < 10_000 else []
        gone = {i for s, length, p in runs for i in range(s + p, s + length)}
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        digest = lambda parts, by: hashlib.sha256(by.join(parts).encode()).hexdigest()
        expected.append(
            (doc_id, len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None, digest(["%d,%d,%d\n" % r for r in runs], ""), digest([w for i, w in enumerate(words) if i not in gone], " "))
        )
    found = repeats.run_report(repeats.collapse_runs(frame)).collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert repeats.run_report(repeats.collapse_runs(no_docs)).count() == 0
