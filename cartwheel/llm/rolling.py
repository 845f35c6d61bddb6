"""Rabin-Karp hashes of word windows, computed with NumPy over many texts at once.

Texts are joined into one byte buffer, so that finding words, hashing them and
rolling the window hash are array operations without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CHECK_BASE = 0xC2B2AE3D27D4EB4F
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
#: Keeps the first k bytes of a little-endian 8-byte lane.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of digits, lower-case ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[128:] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX
    return (x ^ (x >> _HALF)) * _MIX


def _rolled(h: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and running sums, from which the hash of any run of the words hashed in ``h`` follows."""
    one = np.ones(1, dtype=np.uint64)
    powers = np.cumprod(np.concatenate((one, np.full(len(h), base, dtype=np.uint64))), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(h), pow(base, -1, 2**64), dtype=np.uint64), dtype=np.uint64)
    return powers, np.concatenate((one, np.cumsum(h * inverse, dtype=np.uint64) + one))


def slices(texts: Sequence[bytes], max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_bytes:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of several texts: where they lie, their hashes, and hashes of runs of them.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: Sequence[bytes], kind: np.ndarray):
        self.data = b"\n".join(texts) + b"\n" * 9
        raw = np.frombuffer(self.data, dtype=np.uint8)
        inside = np.concatenate(([False], kind[raw]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate(([0], np.searchsorted(self.starts, text_ends)))
        self._roll(raw)

    def __len__(self) -> int:
        return len(self.starts)

    def _roll(self, raw: np.ndarray) -> None:
        lanes = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        h = left.astype(np.uint64) * np.uint64(_BASE)
        rows = None
        while len(at):
            lane = lanes[at] & _FIRST[np.minimum(left, 8)]
            if rows is None:
                h = _mixed(h ^ lane)
                rows = np.flatnonzero(left > 8)
                at, left = at[rows] + 8, left[rows] - 8
            else:
                h[rows] = _mixed(h[rows] ^ lane)
                more = left > 8
                rows, at, left = rows[more], at[more] + 8, left[more] - 8
        self._hashes = h
        self._powers, self._sums = _rolled(h, _BASE)

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the runs of ``length`` words that begin at the words ``start``."""
        end = start + length
        return _mixed((self._sums[end] - self._sums[start]) * self._powers[start])

    def checks(self, start: np.ndarray, length: int) -> np.ndarray:
        """Second hashes of the same runs, of 32 bits and with another base, to tell apart runs whose first ones agree."""
        powers, sums = _rolled(_mixed(self._hashes), _CHECK_BASE)
        return (_mixed((sums[start + length] - sums[start]) * powers[start]) >> _HALF).astype(np.uint32)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words that lies within one text, in order."""
        text_end = np.repeat(self.first[1:], np.diff(self.first))
        start = np.flatnonzero(np.arange(len(self)) + length <= text_end)
        return start, self.runs(start, length)

    def text_of(self, start: int, length: int) -> bytes:
        """The words of a run, joined by single spaces."""
        return b" ".join(self.data[s:e] for s, e in zip(self.starts[start : start + length], self.ends[start : start + length]))


def covered(n: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Mark which of ``n`` positions lie in any of the given runs."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


def intervals(marked: np.ndarray) -> list[dict]:
    """The maximal runs of marked positions, each with its start and exclusive end."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
