"""Encode texts piece by piece, so that a word met before costs one lookup.

Byte-level tokenizers split a text by a pattern that never joins what stands
before and after the end of a word.  White space and the word behind it can
therefore be encoded on their own, as can the punctuation that follows, and
most of a text consists of few such pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

#: Characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"
#: White space with a run of letters and digits, or with other characters and the letters and digits behind them, as in "'ll".
_PIECE = re.compile(rf"[{SPACE}]*(?:[^\W_]+|[^{SPACE}]_*(?:[^\w{SPACE}]_*)*[^\W_]*)|[{SPACE}]+")


class PieceEncoder:
    """Encodes texts with the help of ``encode``, which turns new pieces into bytes.

    At most about ``limit`` pieces are remembered; then the memory starts anew.
    New pieces of about ``together`` characters of text are encoded together.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000, together: int = 1 << 20):
        self._encode, self._limit, self._size, self._known = encode, limit, together, {}

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The encoded texts, in order."""
        group, size = [], 0
        for text in texts:
            group.append(_PIECE.findall(text or ""))
            size += len(text or "")
            if size > self._size:
                yield from self._together(group)
                group, size = [], 0
        yield from self._together(group)

    def _together(self, group: list[list[str]]) -> Iterator[bytes]:
        known, every = self._known, set().union(*group)
        new = list(every.difference(known))
        if len(known) + len(new) > self._limit:
            known.clear()
            new = list(every)
        if new:
            known.update(zip(new, self._encode(new)))
        for pieces in group:
            yield b"".join(map(known.__getitem__, pieces))


def tokenizer_folder(path: str | None = None) -> Path:
    """The folder of vocabulary files: ``path``, or what the environment variable TOKENIZER_DIR names."""
    return Path(path or os.environ["TOKENIZER_DIR"])
