"""Byte-level BPE encoding and decoding with a rank file.

Merges are found with a segment tree over byte positions: its leaves hold the
rank of the pair that starts there, its root the leftmost smallest rank.  A
merge changes three leaves, so it costs a logarithmic number of updates.  The
trees of many pieces lie side by side in one array and take their merges
together.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.pieces import SPACE, PieceEncoder, tokenizer_folder
from cartwheel.session import ship_package
from cartwheel.sources.tables import table_path

#: The split pattern that belongs to the rank files, with white space spelled out.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]")
)
_NONE = np.iinfo(np.int64).max
#: Up to so many texts of like length are encoded one by one.
_FEW = 16
#: About as many bytes leave a worker at once.
_SENT = 4 << 20


class BytePairs:
    """A vocabulary of byte strings with merge ranks, as read from a ``.tiktoken`` file."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.tokens = np.empty(max(self.ranks.values()) + 1, dtype=object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that joins to a token, as one sorted number each, and that token."""
        pairs = {
            (self.ranks[token[:i]] << 32) | self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        known = np.array(sorted(pairs), dtype=np.int64)
        return known, np.array([pairs[p] for p in known.tolist()], dtype=np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaves of the pairs (left, right) at position ``at``: rank and position in one number."""
        pair, (known, merged) = (left << 32) | right, self._pairs
        i = np.minimum(np.searchsorted(known, pair), len(known) - 1)
        return np.where((left >= 0) & (right >= 0) & (known[i] == pair), merged[i] * width + at, _NONE)

    def _merge(self, texts: Sequence[bytes], width: int) -> Iterator[bytes]:
        """Encode texts of at most ``width`` bytes each; ``width`` is a power of two."""
        n = len(texts)
        lengths = np.array([len(t) for t in texts])
        raw = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), dtype=np.uint8).reshape(n, width)
        # one more column stands for the outside: it has no token, and links lead to it at both ends
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width] = np.where(np.arange(width) < lengths[:, None], self._bytes[raw], -1)
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), (n, width + 1)).copy()
        before = np.broadcast_to(np.concatenate(([width], np.arange(width))), (n, width + 1)).copy()
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        tree[:, width:] = self._keys(ids[:, :-1], ids[:, 1:], np.arange(width), width)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at], before[rows, right] = right, at
            own = self._keys(rank, ids[rows, right], at, width)
            prior = self._keys(ids[rows, left], rank, left, width)
            # the outside has no leaf; its update falls on the merged position instead
            prior, left = np.where(left == width, own, prior), np.where(left == width, at, left)
            for leaf, key in ((gone, _NONE), (at, own), (left, prior)):
                node = leaf + width
                tree[rows, node] = key
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != _NONE]
        live = ids >= 0
        flat = ids[live].astype("<u4").tobytes()
        ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends))

    def _merge_one(self, text: bytes) -> bytes:
        """Encode one text by the same merges on plain lists, which is faster where few texts have a like length."""
        n, ranks = len(text), self.ranks
        width = 1 << (n - 1).bit_length()
        parts, after, before = [text[i : i + 1] for i in range(n)], list(range(1, n + 1)), list(range(-1, n - 1))

        def key(at: int) -> int:
            rank = ranks.get(parts[at] + parts[after[at]]) if after[at] < n else None
            return _NONE if rank is None else rank * width + at

        tree = [_NONE] * width + [key(i) for i in range(n)] + [_NONE] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NONE:
            at = tree[1] % width
            gone = after[at]
            parts[at], parts[gone], after[at] = parts[at] + parts[gone], b"", after[gone]
            if after[at] < n:
                before[after[at]] = at
            for leaf in (gone, at, before[at]):
                if leaf >= 0:
                    node = leaf + width
                    tree[node] = key(leaf) if leaf != gone else _NONE
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return b"".join(ranks[p].to_bytes(4, "little") for p in parts if p)

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        found, sized = {}, defaultdict(list)
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                found[word] = self.ranks[raw].to_bytes(4, "little")
            else:
                sized[1 << (len(raw) - 1).bit_length()].append((word, raw))
        for width, some in sized.items():
            step = max(1, (1 << 18) // width)
            for a in range(0, len(some), step):
                names, raw = zip(*some[a : a + step])
                found.update(zip(names, self._merge(raw, width) if len(raw) > _FEW else map(self._merge_one, raw)))
        return found

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces of text, each word among them once."""
        split = [_SPLIT.findall(p) for p in pieces]
        found = self.encode_words(set().union(*split))
        return [b"".join(map(found.__getitem__, words)) for words in split]

    def decode(self, encoded: Iterable[bytes | None]) -> Iterator[bytes]:
        for ids in encoded:
            yield b"".join(self.tokens[np.frombuffer(ids or b"", dtype="<u4")].tolist())


@lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> BytePairs:
    return BytePairs(content)


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> PieceEncoder:
    """One encoder per worker process: what it has learnt serves the tasks that follow."""
    return PieceEncoder(_vocabulary(content).encode_pieces, limit=250_000, together=1 << 18)


def _converted(frame: DataFrame, source: str, made: Sequence[str], rank_file: str | Path, convert) -> DataFrame:
    """Replace the column ``source`` by binary columns ``made``.

    ``convert`` takes the content of the rank file, once per task, and returns
    a function from the values of ``source`` to tuples of new values.  Rows
    leave in small batches, so a worker holds few results at a time.
    """
    spark = frame.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    kept = [f for f in frame.schema if f.name != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made_from = convert(content.value)
        for batch in batches:
            others, start, rows, size = batch.select([f.name for f in kept]), 0, [], 0
            for row in made_from(value.as_py() for value in batch[source]):
                rows.append(row)
                size += sum(map(len, row))
                if size >= _SENT or start + len(rows) == batch.num_rows:
                    new = [pa.array(values, pa.binary()) for values in zip(*rows)]
                    yield pa.record_batch([*others.slice(start, len(rows)).columns, *new], [*others.schema.names, *made])
                    start, rows, size = start + len(rows), [], 0

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} binary" for name in made]
    return frame.mapInArrow(run, ", ".join(fields))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def encode(docs: DataFrame, rank_file: str | Path) -> DataFrame:
    """Token ids of every whole text: doc_id, and ids as little-endian 32-bit numbers.

    Nothing in a text counts as a special token.  A null or empty text has no
    ids.  Each row of ``docs`` gives a row, whatever its doc_id; its other
    columns are not used.  The rank file, a few MB at most, is sent to the
    executors; ``rank_file`` only has to exist where this is called.
    """
    return _converted(_texts(docs), "text", ["ids"], rank_file, lambda content: lambda texts: zip(_encoder(content)(texts)))


def decode(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Replace the column ``ids`` by ``decoded``, the bytes that the ids stand for."""
    return _converted(encoded, "ids", ["decoded"], rank_file, lambda content: lambda ids: zip(_vocabulary(content).decode(ids)))


def round_trip(docs: DataFrame, rank_file: str | Path) -> DataFrame:
    """Encode every text and decode its ids in one step: doc_id, ids and decoded, as ``encode`` and ``decode`` give them."""

    def convert(content: bytes):
        encoder, vocabulary = _encoder(content), _vocabulary(content)
        return lambda texts: ((ids, *vocabulary.decode([ids])) for ids in encoder(texts))

    return _converted(_texts(docs), "text", ["ids", "decoded"], rank_file, convert)


def digests(both: DataFrame, *more: str) -> DataFrame:
    """One row per text with the number of its ids, digests of the ids and of the decoded bytes, and the columns ``more``."""
    return both.select(
        "doc_id", *more, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    return digests(round_trip(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_folder(tokenizer_dir) / "byte_bpe_50k.tiktoken"))
