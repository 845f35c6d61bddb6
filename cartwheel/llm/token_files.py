"""Token ids in seekable zstandard files, one frame per document.

A file holds a skippable frame with the ids of its documents, an independent
checksummed frame per document, and a seek table in zstandard's seekable
format.  Any zstandard tool can decompress a whole file; a reader that wants
some documents decompresses only theirs.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Collection, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.pieces import PieceEncoder, tokenizer_folder
from cartwheel.session import checkpoint, output_dir, ship_package
from cartwheel.sources.tables import table_path

_INDEX_MAGIC, _TABLE_MAGIC = 0x184D2A50, 0x184D2A5E
#: The last four bytes of a seekable file.
_END = bytes.fromhex("b1ea928f")


def pack(doc_ids: list, frames: list[tuple[bytes, int]], width: int) -> bytes:
    """One file of compressed ``frames``, each given with its uncompressed size; ids take ``width`` bytes."""
    sink = pa.BufferOutputStream()
    index = pa.table({"doc_id": pa.array(doc_ids, pa.int64())}).replace_schema_metadata({"width": str(width)})
    with pa.ipc.new_stream(sink, index.schema) as out:
        out.write_table(index)
    head = sink.getvalue().to_pybytes()
    head = struct.pack("<II", _INDEX_MAGIC, len(head)) + head
    entries = struct.pack("<II", len(head), 0) + b"".join(struct.pack("<II", len(f), size) for f, size in frames)
    table = entries + struct.pack("<IB", len(frames) + 1, 0) + _END
    return b"".join([head, *(f for f, _ in frames), struct.pack("<II", _TABLE_MAGIC, len(table)), table])


def unpack(data: bytes, wanted: Collection | None = None) -> Iterator[tuple[int | None, int, int, np.ndarray | None]]:
    """For each document of a file: its id, the ids before it in the file, their number, and the ids themselves if wanted."""
    n, _ = struct.unpack_from("<IB", data, len(data) - 9)
    entries = np.frombuffer(data, dtype="<u4", count=2 * n, offset=len(data) - 9 - 8 * n).reshape(n, 2).astype(np.int64)
    ends = np.cumsum(entries[:, 0])
    index = pa.ipc.open_stream(pa.py_buffer(data[8 : ends[0]])).read_all()
    width = int(index.schema.metadata[b"width"])
    reader, before = zstandard.ZstdDecompressor(), 0
    for doc_id, start, end, size in zip(index["doc_id"].to_pylist(), ends, ends[1:], entries[1:, 1]):
        ids = None
        if wanted is None or doc_id in wanted:
            ids = np.frombuffer(reader.decompress(data[start:end]), dtype=f"<u{width}").astype("<u4")
        yield doc_id, before, int(size) // width, ids
        before += int(size) // width


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[PieceEncoder, int]:
    """An encoder and the bytes that an id takes; kept by the worker process for the tasks that follow."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4

    def encode(pieces: list[str]) -> Iterator[bytes]:
        return (np.array(e.ids, dtype=f"<u{width}").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False))

    return PieceEncoder(encode), width


def write_token_files(docs: DataFrame, tokenizer_file: str | Path, folder: str, end_id: int = 2, file_bytes: int = 8 << 20) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``folder`` in ascending doc_id order.

    The tokenizer must split texts byte by byte (a ByteLevel pre-tokenizer), as
    then equal words have equal ids wherever they stand.  Files hold about
    ``file_bytes`` each and sort by name within a partition.  A null or empty
    text has the end id alone; rows without a doc_id come first; rows that
    repeat one stay separate documents; other columns are not used.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _encoder(content.value)
        end, writer = end_id.to_bytes(width, "little"), zstandard.ZstdCompressor(level=1, write_checksum=True)
        names, frames, size = [], [], 0
        for batch in batches:
            for name, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                names.append(name)
                frames.append((writer.compress(ids + end), len(ids) + width))
                size += len(frames[-1][0])
                if size >= file_bytes:
                    yield pa.record_batch([pa.array([pack(names, frames, width)], pa.binary())], ["file"])
                    names, frames, size = [], [], 0
        if names:
            yield pa.record_batch([pa.array([pack(names, frames, width)], pa.binary())], ["file"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(files, "file binary")
    # Spark's text sink writes a record's bytes as they are and ends it with a separator: here, the file's own last bytes.
    whole = packed.select(F.expr(f"substring(file, 1, octet_length(file) - {len(_END)})").cast("string").alias("value"))
    whole.write.options(maxRecordsPerFile=1, encoding="ISO-8859-1", lineSep=_END.decode("latin-1")).text(folder)


def read_token_files(spark: SparkSession, folder: str, doc_ids: Collection | None = None) -> DataFrame:
    """The documents of ``folder``, or those of ``doc_ids``: file, doc_id, before (ids before it in the file), ids (32-bit)."""
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch["path"].to_pylist(), batch["content"]):
                found = [d for d in unpack(data.as_py(), doc_ids) if d[3] is not None]
                yield pa.record_batch(
                    [
                        pa.array([path] * len(found), pa.string()), pa.array([d[0] for d in found], pa.int64()),
                        pa.array([d[1] for d in found], pa.int64()), pa.array([d[3].tobytes() for d in found], pa.binary()),
                    ],
                    ["file", "doc_id", "before", "ids"],
                )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(documents, "file string, doc_id bigint, before bigint, ids binary")


def token_positions(documents: DataFrame) -> DataFrame:
    """Where each document starts in the whole sequence of ids: doc_id, start, n_tokens, ids_crc32."""
    rows = checkpoint(
        documents.select("file", "doc_id", "before", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    )
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return rows.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Write the token files of all documents to ``out``, by default a new folder, and report what they hold."""
    out = out or output_dir(spark, "token_files")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_folder(tokenizer_dir) / "byte_bpe_50k.json", out)
    return token_positions(read_token_files(spark, out))
