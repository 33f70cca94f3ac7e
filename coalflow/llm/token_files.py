"""Token ids in files of fixed-width bit fields, in document order, with random access.

Layout, all numbers little-endian::

    blocks        BLOCK ids each, every id in ``bits`` bits, lowest bit first; the last block may be short
    doc ids       int64 per document (0 where the flag is 0)
    doc flags     uint8 per document, 0 for a document without an id
    doc ends      int64 per document: ids in this file up to and including it
    block offsets int64 per block: its first byte
    footer        bits, documents, ids, blocks (int64 each), then MAGIC

``bits`` is the fewest that hold every id of the vocabulary, so id ``i`` is found without reading others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coalflow.llm.encoding import encoder, slices
from coalflow.llm.workers import ship_package

MAGIC = b"TOKBITS1"
BLOCK = 1 << 16
FOOTER = 4 * 8 + len(MAGIC)
MANIFEST_DDL = "path string, first_doc long, first_text_hash long, n_docs long, n_tokens long"
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
DOCS_DDL = "doc_id long, start long, n_tokens long, ids binary"


def id_bits(vocabulary: int) -> int:
    """The fewest bits that hold the ids 0 to ``vocabulary - 1``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide fields."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(fields[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of packed fields, as unsigned 32-bit numbers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count, start * bits // 8).astype(np.uint32)
    first = np.arange(start, start + count, dtype=np.int64) * bits
    padded = data + bytes(8)
    windows = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    return (windows[first >> 3] >> (first & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class TokenWriter:
    """Writes one file; holds at most one block of ids and the per-document tables."""

    def __init__(self, stream, bits: int) -> None:
        self.stream, self.bits = stream, bits
        self.held: list[np.ndarray] = []
        self.n_held = self.n_tokens = self.position = 0
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []
        self.offsets: list[int] = []

    def add(self, doc_ids: list[int | None], ids: np.ndarray, bounds: np.ndarray) -> None:
        self.doc_ids.extend(doc_ids)
        self.ends.extend((self.n_tokens + bounds[1:]).tolist())
        self.n_tokens += len(ids)
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= BLOCK:
            ready = np.concatenate(self.held)
            whole = len(ready) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                self._write_block(ready[at : at + BLOCK])
            self.held, self.n_held = [ready[whole:].copy()], len(ready) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.position)
        self.position += self.stream.write(pack_bits(ids, self.bits))

    def finish(self) -> None:
        if self.n_held:
            self._write_block(np.concatenate(self.held))
        tables = (
            np.array([d or 0 for d in self.doc_ids], "<i8"), np.array([d is not None for d in self.doc_ids], np.uint8),
            np.array(self.ends, "<i8"), np.array(self.offsets, "<i8"),
            np.array([self.bits, len(self.doc_ids), self.n_tokens, len(self.offsets)], "<i8"),
        )
        for table in tables:
            self.stream.write(table.tobytes())
        self.stream.write(MAGIC)


class TokenReader:
    """Random access to one file: any range of ids, read by whole blocks."""

    def __init__(self, stream) -> None:
        self.stream = stream
        size = stream.size()
        footer = stream.read_at(FOOTER, size - FOOTER)
        if footer[-len(MAGIC):] != MAGIC:
            raise ValueError("not a token file")
        self.bits, docs, self.n_tokens, blocks = np.frombuffer(footer, "<i8", 4).tolist()
        tables = stream.read_at(docs * 17 + blocks * 8, size - FOOTER - docs * 17 - blocks * 8)
        self.doc_ids = np.frombuffer(tables, "<i8", docs)
        self.named = np.frombuffer(tables, np.uint8, docs, docs * 8).astype(bool)
        self.ends = np.frombuffer(tables, "<i8", docs, docs * 9)
        self.offsets = np.frombuffer(tables, "<i8", blocks, docs * 17)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive)."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        held = min(self.n_tokens, (last + 1) * BLOCK) - last * BLOCK
        stop = int(self.offsets[last]) + -(-held * self.bits // 8)
        data = self.stream.read_at(stop - int(self.offsets[first]), int(self.offsets[first]))
        return unpack_bits(data, self.bits, start - first * BLOCK, end - start)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, vocabulary: int, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write token files under ``folder`` in ascending ``doc_id`` order.

    ``folder`` is on storage that all machines share.  Returns the manifest, one row per file, which is also
    written there as ``manifest``; files of failed attempts are not listed in it.

    A null text is empty, so its only id is ``end_id``; a null ``doc_id`` comes first; rows repeating a
    ``doc_id`` are all written, ordered by their texts' hashes; other columns are ignored; an empty table
    gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bits = id_bits(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        task = TaskContext.get()
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        writer = stream = first = None
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}")
                    writer = TokenWriter(stream, bits)
                    first = part["doc_id"][0].as_py(), part["text_hash"][0].as_py()
                writer.add(part["doc_id"].to_pylist(), *encode(part["text"].to_pylist(), end_id))
        if writer is not None:
            writer.finish()
            stream.close()
            row = (f"{folder}/{name}", *first, len(writer.doc_ids), writer.n_tokens)
            kinds = (pa.string(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)],
                                             names=["path", "first_doc", "first_text_hash", "n_docs", "n_tokens"])

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    )
    ordered.mapInArrow(write, MANIFEST_DDL).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (ids of all documents before it over all files),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    ship_package(manifest.sparkSession)
    before = Window.orderBy("first_doc", "first_text_hash").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as stream:
                    yield from _documents(TokenReader(stream), start)

    return files.repartition(F.col("path")).mapInArrow(read, DOCS_DDL)


def _documents(reader: TokenReader, start: int) -> Iterator[pa.RecordBatch]:
    """A file's documents in batches of about sixteen blocks of ids; one document may hold more."""
    at = 0
    while at < len(reader.ends):
        before = int(reader.ends[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(reader.ends, before + 16 * BLOCK, "right")))
        ends = reader.ends[at:stop]
        ids = reader.ids(before, int(ends[-1]))
        begins = np.concatenate([[before], ends[:-1]])
        yield pa.RecordBatch.from_arrays([
            pa.array(reader.doc_ids[at:stop], mask=~reader.named[at:stop]),
            pa.array(start + begins), pa.array(ends - begins),
            pa.array([ids[a:b].tobytes() for a, b in zip(begins - before, ends - before)], pa.binary()),
        ], schema=DOCS)
        at = stop
