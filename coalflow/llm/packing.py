"""Pack tokenized documents into fixed-length training sequences with harmonic length classes.

A piece longer than ``capacity / (k + 1)`` and no longer than ``capacity / k`` belongs to class ``k``, and a
sequence of that class takes exactly ``k`` pieces.  Which sequence a piece joins depends only on counts, so
every partition packs on its own, in one pass over the scan: no shuffle, and no state beyond open sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from coalflow.llm.encoding import encoder, slices
from coalflow.llm.workers import give_back_memory, ship_package

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# A remainder that fills this share of its slot is not cut further.
SNUG = 0.98
# Sequence ids of one partition lie in their own range of this many.
PARTITION_RANGE = 1 << 40


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences first, then pieces that fill their slots exactly.

    The remainder gives off the largest slot ``capacity // k`` that it covers, until it fits a slot snugly or
    is under a sixteenth of a sequence.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        if rest * 16 <= capacity or rest >= SNUG * (capacity // (capacity // rest)):
            pieces.append(rest)
            break
        slot = capacity // -(-capacity // rest)
        pieces.append(slot)
        rest -= slot
    return pieces


def length_class(length: int, capacity: int) -> int:
    """Pieces per sequence for a piece of this length; high counts are rounded down to five leading bits, so
    that short pieces share few classes."""
    count = capacity // length
    spare = max(0, count.bit_length() - 5)
    return count >> spare << spare


class _Packer:
    """Open sequences of one partition, by class."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cut_lengths(len(ids), self.capacity):
            count = length_class(length, self.capacity)
            waiting = self.open[count]
            waiting.append((doc_id, start, ids[start : start + length].copy(), len(ids)))
            start += length
            if len(waiting) == count:
                yield from self._close(waiting)
                waiting.clear()

    def finish(self) -> Iterator[tuple]:
        """Join what is left of all classes end to end and cut it at the capacity; the last tokens go to
        sequences whose lengths are powers of two, which need no padding."""
        rest = [piece for count in sorted(self.open) for piece in self.open[count]]
        left = sum(len(piece[2]) for piece in rest)
        taken, size, room = [], 0, 0
        for doc_id, start, ids, total in rest:
            while len(ids):
                if not taken:
                    size = room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                taken.append((doc_id, start, part, total))
                start += len(part)
                room -= len(part)
                if not room:
                    left -= size
                    yield from self._close(taken)
                    taken = []
        self.open.clear()


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (the document's ids with the end id), ``sequence_id`` and
    ``offset`` (the piece's place in its sequence, without gaps).  Every id lies in exactly one piece.

    A null or empty text is a document of the end id alone; repeated rows are packed as often as they come; a
    null ``doc_id`` stays null; other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() * PARTITION_RANGE)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encode(part["text"].to_pylist(), end_id)
                rows = []
                for row, doc_id in enumerate(part["doc_id"].to_pylist()):
                    rows.extend(packer.add(doc_id, ids[bounds[row] : bounds[row + 1]]))
                if rows:
                    yield _to_batch(rows)
        if rows := list(packer.finish()):
            yield _to_batch(rows)
        give_back_memory()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES_DDL)
