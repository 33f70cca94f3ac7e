"""Pack tokenized documents into as few training sequences as possible, cutting only those that are too long.

Only the number of pieces of each length decides what fits together, so the packing is worked out once on
that table of at most ``capacity`` counts.  Lengths are combined by exact complements: what a sequence still
lacks is looked up among the sums of one, two and three lengths that are left, and a combination found is used
as often as its pieces last.  Where no sum fits exactly, the longest piece that fits goes in.  The result is
a list of patterns; every piece finds its place in them by its number among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coalflow.llm.encoding import ByteEncoder, encoder, slices
from coalflow.llm.workers import ship_package
from coalflow.operators.joins import small
from coalflow.session import run_dir

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary()),
    ("part", pa.int32()), ("place", pa.int64()),
])
PIECES_DDL = "doc_id long, piece int, start long, length int, ids binary, part int, place long"


class Complements:
    """Lengths still to be packed, indexed by the sums of two of them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        # Whether two lengths may have this sum; cleared when a search finds none, since lengths only run out.
        self.has_pair = np.ones(len(counts), bool)

    def _pair(self, total: int) -> list[int]:
        """Two lengths left with this sum, as unequal as possible."""
        long = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (self.left[long] > 0) & (self.left[total - long] > (2 * long == total))
        best = int(fits.argmax()) if len(long) else 0
        return [int(long[best]), total - int(long[best])] if len(long) and fits[best] else []

    def exact(self, gap: int) -> list[int]:
        """Up to three lengths left that fill the gap exactly; none if there are no such lengths."""
        if self.left[gap]:
            return [gap]
        if self.has_pair[gap]:
            if pair := self._pair(gap):
                return pair
            self.has_pair[gap] = False
        first = np.arange(gap - 2, 0, -1)
        for length in first[(self.left[first] > 0) & self.has_pair[gap - first]].tolist():
            self.left[length] -= 1
            pair = self._pair(gap - length)
            self.left[length] += 1
            if pair:
                return [length, *pair]
            if not self._pair(gap - length):
                self.has_pair[gap - length] = False
        return []

    def longest(self, gap: int) -> int:
        """The longest length left that fits the gap; 0 if none does."""
        fitting = np.flatnonzero(self.left[1 : gap + 1])
        return int(fitting[-1]) + 1 if len(fitting) else 0


def fill_sequences(counts: np.ndarray, exact: bool) -> Iterator[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences have each, the longest lengths first.  With ``exact``, exact
    complements go before the longest length that fits."""
    capacity = len(counts) - 1
    index = Complements(counts)
    while longest := index.longest(capacity):
        pattern, gap = [], capacity
        before = index.left.copy()
        while longest:
            taken = exact and pattern and index.exact(gap) or [longest]
            pattern += taken
            gap -= sum(taken)
            for length in taken:
                index.left[length] -= 1
            longest = index.longest(gap)
        index.left = before
        times = min(int(before[length]) // needed for length, needed in Counter(pattern).items())
        for length in pattern:
            index.left[length] -= times
        yield pattern, times


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences have each, for ``counts[n]`` pieces of length ``n``; the
    capacity is the greatest length that ``counts`` has a place for.

    Exact complements can use up short pieces that longer ones still to come would need, mostly where pieces
    are few.  So best fit alone is tried as well, and the plan with fewer sequences is taken.
    """
    return min((list(fill_sequences(counts, exact)) for exact in (True, False)), key=lambda plan: sum(times for _, times in plan))


class Places:
    """Where the pieces of each length go: ``rows`` has a length, the first number of a run of its pieces, the
    sequence of that piece and the offset there; the next pieces of the run go to the next sequences."""

    def __init__(self, counts: np.ndarray) -> None:
        rows, used, sequence = [], np.zeros_like(counts), 0
        for pattern, times in plan_sequences(counts):
            offset = 0
            for length in pattern:
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        self.rows = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.ends = np.cumsum(counts)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        # All pieces in one line, ordered by length and number, so that one search finds the run.
        runs = self.ends[self.rows[:, 0] - 1] + self.rows[:, 1]
        run = np.searchsorted(runs, self.ends[length - 1] + number, "right") - 1
        return self.rows[run, 2] + number - self.rows[run, 1], self.rows[run, 3]


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Encode the documents and cut those longer than ``capacity``; a cut document's first piece is the short one.

    ``part`` and ``place`` number the pieces of equal length: ``place`` counts those of one task, ``part``.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file, ByteEncoder).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for texts in slices(batch, "text"):
                ids, bounds = encode(texts["text"].to_pylist(), end_id)
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(piece, first[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece, capacity, first[doc])
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                offsets = np.append(bounds[:-1][doc] + start, bounds[-1]) * ids.itemsize
                yield pa.RecordBatch.from_arrays([
                    texts["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]),
                    pa.array(np.full(len(doc), part, np.int32)), pa.array(place),
                ], schema=PIECES)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, PIECES_DDL)


def pack_best_fit(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into few sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (the place there, without gaps).
    ``tokenizer_file`` is a byte-level one.  The encoded pieces are stored in the shared folder, so each text
    is encoded once; the driver gets one count for each length.

    A null or empty text is a document of the end id alone; repeated rows are packed as often as they come; a
    null ``doc_id`` stays null; a text of any length is cut into whole sequences and a rest; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "pieces")
    cut_documents(docs, tokenizer_file, capacity, end_id).write.parquet(folder)
    pieces = spark.read.schema(PIECES_DDL).parquet(folder)
    # Numbers of equal-length pieces run on from task to task.
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "part", "pieces", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")).persist()
    counts = np.zeros(capacity + 1, np.int64)
    for row in before.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row.length] = row.pieces
    places = Places(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        pieces.join(small(before.drop("pieces")), ["length", "part"])
        .withColumn("found", place("length", F.col("before") + F.col("place")))
        .select("doc_id", "piece", "start", "length", "ids", "found.sequence_id", "found.offset")
    )
