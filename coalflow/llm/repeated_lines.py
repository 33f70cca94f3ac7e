"""Remove lines that repeat an earlier line, exactly or up to a few edits.

Near repeats come from a segment-partition join.  A line is cut into ``edits + 1`` segments; a line within
``edits`` edits of it holds one of them unchanged, near its place.  Each line therefore enters an index with
its own segments and probes it with the substrings of itself that could be a segment of a line as long or up
to ``edits`` shorter.  Pairs that meet are compared by a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.llm.pseudonyms import free_name
from coalflow.llm.records import PACKED_DDL, bucket_count, by_bucket, deal, in_filter, key_filter
from coalflow.llm.words import BY_SPACE, LETTER, SPACE, Words, mix, scan_words
from coalflow.llm.workers import ship_package
from coalflow.session import materialize

BY_LINE = np.full_like(BY_SPACE, LETTER)
BY_LINE[ord("\n")] = SPACE
# ``segment`` is the hash of a segment (the bucket holds more of it), ``line`` that of its line, whose lowest
# bit is 1 for a probe, and ``counts`` has eight counts of characters in lanes of four bits.
SEGMENT = np.dtype([("segment", "<u4"), ("line", "<u8"), ("counts", "<u4")])
_LANE = np.left_shift(np.uint64(1), (4 * ((np.arange(256) | 32) % 8)).astype(np.uint64))
_MIDDLE = np.uint32(0x88888888)
PAIRS_AT_ONCE = 2_000_000


def edit_distance(one: bytes, two: bytes, limit: int) -> int:
    """Edits of single bytes between two texts, or ``limit + 1`` if there are more.

    Bit vectors hold the differences between neighbouring cells of the distance table, restricted to the
    ``2 * limit + 1`` diagonals that can stay within the limit; a few operations serve one character.
    """
    if abs(len(one) - len(two)) > limit:
        return limit + 1
    width = 2 * limit + 1
    full = (1 << width) - 1
    places: dict[int, int] = {}
    for row, char in enumerate(one):
        places[char] = places.get(char, 0) | 1 << (row + limit)
    rising, falling, score = full << limit & full, 0, min(limit, len(one))
    for column, char in enumerate(two):
        match = places.get(char, 0) >> column & full
        level = (((match & rising) + rising) ^ rising | match | falling) & full
        up, down = falling | ~(level | rising) & full, level & rising
        past_end = column + limit - len(one)
        if past_end < 0:
            score += not level >> (width - 1) & 1
        else:
            place = width - 2 - past_end
            score += (up >> place & 1) - (down >> place & 1)
        rising, falling = down | ~(level >> 1 | up) & full, level >> 1 & up
    return min(score, limit + 1)


def segment_bounds(lengths: np.ndarray, number: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of a segment (from 0) of lines of these lengths; the last ones take the remainder."""
    size, longer = lengths // segments, lengths % segments
    before = np.maximum(number - (segments - longer), 0)
    return number * size + before, size + (number >= segments - longer)


def line_segments(lines: Words, chosen: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments and probes of the chosen lines: their full hashes and their records."""
    starts, lengths = lines.starts[chosen], (lines.ends - lines.starts)[chosen]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LANE[lines.data])])
    counts = (sums[lines.ends[chosen]] - sums[starts]).astype(np.uint32)
    names = lines.hashes[chosen] & ~np.uint64(1)
    hashes, records = [], []

    def add(rows: np.ndarray, at: np.ndarray, size: np.ndarray, length: np.ndarray, number: int, probe: int) -> None:
        hashed = lines.span_hashes(at[rows], (at + size)[rows], mix((length[rows] * (edits + 1) + number).astype(np.uint64)))
        record = np.empty(len(hashed), SEGMENT)
        record["segment"], record["line"], record["counts"] = hashed & np.uint64(0xFFFFFFFF), names[rows] | np.uint64(probe), counts[rows]
        hashes.append(hashed)
        records.append(record)

    every = np.arange(len(starts))
    for number in range(edits + 1):
        place, size = segment_bounds(lengths, number, edits + 1)
        add(every, starts + place, size, lengths, number, 0)
        for shorter in range(edits + 1):
            length = lengths - shorter
            place, size = segment_bounds(length, number, edits + 1)
            # Edits before the segment shift it one way, those behind it the other.
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                at = place + shift
                add(np.flatnonzero((at >= 0) & (at + size <= lengths)), starts + at, size, length, number, 1)
    return np.concatenate(hashes), np.concatenate(records)


def meeting_pairs(records: np.ndarray, edits: int) -> Iterator[pa.RecordBatch]:
    """Pairs of different lines that share a segment and whose character counts allow so few edits."""
    records = np.unique(records)
    probe = (records["line"] & np.uint64(1)).astype(bool)
    index, probes = records[~probe], records[probe]
    first = np.searchsorted(index["segment"], probes["segment"], "left")
    many = np.searchsorted(index["segment"], probes["segment"], "right") - first
    first, many, probes = first[many > 0], many[many > 0], probes[many > 0]
    done = np.concatenate([[0], np.cumsum(many)])
    at = 0
    while at < len(probes):
        stop = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
        one = np.repeat(np.arange(at, stop), many[at:stop])
        two = np.arange(done[at], done[stop]) - np.repeat(done[at:stop] - first[at:stop], many[at:stop])
        near = (probes["counts"][one] - index["counts"][two]) + _MIDDLE
        apart = sum(np.abs((near >> np.uint32(shift) & np.uint32(15)).astype(np.int8) - 8) for shift in range(0, 32, 4))
        a, b = probes["line"][one] & ~np.uint64(1), index["line"][two]
        fits = (apart <= 2 * edits) & (a != b)
        pairs = np.unique(np.stack([np.minimum(a[fits], b[fits]), np.maximum(a[fits], b[fits])], 1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["one", "two"])
        at = stop


def near_lines(texts: DataFrame, edits: int, least: int) -> DataFrame:
    """Pairs ``one``, ``two`` of line hashes whose lines are within ``edits`` edits, each pair once."""
    spark = texts.sparkSession
    buckets = bucket_count(spark)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in scan_words(batches, BY_LINE):
            _, first = np.unique(lines.hashes, return_index=True)
            first = first[(lines.ends - lines.starts)[first] >= least]
            yield deal(*line_segments(lines, first, edits), buckets)

    pairs = materialize(by_bucket(
        texts.select("text").mapInArrow(index, PACKED_DDL), SEGMENT,
        lambda records, bucket: meeting_pairs(records, edits), "one long, two long").distinct())
    wanted = spark.sparkContext.broadcast(key_filter(pairs.selectExpr("explode(array(one, two)) line")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in scan_words(batches, BY_LINE):
            names, first = np.unique(lines.hashes & ~np.uint64(1), return_index=True)
            hit = in_filter(wanted.value, names)
            held = [lines.data[lines.starts[i] : lines.ends[i]].tobytes().lower() for i in first[hit]]
            yield pa.RecordBatch.from_arrays([pa.array(names[hit].view(np.int64)), pa.array(held, pa.binary())], names=["line", "body"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [edit_distance(a.as_py(), b.as_py(), edits) <= edits for a, b in zip(batch["body_one"], batch["body_two"])]
            yield batch.select(["one", "two"]).filter(pa.array(near, pa.bool_()))

    bodies = texts.select("text").mapInArrow(read, "line long, body binary").dropDuplicates(["line"])
    return (
        pairs.join(bodies.toDF("one", "body_one"), "one").join(bodies.toDF("two", "body_two"), "two")
        .mapInArrow(verify, "one long, two long")
    )


def remove_repeated_lines(docs: DataFrame, edits: int = 2, least: int = 32) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and their number in ``n_removed``.

    Documents are in order of ``doc_id`` (null last), and lines in order within them.  A line of any length goes
    if an equal line comes before it, and one of at least ``least`` bytes also if a line of that length within
    ``edits`` single-byte edits does; the case of A to Z is ignored.  Lines of white space stay.

    A null text stays null.  Rows that repeat a whole document (``doc_id`` and text) are treated alike, so
    they stay equal.  A column ``n_removed`` that ``docs`` already has is replaced; other columns stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("document"), "text")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lines in scan_words(batches, BY_LINE):
            number = np.arange(len(lines.hashes))
            marks = np.concatenate([[0], np.cumsum(BY_SPACE[lines.data] != SPACE)])
            written = np.flatnonzero(marks[lines.ends] > marks[lines.starts])
            row = np.searchsorted(lines.bounds, written, "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array((lines.hashes[written] & ~np.uint64(1)).view(np.int64)), part["doc_id"].take(pa.array(row)),
                part["document"].take(pa.array(row)), pa.array((number[written] - lines.bounds[row]).astype(np.int32)),
            ], names=["line", "doc_id", "document", "number"])

    found = materialize(texts.mapInArrow(occurrences, "line long, doc_id long, document long, number int"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document", "number")
    lines = found.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    order = lines.select("line", "first")
    later = (
        near_lines(texts, edits, least)
        .join(order.toDF("one", "first_one"), "one").join(order.toDF("two", "first_two"), "two")
        .select(F.when(F.col("first_one") < F.col("first_two"), F.col("two")).otherwise(F.col("one")).alias("line"))
        .distinct().withColumn("near", F.lit(True))
    )
    repeated = lines.join(later, "line", "left").where("n > 1 or near")
    gone = (
        found.join(repeated, "line").where(F.col("near") | (place != F.col("first")))
        .groupBy("document").agg(F.collect_set("number").alias("gone"))
    )
    document, gone_name = free_name(docs, "document"), free_name(docs, "gone")
    marked = docs.drop("n_removed").withColumn(document, F.xxhash64("doc_id", "text")).join(
        gone.toDF(document, gone_name), document, "left").drop(document)
    return marked.mapInArrow(_without(gone_name), _schema_with_count(docs))


def _schema_with_count(docs: DataFrame):
    from pyspark.sql.types import IntegerType

    return docs.drop("n_removed").schema.add("n_removed", IntegerType(), False)


def _without(column: str):
    """Drop the numbered lines (counting those that are not empty) from the texts."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, gone in zip(batch["text"].to_pylist(), batch[column].to_pylist()):
                counts.append(len(gone or ()))
                if gone:
                    gone, number, kept = set(gone), -1, []
                    for line in text.split("\n"):
                        number += bool(line)
                        if not line or number not in gone:
                            kept.append(line)
                    text = "\n".join(kept)
                texts.append(text)
            names = [name for name in batch.schema.names if name != column]
            columns = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], names=[*names, "n_removed"])

    return rewrite
