"""Join documents whose sets of word shingles overlap almost wholly, and group them.

1. Only documents that share some of their rarest shingles can be alike (prefix filter): of ``n`` shingles, in
   one order for all documents, a partner shares one of the first ``n - ceil(t * n) + 1``.  Shingles are
   counted over the corpus, and documents whose rarest shingles occur nowhere else drop out here.
2. Documents connected by such shingles form candidate groups, which are compared in blocks.
3. In a block, shingles are hashed into groups and each document becomes the point of its group counts.  An
   R-tree of the points bounds the overlap with all documents of a node by the sum of coordinate minima.
   Pairs that survive the bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.llm.components import connected_components
from coalflow.llm.records import PACKED_DDL, bucket_count, by_bucket, deal, in_filter, key_filter
from coalflow.llm.words import BY_SPACE, Words, mix, scan_words
from coalflow.llm.workers import ship_package
from coalflow.session import materialize

# Shingles whose hash lies in this share of all hashes come first in the order and are counted.
COUNTED = int(0.375 * 2**64)
# ``shingle``: hash (its bucket holds more of it); ``set``: hash of the whole set; ``slack``: shingles sent for
# the document beyond its prefix.
ENTRY = np.dtype([("shingle", "<u4"), ("set", "<u8"), ("slack", "<u2")])
SHARED = np.dtype([("set", "<u8"), ("shingle", "<u8"), ("count", "<u4"), ("slack", "<u2")])
GROUPS = 64
NODE = 32
BLOCK = 2048


class Shingles:
    """Distinct shingle hashes of a run of texts: ``values`` between ``bounds``, sorted within each text, and
    ``sets``, a hash of each whole set (0 for an empty one)."""

    def __init__(self, words: Words, size: int) -> None:
        count = np.diff(words.bounds)
        hashes = words.hashes
        combined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for place in range(size):
            combined += mix(hashes[place : place + len(combined)] + np.uint64(place + 1))
        combined = mix(combined)
        held = []
        for start, words_here in zip(words.bounds[:-1].tolist(), count.tolist()):
            if words_here >= size:
                held.append(np.unique(combined[start : start + words_here - size + 1]))
            elif words_here:
                short = mix(hashes[start : start + words_here] + np.arange(1, words_here + 1, dtype=np.uint64)).sum(keepdims=True)
                held.append(mix(short + np.uint64(words_here)))
            else:
                held.append(np.empty(0, np.uint64))
        self.counts = np.array([len(h) for h in held], np.int64)
        self.values = np.concatenate([np.empty(0, np.uint64), *held])
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.values + np.uint64(size)))])
        self.sets = np.where(self.counts > 0, mix(np.diff(sums[self.bounds]) + self.counts.astype(np.uint64)), 0)


def prefix_length(counts: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of which a partner must share one: all but those that it may lack, and one more."""
    return counts - -(-counts * percent // 100) + 1


def prefix_entries(shingles: Shingles, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What a run of texts sends to be counted: hashes and records."""
    _, first = np.unique(shingles.sets, return_index=True)
    first = first[shingles.counts[first] > 0]
    need = prefix_length(shingles.counts, percent)
    # Hashes are sorted, so the counted ones come first; a small set may need some of the others too.
    counted = np.add.reduceat(np.concatenate([shingles.values < np.uint64(COUNTED), [False]]).astype(np.int64), shingles.bounds[:-1]) if len(need) else need
    sent = np.maximum(counted, need)[first]
    at = np.repeat(shingles.bounds[:-1][first] - np.cumsum(sent) + sent, sent) + np.arange(sent.sum())
    records = np.empty(len(at), ENTRY)
    hashes = shingles.values[at]
    records["shingle"] = hashes & np.uint64(0xFFFFFFFF)
    records["set"] = np.repeat(shingles.sets[first], sent)
    records["slack"] = np.repeat(np.minimum(sent - need[first], 65535), sent)
    return hashes, records


def count_shingles(records: np.ndarray, bucket: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keep the shingles that several sets hold, with their number, and send them back to their sets."""
    records = np.unique(records)
    _, first, counts = np.unique(records["shingle"], return_index=True, return_counts=True)
    count = np.repeat(counts, counts)
    records, count = records[count > 1], count[count > 1]
    shared = np.empty(len(records), SHARED)
    shared["set"], shared["slack"], shared["count"] = records["set"], records["slack"], count
    shared["shingle"] = records["shingle"] | np.uint64(bucket << 32)
    yield deal(records["set"], shared, buckets)


def rarest_shared(records: np.ndarray, bucket: int) -> Iterator[pa.RecordBatch]:
    """The shared shingles of each set's prefix.

    Shingles that only one set holds are rarest, so they fill the prefix first: of ``m`` shared shingles the
    rarest ``m - slack`` belong to it.
    """
    order = np.lexsort((records["shingle"], records["count"], records["set"]))
    records = records[order]
    _, first, held = np.unique(records["set"], return_index=True, return_counts=True)
    rank = np.arange(len(records)) - np.repeat(first, held)
    kept = records[rank < np.repeat(held, held) - records["slack"].astype(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(kept[name].astype(np.int64)) for name in ("set", "shingle")], names=["set", "shingle"])


class Tree:
    """Two-level R-tree over points of group counts, packed in order of size and of the counts themselves."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((*points[:, :4].T, sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.first = np.arange(0, len(points), NODE)
        self.highest = np.maximum.reduceat(self.points, self.first)
        self.smallest = self.sizes[self.first]
        self.largest = np.maximum.reduceat(self.sizes, self.first)

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Documents whose overlap with the point can reach the threshold, by the sum of coordinate minima."""
        def needed(other: np.ndarray) -> np.ndarray:
            return -(-percent * (size + other) // (100 + percent))

        fits = (self.largest * 100 >= size * percent) & (self.smallest * percent <= size * 100)
        fits[fits] = np.minimum(self.highest[fits], point).sum(1) >= needed(self.smallest[fits])
        rows = (self.first[fits][:, None] + np.arange(NODE)).ravel()
        rows = rows[rows < len(self.points)]
        return self.order[rows[np.minimum(self.points[rows], point).sum(1) >= needed(self.sizes[rows])]]


def links_in_block(names: np.ndarray, sets: list[np.ndarray], part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all alike documents of one block, or of two if ``part`` has both 0 and 1.

    Documents already connected are not compared again, so a family of copies costs about one comparison per
    member and not one per pair.
    """
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    points = np.bincount(owner * GROUPS + (mix(values) % np.uint64(GROUPS)).astype(np.int64), minlength=len(sets) * GROUPS)
    points = points.reshape(-1, GROUPS).astype(np.int32)
    across = part.min() != part.max()
    inside = np.flatnonzero(part == part.max())
    tree = Tree(points[inside], sizes[inside])
    root = np.arange(len(sets))
    links = []
    for one in np.flatnonzero(part == part.min()).tolist():
        found = inside[tree.search(points[one], int(sizes[one]), percent)]
        found = found[(root[found] != root[one]) & (across | (found > one))]
        while len(found):
            two = int(found[0])
            shared = np.isin(sets[one], sets[two], assume_unique=True).sum()
            if 100 * shared >= percent * (sizes[one] + sizes[two] - shared):
                links.append((int(names[one]), int(names[two])))
                root[root == root[two]] = root[one]
            found = found[1:]
            found = found[root[found] != root[one]]
    return links


def similar_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``one``, ``two`` between hashes of different shingle sets, enough to connect all that are alike."""
    spark = texts.sparkSession
    buckets = bucket_count(spark)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in scan_words(batches, BY_SPACE):
            yield deal(*prefix_entries(Shingles(words, size), percent), buckets)

    counted = by_bucket(texts.select("text").mapInArrow(send, PACKED_DDL), ENTRY, lambda r, bucket: count_shingles(r, bucket, buckets), PACKED_DDL)
    prefixes = materialize(by_bucket(counted, SHARED, rarest_shared, "set long, shingle long"))
    first = prefixes.groupBy("shingle").agg(F.min("set").alias("one"), F.max("set").alias("other")).where("one != other")
    meeting = prefixes.join(first, "shingle").select("one", F.col("set").alias("two"))
    groups = materialize(connected_components(meeting).toDF("set", "group"))
    wanted = spark.sparkContext.broadcast(key_filter(groups.select("set")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in scan_words(batches, BY_SPACE):
            shingles = Shingles(words, size)
            names, rows = np.unique(shingles.sets, return_index=True)
            hit = in_filter(wanted.value, names) & (names != 0)
            held = [shingles.values[shingles.bounds[r] : shingles.bounds[r + 1]].tobytes() for r in rows[hit]]
            yield pa.RecordBatch.from_arrays([pa.array(names[hit].view(np.int64)), pa.array(held, pa.binary())], names=["set", "shingles"])

    # Every pair of blocks of a group meets in one task; most groups are a single block.
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        groups.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("set", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    sets = texts.select("text").mapInArrow(read, "set long, shingles binary").dropDuplicates(["set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for task, row in zip(zip(*(batch[c].to_pylist() for c in ("group", "low", "high"))), zip(*(batch[c] for c in ("set", "block", "shingles")))):
                if task != now:
                    yield from linked(held)
                    now, held = task, []
                held.append(row)
        yield from linked(held)

    def linked(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if len(rows) > 1:
            names, part, sets = zip(*rows)
            found = links_in_block(
                np.array([n.as_py() for n in names]), [np.frombuffer(s.as_py(), np.uint64) for s in sets],
                np.array([p.as_py() for p in part]), percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["one", "two"])

    return (
        placed.join(sets, "set").repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "set")
        .mapInArrow(compare, "one long, two long")
    )


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    One row per document: ``doc_id``, ``n_shingles`` (distinct runs of ``size`` words) and ``component_id``, the
    smallest ``doc_id`` that links lead to, its own included.  Words lie between white space, in small letters
    for A to Z.  A text with fewer words is one shingle; a null text or one without words has none and is
    linked with nothing.  Repeated rows keep their number and get one group; rows without a ``doc_id`` join
    groups but don't name them.  Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan_words(batches, BY_SPACE):
            shingles = Shingles(words, size)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(shingles.counts), pa.array(shingles.sets.view(np.int64))], names=["doc_id", "n_shingles", "set"])

    described = materialize(texts.mapInArrow(describe, "doc_id long, n_shingles long, set long"))
    groups = connected_components(similar_sets(texts, size, percent)).toDF("set", "group")
    full, empty = described.where("set != 0"), described.where("set = 0")
    # The smallest document of each set, then of each group of sets; sets without links are their own group.
    leaders = full.groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(groups, "set", "left").select(
        "set", "doc_id", F.coalesce("group", "set").alias("group"))
    least = leaders.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = leaders.select("set", "group").join(least, "group").select("set", "component_id")
    return full.join(named, "set").select("doc_id", "n_shingles", "component_id").union(
        empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
