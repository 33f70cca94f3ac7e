"""Exchange many small fixed-width records between tasks as packed arrays, and filter by fixed-size bit sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from coalflow.llm.words import mix
from coalflow.llm.workers import give_back_memory

PACKED_DDL = "bucket int, data binary"
FILTER_BITS = 25


def bucket_count(spark: SparkSession) -> int:
    """Buckets for packed records: one for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(keys: np.ndarray, records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack structured records by their keys' hashes: one row per bucket that has any."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1) != 0) if len(bucket) else np.empty(0, np.int64)
    parts = [part.tobytes() for part in np.split(records, first[1:])] if len(first) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first].astype(np.int32)), pa.array(parts, pa.binary())], names=["bucket", "data"])


def by_bucket(packed: DataFrame, kind: np.dtype, work: Callable[[np.ndarray, int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``work`` to all records of each bucket and its number, one bucket at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for bucket, data in zip(batch["bucket"].to_pylist(), batch["data"]):
                if bucket != now and held:
                    yield from work(np.frombuffer(b"".join(held), kind), now)
                    held = []
                now = bucket
                held.append(data.as_py())
        if held:
            yield from work(np.frombuffer(b"".join(held), kind), now)
        held.clear()
        give_back_memory()

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def merge_arrays(parts: RDD, merge: Callable[[np.ndarray, np.ndarray], np.ndarray], none: np.ndarray) -> np.ndarray:
    """One array from one per partition, merged in two steps on the executors; the driver gets the result only.
    A table without partitions gives ``none``."""
    groups = max(1, math.isqrt(parts.getNumPartitions()))
    some = parts.mapPartitionsWithIndex(lambda number, arrays: ((number % groups, array) for array in arrays)).reduceByKey(merge, groups)
    return next(iter(some.map(lambda pair: (0, pair[1])).reduceByKey(merge, 1).values().collect()), none)


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; never false for one that is."""
    hashed = mix(keys.astype(np.uint64))
    found = np.ones(len(keys), bool)
    for shift in (0, 32):
        place = (hashed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the only column, a long.  Its size is fixed at 4 MB, so it can be broadcast whatever
    the number of keys; with very many keys it lets more others pass.  ``keys`` should be a stored table: a task
    reads several of its partitions, so that few filters have to be merged."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            hashed = mix(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            for shift in (0, 32):
                flags[(hashed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())], names=["bits"])

    tasks = max(1, math.isqrt(keys.rdd.getNumPartitions()))
    parts = keys.coalesce(tasks).mapInArrow(fill, "bits binary").rdd.map(lambda row: np.frombuffer(row.bits, np.uint8))
    return merge_arrays(parts, np.bitwise_or, np.zeros(1 << (FILTER_BITS - 3), np.uint8))
