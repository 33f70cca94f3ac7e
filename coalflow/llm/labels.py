"""Split labelled documents for training and testing, and sum arrays over all documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coalflow.llm.records import merge_arrays

FOLDS = 5


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of them, by their ids.  A null id counts as held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, F.lit(""))) % FOLDS == 0


def training_labels(labels: DataFrame, name: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents outside the test fold: ``doc_id``, ``label`` (0 or 1).

    They are chosen by a hash of the id, so the choice is even and repeatable.  Null ids and labels are left
    out; of contradicting labels for one document the larger counts.
    """
    return (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(name).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )


def sum_arrays(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum over all partitions of the fixed-size array that ``count`` makes of each one's rows.

    The arrays are added on the executors, so neither a task nor the driver holds more than two.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count(batches).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = docs.select("text").mapInArrow(counted, "total binary").rdd.map(lambda row: np.frombuffer(row.total))
    return merge_arrays(parts, np.add, np.zeros(size))
