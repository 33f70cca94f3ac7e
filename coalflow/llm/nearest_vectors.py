"""Nearest neighbours by cosine, with one-bit codes of randomly rotated vectors.

A unit vector is rotated at random and only the signs of its coordinates are kept.  The signs, with one
correction number per vector, estimate its inner product with any query, and the spread of the estimate is
known.  Only vectors whose upper bound reaches the fifth-best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coalflow.llm.workers import ship_package

BLOCK = 4096
QUERY_BLOCK = 512
# Standard errors on either side of an estimate; one in ten thousand lies outside.
SPREAD = 4.0
BLOCK_DDL = "width int, ids binary, vectors binary, codes binary, corrections binary"
FOUND_DDL = "query_id long, vec_id long, score double"


def rotation(width: int) -> np.ndarray:
    """The same random rotation on every machine."""
    matrix, triangle = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
    return matrix * np.sign(np.diag(triangle))


def even(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so that its largest component is near 1.

    This changes no cosine, and lengths neither overflow nor vanish however large or small the components are.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors, and each one's inner product with its own signs."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors of equal width into blocks of at most ``rows``, with their codes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[float]]]] = {}
        for batch in batches:
            for name, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
                block = held.setdefault(len(vector), [])
                block.append((name, vector))
                if len(block) == rows:
                    yield packed(held.pop(len(vector)))
        for block in held.values():
            yield packed(block)

    def packed(block: list[tuple[int, list[float]]]) -> pa.RecordBatch:
        names, values = zip(*block)
        values = even(np.array(values, np.float64))
        codes, corrections = encode(values)
        row = (values.shape[1], np.array(names, np.int64).tobytes(), values.tobytes(), codes.tobytes(), corrections.tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([row[0]], pa.int32()), *(pa.array([v], pa.binary()) for v in row[1:])],
            names=["width", "ids", "vectors", "codes", "corrections"])

    return vectors.mapInArrow(pack, BLOCK_DDL)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray,
                 corrections: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` nearest vectors of a block for each query: query ids, vector ids and cosines."""
    width = queries.shape[1]
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    turned = (queries / query_lengths[:, None] @ rotation(width)).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    estimate = turned @ signs.T / np.sqrt(width) / corrections
    error = SPREAD * np.sqrt(np.maximum(1 - corrections**2, 0)) / corrections / np.sqrt(max(1, width - 1))
    own = query_ids[:, None] == ids
    estimate[own] = -np.inf
    keep = min(count, len(ids))
    floor = np.partition(estimate - error, len(ids) - keep, axis=1)[:, len(ids) - keep]
    found = []
    for row in range(len(queries)):
        near = np.flatnonzero((estimate[row] + error >= floor[row]) & ~own[row])
        score = vectors[near] @ queries[row] / (lengths[near] * query_lengths[row])
        best = np.lexsort((ids[near], -score))[:count]
        found.append((np.full(len(best), query_ids[row]), ids[near][best], score[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest(vectors: DataFrame, every: int = 50, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows by cosine for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``.  Queries in blocks meet all vectors in blocks, so a
    task holds one of each at a time, and every block sends on only its best few.

    Vectors that are null, zero, or hold a null or non-finite component take no part, nor do rows without a
    ``vec_id``; repeated rows count once; vectors of different lengths aren't compared; other columns are
    ignored; an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .dropDuplicates(["vec_id", "embedding"])
    )
    # Every task gets the query blocks in turn, and a share of the vector blocks.
    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = blocks(usable.where(F.col("vec_id") % every == 0).coalesce(-(-shares // 8)), QUERY_BLOCK).select(
        F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch["width"][row].as_py()
                if width != batch["query_width"][row].as_py():
                    continue
                held = {name: np.frombuffer(batch[name][row].as_buffer(), kind) for name, kind in (
                    ("queries", np.float64), ("query_ids", np.int64), ("vectors", np.float64), ("ids", np.int64), ("codes", np.uint8), ("corrections", np.float64))}
                found = search_block(
                    held["queries"].reshape(-1, width), held["query_ids"], held["vectors"].reshape(-1, width), held["ids"],
                    held["codes"].reshape(len(held["ids"]), -1), held["corrections"], count)
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], names=["query_id", "vec_id", "score"])

    # A merge join: a broadcast would gather the query blocks of all shares on the driver.
    dealt = blocks(usable, BLOCK).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    pairs = dealt.join(asked.hint("merge"), "share")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, FOUND_DDL).withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
    )
