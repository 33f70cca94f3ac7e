"""Whiten embeddings: uncorrelated components of unit variance, found by spectral divide and conquer.

The covariance is summed up on the executors; it is as wide as a vector, however many vectors there are.  The
polar factor of the covariance less a shift tells which directions vary more than the shift, so it splits
the space into two invariant parts.  The parts are split again until single components remain, the greatest
first.  Each vector is then centred and projected on its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.llm.records import merge_arrays
from coalflow.llm.workers import ship_package
from coalflow.session import run_dir

EPS = np.finfo(np.float64).eps
WHITENED = pa.schema([
    ("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.decimal128(38)),
    ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64()),
])
WHITENED_DDL = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley iterations on QR factors."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    least = EPS  # lower bound of the singular values; all reach 1 in about six steps
    while abs(1 - least) > 10 * EPS:
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        least = min(1.0, least * (a + b * square) / (1 + c * square))
    return factor


def split_space(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix, that of the greater eigenvalues
    first; none if all eigenvalues are equal to working precision."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    if spread <= size * EPS * np.linalg.norm(matrix):
        return None
    start = np.random.default_rng(size).normal(size=(size, size))
    best = None
    # A shift that hits an eigenvalue leaves that direction in between, so others are tried near it.
    for step in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        projector = (polar_factor(matrix - (middle + step * spread / size) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if not 0 < above < size:
            continue
        basis, _ = np.linalg.qr(projector @ start[:, :above])
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        upper, lower = basis[:, :above], basis[:, above:]
        leak = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or leak < best[0]:
            best = leak, upper, lower
        if leak <= size * EPS * np.linalg.norm(matrix):
            break
    return best and best[1:]


def components(matrix: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` greatest eigenvalues of a symmetric matrix, as columns in falling order."""
    parts = split_space(matrix) if count and len(matrix) > 1 else None
    if parts is None:
        return np.eye(len(matrix))[:, :count]
    upper, lower = parts
    first = upper @ components(upper.T @ matrix @ upper, min(count, upper.shape[1]))
    rest = lower @ components(lower.T @ matrix @ lower, min(count - first.shape[1], lower.shape[1]))
    return np.hstack([first, rest])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(fitted: DataFrame, part: Callable[[np.ndarray], np.ndarray], none: np.ndarray) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors, added up on the executors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = none
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], names=["total"])

    return merge_arrays(fitted.mapInArrow(add, "total binary").rdd.map(lambda row: pickle.loads(row.total)), np.add, none)


def whole_sums(vectors: np.ndarray) -> np.ndarray:
    """Column sums as unbounded integers."""
    largest = max(int(vectors.max()), -int(vectors.min()))
    return (vectors if largest * len(vectors) < 1 << 63 else vectors.astype(object)).sum(0).astype(object)


def squared_deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal | None]:
    """For each vector the sum of ``(n * x - sum)**2``, exact; none beyond 38 digits."""
    largest = n * max(int(vectors.max()), -int(vectors.min())) + max(map(abs, sums))
    kind = np.int64 if largest**2 * len(sums) < 1 << 63 else object
    totals = ((n * vectors.astype(kind) - sums.astype(kind)) ** 2).sum(1).tolist()
    return [Decimal(total) if total < 10**38 else None for total in totals]


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """The ``count`` leading whitened components of all vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Entries are rounded down to multiples of ``1 / scale``, and
    vectors then equal count once in the mean and covariance, so copies have no weight.  One row per vector and
    component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (the
    squared distance from the mean, times ``scale**2 * n**2``, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity at most).

    Vectors that are null, empty, or hold a null or non-finite entry take no part, nor do vectors whose length
    isn't the most frequent one; a null ``vec_id`` stays null and repeated rows are all returned; ``whitened``
    is null for components without variance, as with a single vector; other columns are ignored; an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    entries = F.col("embedding").cast("array<double>")
    usable = vectors.where(F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(entries) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * scale)).alias("vector"))
    # Whole numbers of a small range take little room as Parquet; the table is read three times.
    folder = run_dir(spark, "distinct-vectors")
    usable.select("vector").distinct().write.parquet(folder)
    fitted = spark.read.schema("vector array<long>").parquet(folder)
    lengths = fitted.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], WHITENED_DDL)
    width, n = lengths[0]
    fitted = fitted.where(F.size("vector") == width)
    sums = _summed(fitted, whole_sums, np.zeros(width, object))
    mean = (sums / n).astype(np.float64)

    def products(part: np.ndarray) -> np.ndarray:
        centred = part - mean
        return centred.T @ centred

    covariance = _summed(fitted, products, np.zeros((width, width))) / n
    axes = components(covariance, min(count, width))
    variances = np.einsum("ij,ij->j", axes, covariance @ axes)
    varied = variances > width * EPS * max(variances[0], EPS)
    scales = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1)), np.nan)
    whitening = spark.sparkContext.broadcast((mean, axes * scales))

    def whitened_products(part: np.ndarray) -> np.ndarray:
        held = (part - whitening.value[0]) @ whitening.value[1][:, varied]
        return held.T @ held

    identity = _summed(fitted, whitened_products, np.zeros((varied.sum(),) * 2)) / n
    error = float(np.abs(identity - np.eye(len(identity))).max()) if varied.any() else None
    total = np.trace(covariance)
    explained = (variances / total).tolist() if total > 0 else [None] * len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = _matrix(batch["vector"])
            values = (part - whitening.value[0]) @ whitening.value[1]
            rows, parts = values.shape
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), parts))),
                pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), rows)), pa.array(np.full(rows * parts, n)),
                pa.array(squared_deviations(part, n, sums), pa.decimal128(38)).take(pa.array(np.repeat(np.arange(rows), parts))),
                pa.array(values.ravel(), from_pandas=True), pa.array(explained * rows, pa.float64()),
                pa.array([error] * (rows * parts), pa.float64()),
            ], schema=WHITENED)

    return usable.where(F.size("vector") == width).mapInArrow(project, WHITENED_DDL)
