"""Ordered sequences per entity at scale: neighbours, segments and carried values.

A window partitioned by entity alone sorts each entity's whole history in one task, and one truck or one
stockpile may hold a third of all rows.  These helpers partition the window by entity *and* a time bucket
instead, so one entity's history spreads over many tasks.  What crosses a bucket edge comes from a small
table with one row per entity and bucket, which is itself windowed by entity:

* :func:`ordered_neighbors` gives every row its previous and next row (needed when every row is output);
  the edge table is joined back to the rows, which are already partitioned by entity and bucket.
* :func:`local_segments` and :func:`number_partials` number segments (runs, loads) when only segment
  totals are output: rows are sorted once and collapsed into per-bucket partial segments, and all
  stitching happens on those, which are far fewer than rows.
* :func:`carried_forward` carries the last non-null value forward (as-of lookups).

Rows are ordered by the given columns, ascending with nulls first.  The ordering must be total up to
identical rows (order by the timestamp and then every other column), so the result is deterministic.
Entity keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coalflow.functions.columns import MICROS_PER_SECOND

BUCKET = "_bucket"
DEFAULT_BUCKET_SECONDS = 3600

_INTERNAL = ("_cur", "_lprev", "_lnext", "_cprev", "_cnext", "_lcarry", "_cin", "_lend")


def bucket_of(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _start_flag(starts: Callable[[Column, Column], Column], prev: Column, cur: Column) -> Column:
    return F.when(prev.isNull(), F.lit(True)).otherwise(F.coalesce(starts(prev, cur), F.lit(False)))


def ordered_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    ts: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``_prev`` and ``_next``: structs of ``payload`` from the previous and next row of the same key.

    Both are null at the ends of the key's sequence.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket_of(F.col(ts), bucket_seconds)).withColumn(
        "_cur", F.struct(*[F.col(c) for c in payload])
    )
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order(order))
    b = b.withColumn("_lprev", F.lag("_cur").over(w)).withColumn("_lnext", F.lead("_cur").over(w))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    edges = b.groupBy(*keys, BUCKET).agg(
        F.first(F.when(F.col("_lprev").isNull(), F.col("_cur")), ignorenulls=True).alias("_bfirst"),
        F.first(F.when(F.col("_lnext").isNull(), F.col("_cur")), ignorenulls=True).alias("_blast"),
    )
    edges = edges.select(*keys, BUCKET, F.lag("_blast").over(wb).alias("_cprev"),
                         F.lead("_bfirst").over(wb).alias("_cnext"))
    out = b.join(edges, on=[*keys, BUCKET], how="inner")
    out = out.withColumn("_prev", F.when(F.col("_lprev").isNull(), F.col("_cprev")).otherwise(F.col("_lprev")))
    out = out.withColumn("_next", F.when(F.col("_lnext").isNull(), F.col("_cnext")).otherwise(F.col("_lnext")))
    return out.drop(BUCKET, *[c for c in _INTERNAL if c in out.columns])


def local_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    starts: Callable[[Column, Column], Column],
    ts: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows with their time bucket and ``_lc``, the number of the segment they belong to within their bucket.

    This is the only step that sorts raw rows, within (key, bucket) partitions.  Rows of one local segment
    are adjacent in a task, so aggregating them by (key, bucket, ``_lc``) is cheap; the partial segments are
    then numbered across buckets by :func:`number_partials`.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket_of(F.col(ts), bucket_seconds)).withColumn(
        "_cur", F.struct(*[F.col(c) for c in payload]))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order(order))
    b = b.withColumn("_new", _start_flag(starts, F.lag("_cur").over(w), F.col("_cur")).cast("long"))
    return b.withColumn("_lc", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def number_partials(
    parts: DataFrame,
    keys: Sequence[str],
    starts: Callable[[Column, Column], Column],
    first: str = "_first",
    last: str = "_last",
) -> DataFrame:
    """Adds ``_seg``, the segment number over the key's whole history, to partial segments.

    ``parts`` has one row per (keys, bucket, ``_lc``) with payload structs of the partial segment's first
    and last rows.  A bucket's first partial continues the previous bucket's last segment unless
    ``starts(previous last, first)`` holds; numbers are offset by the segments begun in earlier buckets.
    Only a per-(key, bucket) table is windowed by key.
    """
    keys = list(keys)
    edges = parts.groupBy(*keys, BUCKET).agg(
        F.max("_lc").alias("_n"), F.min_by(first, "_lc").alias("_bf"), F.max_by(last, "_lc").alias("_bl"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    edges = edges.withColumn("_fs", _start_flag(starts, F.lag("_bl").over(wb), F.col("_bf")).cast("long"))
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_off", F.coalesce(F.sum(F.col("_n") - 1 + F.col("_fs")).over(before),
                                                F.lit(0).cast("long")))
    out = parts.join(edges.select(*keys, BUCKET, "_fs", "_off"), on=[*keys, BUCKET], how="inner")
    return out.withColumn("_seg", F.col("_off") + F.col("_lc") - (F.lit(1) - F.col("_fs"))).drop("_fs", "_off")


def carried_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    ts: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``_carried``: the last non-null ``value`` at or before each row of the same key.

    This is the as-of lookup: put the lookup rows and the probing rows in one frame, give only the lookup
    rows a ``value``, and order lookup rows before probes at equal times.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket_of(F.col(ts), bucket_seconds))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order(order))
    b = b.withColumn(
        "_lcarry", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_lend", F.lead(F.lit(1)).over(w).isNull())
    edges = b.groupBy(*keys, BUCKET).agg(
        F.first(F.when(F.col("_lend"), F.col("_lcarry")), ignorenulls=True).alias("_blast")
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*keys, BUCKET, F.last("_blast", ignorenulls=True).over(wb).alias("_cin"))
    out = b.join(edges, on=[*keys, BUCKET], how="inner")
    out = out.withColumn("_carried", F.coalesce(F.col("_lcarry"), F.col("_cin")))
    return out.drop(BUCKET, *[c for c in _INTERNAL if c in out.columns])
