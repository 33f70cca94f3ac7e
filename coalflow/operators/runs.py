"""Sequence operators over each entity's readings: runs of equal values, barge loads, cycle times, changes.

All are built on :mod:`coalflow.operators.sequence`, so an entity with a very long history is processed by
many tasks, one per time bucket, and segments that span buckets are numbered consistently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coalflow.functions.clock import instant, ts_lit, upto
from coalflow.functions.columns import MICROS_PER_MINUTE, exact, hours_between, minutes_between, rounded
from coalflow.operators.joins import small
from coalflow.operators.sequence import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    local_segments,
    number_partials,
    ordered_neighbors,
)
from coalflow.session import materialize

LOAD_STATUSES = ("waiting", "loading", "loaded", "departed")
DONE_STATUSES = ("loaded", "departed")


def row_order(df: DataFrame, key: str | Sequence[str], ts: str = "timestamp") -> list[str]:
    """The total order of a key's rows: timestamp, then the remaining columns in table order."""
    keys = {key} if isinstance(key, str) else set(key)
    return [ts] + [c for c in df.columns if c != ts and c not in keys]


def state_runs(
    df: DataFrame,
    key: str,
    value: str,
    as_of: datetime | str,
    ts: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maximal runs of consecutive rows with an equal ``value`` per ``key`` (null equals null).

    Rows with ``timestamp <= as_of`` are ordered by timestamp and then the remaining columns.  A run ends at
    the next run's start, or at ``as_of`` for the key's last run, which is the open one.
    Columns: key, value, run_start, run_end, minutes, readings, is_open.

    The raw rows are sorted once, within (key, hour bucket) partitions, and collapsed into the runs each
    bucket sees (partial runs).  Everything after that works on partial runs, which are far fewer than rows:
    a partial run that starts a bucket continues the previous bucket's last one when their values are
    equal, and run numbers are offset by the runs begun in earlier buckets (a small per-(key, bucket)
    table windowed by key).  A run's end is the start of the key's next run, found by a join on the run
    number, so no step sorts a key's whole history.
    """
    rows = upto(df, as_of, ts)

    def differs(p, c):
        return ~p[value].eqNullSafe(c[value])

    b = local_segments(rows, [key], row_order(rows, key, ts), payload=[value], starts=differs, ts=ts,
                       bucket_seconds=bucket_seconds)
    parts = b.groupBy(key, BUCKET, "_lc").agg(
        F.first("_cur").alias("_first"), F.min(ts).alias("_start"), F.count(F.lit(1)).alias("_readings"))
    parts = materialize(parts.withColumn("_last", F.col("_first")))
    numbered = number_partials(parts, [key], differs)
    runs = numbered.groupBy(key, "_seg").agg(
        F.first("_first").alias("_v"), F.min("_start").alias("run_start"), F.sum("_readings").alias("readings"))
    following = runs.select(key, (F.col("_seg") - 1).alias("_seg"), F.col("run_start").alias("_next_start"))
    runs = runs.join(following, on=[key, "_seg"], how="left").select(
        key, F.col("_v")[value].alias(value), "run_start", "readings", "_next_start",
        F.col("_next_start").isNull().alias("is_open"))
    run_end = F.when(F.col("is_open"), ts_lit(instant(as_of))).otherwise(F.col("_next_start"))
    return runs.select(
        key,
        value,
        "run_start",
        run_end.alias("run_end"),
        minutes_between("run_start", run_end).alias("minutes"),
        "readings",
        "is_open",
    )


def open_runs(df: DataFrame, key: str, value: str, as_of: datetime | str, ts: str = "timestamp") -> DataFrame:
    """The run still open at ``as_of`` for each key: same columns as :func:`state_runs`, ``is_open`` true.

    The last position of each value of a key comes first, which sends no reading across the network.  The last
    of these positions belongs to the open run, and the one before it is where that run's predecessor ended (null
    counts as a value).  Everything after it is the open run, found in a second pass over the readings.
    """
    rows = upto(df, as_of, ts)
    position = F.struct(*[F.col(c) for c in row_order(df, key, ts)])
    last = rows.groupBy(key, value).agg(F.max(position).alias("_last"))
    newest_first = Window.partitionBy(key).orderBy(F.desc("_last"))
    ends = last.withColumn("_place", F.row_number().over(newest_first)).where(F.col("_place") <= 2).groupBy(F.col(key).alias("_key")).agg(
        F.max(F.when(F.col("_place") == 2, F.col("_last"))).alias("_break"))
    runs = rows.join(small(materialize(ends)), F.col(key) == F.col("_key")).where(F.col("_break").isNull() | (position > F.col("_break"))).groupBy(key).agg(
        F.first(value).alias(value), F.min(ts).alias("run_start"), F.count(F.lit(1)).alias("readings"))
    end = ts_lit(instant(as_of))
    return runs.select(key, value, "run_start", end.alias("run_end"), minutes_between("run_start", end).alias("minutes"),
                       "readings", F.lit(True).alias("is_open"))


def barge_loads(barge: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per barge visit (load).

    Rows whose status is exactly waiting, loading, loaded or departed count; others are ignored.  A load
    begins at the barge's first row and at every waiting or loading row that directly follows a loaded or
    departed row.  Besides the load's span, jetty (first non-null), peak tonnage and completion, it keeps the
    largest target and the load's tonnage sums, which the shipping report uses.
    """
    rows = barge.where(F.col("status").isin(*LOAD_STATUSES))
    order = row_order(rows, "barge_id")

    def new_load(p, c):
        return p["status"].isin(*DONE_STATUSES) & c["status"].isin("waiting", "loading")

    b = local_segments(rows, ["barge_id"], order, payload=["status"], starts=new_load, bucket_seconds=bucket_seconds)
    position = F.struct(*[F.col(c) for c in order])
    first_jetty = F.when(F.col("jetty_id").isNotNull(), F.struct(position.alias("p"), F.col("jetty_id").alias("j")))
    parts = b.groupBy("barge_id", BUCKET, "_lc").agg(
        F.min_by("_cur", position).alias("_first"),
        F.max_by("_cur", position).alias("_last"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.min(first_jetty).alias("_jetty"),
        F.max("loaded_tonnage").alias("peak_tonnage"),
        F.max(F.col("status").isin(*DONE_STATUSES)).alias("completed"),
        F.max("target_tonnage").alias("target_tonnage"),
        F.sum(exact("loaded_tonnage")).alias("_sum_loaded"),
        F.sum(exact("target_tonnage")).alias("_sum_target"),
    )
    loads = number_partials(materialize(parts), ["barge_id"], new_load).groupBy("barge_id", "_seg").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.min("_jetty")["j"].alias("jetty_id"),
        F.max("peak_tonnage").alias("peak_tonnage"),
        F.max("completed").alias("completed"),
        F.max("target_tonnage").alias("target_tonnage"),
        F.sum("_sum_loaded").cast("double").alias("_sum_loaded"),
        F.sum("_sum_target").cast("double").alias("_sum_target"),
    )
    return loads.select(
        "barge_id",
        F.col("_seg").cast("int").alias("load_no"),
        "start_time",
        "end_time",
        hours_between("start_time", "end_time").alias("duration_hours"),
        "jetty_id",
        "peak_tonnage",
        "completed",
        "target_tonnage",
        "_sum_loaded",
        "_sum_target",
    )


def cycle_times(hauling: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Measured haul-cycle time at each unloaded reading.

    For every distinct (truck_id, timestamp) with cycle_phase exactly 'unloaded': the minutes since the
    truck's latest strictly earlier unloaded reading, rounded to 1 decimal half away from zero; null for the
    truck's first.  Columns: truck_id, timestamp, cycle_time_minutes.
    """
    unloaded = hauling.where(F.col("cycle_phase") == "unloaded").select("truck_id", "timestamp").distinct()
    seq = ordered_neighbors(unloaded, ["truck_id"], ["timestamp"], payload=["timestamp"],
                            bucket_seconds=bucket_seconds)
    gap = (F.unix_micros("timestamp") - F.unix_micros(F.col("_prev")["timestamp"])).cast("decimal(38,6)")
    return seq.select(
        "truck_id",
        "timestamp",
        rounded(gap / F.lit(MICROS_PER_MINUTE), 1).alias("cycle_time_minutes"),
    )


def reading_change(
    df: DataFrame, key: str, value: str, as_of: datetime | str,
    ts: str = "timestamp", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each reading beside the previous reading of the same key: prev, delta and relative change."""
    rows = upto(df, as_of, ts)
    seq = ordered_neighbors(rows, [key], row_order(rows, key, ts), payload=[value], ts=ts,
                            bucket_seconds=bucket_seconds)
    prev = F.col("_prev")[value]
    delta = F.col(value) - prev
    return seq.select(
        key,
        ts,
        value,
        prev.alias(f"prev_{value}" if value != "level_percentage" else "prev_level"),
        delta.alias("delta"),
        F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(delta / prev).alias("rel_change"),
    )


__all__ = [
    "barge_loads",
    "cycle_times",
    "reading_change",
    "row_order",
    "state_runs",
    "LOAD_STATUSES",
    "DONE_STATUSES",
]
