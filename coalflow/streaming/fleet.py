"""Distinct trucks per day, week and month from stored daily summaries.

A summary is a sketch of a day's truck ids: a few kilobytes, whatever the number of readings.  Sketches of several days
can be merged without counting a truck twice, so weeks and months need no event to be read again.  New readings,
late ones too, are merged into the summaries of their own days only; repeated readings change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coalflow.functions.columns import date_key, utc_date
from coalflow.sources.published import PublishedTables

SUMMARIES = "fleet_by_day"
SUMMARY_DDL = "day date, date_key int, trucks binary"
# The standard error of a sketch with 2**14 registers is under one percent.
REGISTER_BITS = 14


def summarize(store: PublishedTables, hauling: DataFrame) -> None:
    """Merge readings into the summaries of their days."""
    fresh = hauling.groupBy(utc_date("timestamp").alias("day"), date_key("timestamp").alias("date_key")).agg(
        F.hll_sketch_agg("truck_id", REGISTER_BITS).alias("trucks")).persist()
    try:
        held = store.tables().get(SUMMARIES, {})
        days = {str(row.date_key) for row in fresh.select("date_key").collect()}
        stored = store.read({day: held[day] for day in days & held.keys()}, SUMMARY_DDL)
        merged = fresh.unionByName(stored).groupBy("day", "date_key").agg(F.hll_union_agg("trucks").alias("trucks"))
        if days:
            store.publish(replaced={SUMMARIES: store.write(merged, "date_key")})
    finally:
        fresh.unpersist()


def start_fleet_summaries(hauling: DataFrame, store: PublishedTables, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily summaries in ``store`` up to date with a stream of hauling readings."""
    return (hauling.select("truck_id", "timestamp").writeStream.foreachBatch(lambda batch, _: summarize(store, batch))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def fleet_size_by_period(store: PublishedTables) -> DataFrame:
    """Estimated distinct trucks per period with readings: period ('day', 'week' from Monday, 'month'), period_start, truck_estimate."""
    days = store.read(store.tables().get(SUMMARIES, {}), SUMMARY_DDL)
    starts = F.array(*[
        F.struct(F.lit(period).alias("period"), start.cast("date").alias("period_start"))
        for period, start in (("day", F.col("day")), ("week", F.date_trunc("week", "day")), ("month", F.date_trunc("month", "day")))])
    return days.select("trucks", F.explode(starts).alias("_of")).groupBy("_of.period", "_of.period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("trucks")).alias("truck_estimate"))
