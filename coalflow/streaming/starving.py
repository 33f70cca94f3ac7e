"""Spells in which a barge waits on a nearly empty stockpile, kept live from two streams.

A stockpile and a barge starve together while the stockpile's newest level is under 30 % and the barge's newest
status is waiting, at a jetty in the stockpile's location.  Rows may arrive in any order and however late, so the
spells are kept by day and a day is worked out again when rows arrive that concern it:

* ``readings``: every reading, by day.
* ``openings``: each entity's newest reading from before the day, so that a day can be worked out alone.
* ``spells``: the parts of spells that lie in the day.

A batch of today's rows touches today only.  A late row touches its own day, and later days only up to the
entity's next reading, since from there on nothing changes.  All tables change in one step, and repeated rows
count once, so restarts and replayed batches leave the same spells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from coalflow.functions.columns import date_key
from coalflow.operators.sequence import ordered_neighbors
from coalflow.sources.published import Parts, PublishedTables
from coalflow.streaming.state import entity_readings

READINGS, OPENINGS, SPELLS = "readings", "openings", "spells"
LOW_LEVEL = 30
SPELL_DDL = ("day int, stockpile_id string, barge_id string, start_time timestamp, end_time timestamp, "
             "lowest_level double")
_ENTITY = ["entity_type", "entity_id"]


def daily_readings(stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    """Readings of both streams with their day; ``_r`` orders them by time, then by the remaining columns."""
    both = entity_readings(stockpile, "stockpile").unionByName(entity_readings(barge, "barge"))
    return both.where("entity_id is not null and _r.timestamp is not null").withColumn("day", date_key("_r.timestamp"))


def _before(end: Column, other: str) -> Column:
    """Whether the time ``other`` comes before ``end``, which is null if nothing has ended yet."""
    return end.isNull() | (F.col(other) < end)


def spells_by_day(readings: DataFrame, dim_stockpile: DataFrame, dim_jetty: DataFrame) -> DataFrame:
    """The parts of spells in each day, from the day's readings and every entity's newest one from before it.

    A part that lasts beyond the day has no end.  One that was under way before starts before the day.
    """
    places = dim_stockpile.selectExpr("'stockpile' entity_type", "stockpile_id place_id", "location").unionByName(
        dim_jetty.selectExpr("'barge' entity_type", "jetty_id place_id", "location"))
    # A reading's place is null unless it is a low stockpile or a waiting barge.
    place_id = (F.when((F.col("entity_type") == "stockpile") & (F.col("_r.value") < LOW_LEVEL), F.col("entity_id"))
                .when((F.col("entity_type") == "barge") & (F.col("_r.status") == "waiting"), F.col("_r._barge.jetty_id")))
    states = readings.groupBy("day", *_ENTITY, F.col("_r.timestamp").alias("timestamp")).agg(F.max("_r").alias("_r"))
    states = states.withColumn("place_id", place_id).join(places, ["entity_type", "place_id"], "left").select(
        "day", *_ENTITY, "timestamp", "location", F.col("_r.value").alias("level"))
    states = ordered_neighbors(states, ["day", *_ENTITY], ["timestamp"], ["timestamp", "location"])
    changes = states.where(F.col("_prev").isNull() | ~F.col("location").eqNullSafe(F.col("_prev.location")))
    runs = ordered_neighbors(changes.drop("_prev", "_next"), ["day", *_ENTITY], ["timestamp"], ["timestamp"]).where(
        "location is not null").select("day", "location", *_ENTITY, "timestamp", F.col("_next.timestamp").alias("until"))

    def of(kind: str) -> DataFrame:
        return runs.where(F.col("entity_type") == kind).select(
            "day", "location", F.col("entity_id").alias(f"{kind}_id"), F.col("timestamp").alias(f"{kind}_from"),
            F.col("until").alias(f"{kind}_until"))

    spells = of("stockpile").join(of("barge"), ["day", "location"]).where(
        _before(F.col("barge_until"), "stockpile_from") & _before(F.col("stockpile_until"), "barge_from")).select(
        "day", "stockpile_id", "barge_id", F.greatest("stockpile_from", "barge_from").alias("start_time"),
        F.least("stockpile_until", "barge_until").alias("end_time"))
    levels = states.where("entity_type = 'stockpile' and location is not null").select(
        "day", F.col("entity_id").alias("stockpile_id"), "timestamp", F.col("_next.timestamp").alias("until"), "level")
    return spells.join(levels, ["day", "stockpile_id"]).where(
        _before(F.col("end_time"), "timestamp") & _before(F.col("until"), "start_time")).groupBy(
        "day", "stockpile_id", "barge_id", "start_time", "end_time").agg(F.min("level").alias("lowest_level"))


def _openings(store: PublishedTables, tables: dict[str, Parts], written: Parts, schema: T.StructType) -> DataFrame:
    """Openings of every day from the first one written on, and in ``_old`` what was stored for the day so far."""
    held, openings = tables.get(READINGS, {}), tables.get(OPENINGS, {})
    known = sorted({int(day) for day in [*held, *written]})
    first = min(map(int, written))
    days = F.array(*[F.lit(day) for day in known if day >= first])

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", *_ENTITY).agg(F.max("_r").alias("_r"))

    # A day's newest reading opens the following days, up to the one of the entity's next reading.
    following = F.lead("day").over(Window.partitionBy(*_ENTITY).orderBy("day"))
    fresh = newest(store.read(written, schema)).withColumn("_until", following)
    fresh = fresh.withColumn("day", F.explode(F.filter(days, lambda day: (day > F.col("day")) & (
        F.col("_until").isNull() | (day <= F.col("_until")))))).select("day", *_ENTITY, "_r")
    stored = store.read({day: openings[day] for day in openings if int(day) >= first}, schema)
    # A new day also takes over from the last stored day before it.
    sources: dict[int, list[int]] = {}
    for day in known:
        earlier = [int(old) for old in held if int(old) < day]
        if str(day) not in held and earlier:
            sources.setdefault(max(earlier), []).append(day)
    taken = newest(store.read({str(day): openings.get(str(day), []) + held[str(day)] for day in sources}, schema))
    if sources:
        opened = F.create_map(*[item for day, new in sources.items() for item in (F.lit(day), F.array(*map(F.lit, new)))])
        taken = taken.select(F.explode(opened[F.col("day")]).alias("day"), *_ENTITY, "_r")
    both = fresh.unionByName(taken).withColumn("_stored", F.lit(False)).unionByName(
        stored.select("day", *_ENTITY, "_r").withColumn("_stored", F.lit(True)))
    return both.groupBy("day", *_ENTITY).agg(
        F.max("_r").alias("_r"), F.max(F.when(F.col("_stored"), F.col("_r"))).alias("_old"))


def take_readings(store: PublishedTables, readings: DataFrame, dim_stockpile: DataFrame, dim_jetty: DataFrame) -> None:
    """Add readings of any age to ``store`` and work out the days they concern."""
    written = store.write(readings, "day")
    if not written:
        return
    tables, schema = store.tables(), readings.schema
    openings = _openings(store, tables, written, schema).persist()
    try:
        changed = openings.where(~F.col("_r").eqNullSafe(F.col("_old"))).select("day").distinct().collect()
        days = {str(row.day) for row in changed} | written.keys()
        opened = store.write(openings.drop("_old").where(F.col("day").isin([int(day) for day in days])), "day")
    finally:
        openings.unpersist()
    held = tables.get(READINGS, {})
    concerned = {day: held.get(day, []) + written.get(day, []) + opened.get(day, []) for day in days}
    spells = store.write(spells_by_day(store.read(concerned, schema), dim_stockpile, dim_jetty), "day")
    store.publish(added={READINGS: written}, replaced={
        OPENINGS: {day: opened.get(day, []) for day in days}, SPELLS: {day: spells.get(day, []) for day in days}})


def starved_spells(store: PublishedTables) -> DataFrame:
    """Every spell so far: stockpile_id, barge_id, start_time, end_time (null while it lasts) and lowest_level."""
    parts = store.read(store.tables().get(SPELLS, {}), SPELL_DDL)
    pair = ["stockpile_id", "barge_id"]
    begins = (date_key("start_time") == F.col("day")).cast("int")
    number = F.sum(begins).over(Window.partitionBy(*pair).orderBy("day", "start_time"))
    return parts.withColumn("_spell", number).groupBy(*pair, "_spell").agg(
        F.min("start_time").alias("start_time"), F.max_by("end_time", F.struct("day", "start_time")).alias("end_time"),
        F.min("lowest_level").alias("lowest_level")).drop("_spell")


def start_starved_spells(stockpile: DataFrame, barge: DataFrame, dim_stockpile: DataFrame, dim_jetty: DataFrame,
                         store: PublishedTables, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the spells in ``store`` up to date with two streams of events."""
    return (daily_readings(stockpile, barge).writeStream
            .foreachBatch(lambda batch, _: take_readings(store, batch, dim_stockpile, dim_jetty))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start())
