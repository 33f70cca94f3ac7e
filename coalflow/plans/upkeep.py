"""Keep the facts up to date from new messages, without rebuilding them.

Every message is taken in once: a ledger holds the ids of those taken.  New rows are added to their days.  A new
trip can also change the cycle time of the truck's next trip, however late it arrives, so trips (about one
hauling reading in a hundred) are kept in a small table of their own; cycle times are worked out again
from it, and only days on which a stored one changes are rewritten.  Event tables, facts, ledger and quarantine
change in one step, so a run that breaks off leaves no trace and is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coalflow.functions.columns import date_key, exact_sum
from coalflow.operators.joins import small
from coalflow.operators.parallel import spread_if_narrow
from coalflow.operators.runs import cycle_times
from coalflow.plans.star import fact_hauling, with_date_key
from coalflow.session import run_dir
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import SCHEMAS, STREAM_TABLE, Lake
from coalflow.sources.telemetry import STREAM_SCHEMAS, landed_rows, parse_messages, quarantined

FACT_OF = {"hauling": "fact_hauling", "stockpile": "fact_stockpile", "barge": "fact_barge_loading"}
#: The message that a fact row comes from; null for rows that were landed before.
ORIGIN = "message_id"
TRIPS_DDL = "truck_id string, timestamp timestamp, cycle_time_minutes double, date_key int"
LEDGER_DDL = "message_id long, date_key int"


def fact_schema(stream: str) -> T.StructType:
    """Stored columns of a stream's fact table."""
    schema = T.StructType([*STREAM_SCHEMAS[stream].fields, T.StructField("date_key", T.IntegerType())])
    if stream == "hauling":
        schema = schema.add("cycle_time_minutes", T.DoubleType())
    return schema.add(ORIGIN, T.LongType())


def start_facts(store: PublishedTables, lake: Lake) -> None:
    """Build the facts from the landed event tables, whose files join the set where they lie."""
    built = {"hauling": fact_hauling(lake.hauling), "stockpile": with_date_key(lake.stockpile), "barge": with_date_key(lake.barge)}
    parts = {
        FACT_OF[stream]: store.write(fact.withColumn(ORIGIN, F.lit(None).cast("long")).select(fact_schema(stream).names), "date_key")
        for stream, fact in built.items()
    }
    trips = store.read(parts["fact_hauling"], fact_schema("hauling")).where("cycle_phase = 'unloaded'")
    parts["trips"] = store.write(trips.select("truck_id", "timestamp", "cycle_time_minutes", "date_key").distinct(), "date_key")
    landed = {table: {"landed": [lake.path(table)]} for table in STREAM_TABLE.values()}
    store.publish(replaced={**landed, **parts})


def _new_messages(store: PublishedTables, ledger: dict[str, list[str]], messages: DataFrame) -> DataFrame:
    """Parsed messages that the ledger doesn't have, stored so that bodies are parsed once."""
    taken = store.read(ledger, LEDGER_DDL).select("message_id")
    folder = run_dir(messages.sparkSession, "parsed")
    parse_messages(spread_if_narrow(messages.join(taken, "message_id", "left_anti"))).write.parquet(folder)
    return messages.sparkSession.read.parquet(folder)


def _days(rows: DataFrame) -> list[str]:
    """The dates of some rows; there are only so many days."""
    return [str(row.date_key) for row in rows.select("date_key").distinct().collect()]


def take_in_messages(store: PublishedTables, lake: Lake, messages: DataFrame) -> int:
    """Bring the facts up to date with all messages not taken in before, and return how many there were.

    Good messages are appended to the event tables and facts, bad ones to ``quarantine`` with a reason.
    """
    if "fact_hauling" not in store.tables():
        start_facts(store, lake)
    tables = store.tables()
    parsed = _new_messages(store, tables.get("ledger", {}), messages)
    count = parsed.count()
    if not count:
        return 0
    added = {
        "ledger": store.write(parsed.select("message_id", date_key("enqueued_at").alias("date_key")), "date_key"),
        "quarantine": store.write(quarantined(parsed)),
    }
    fresh = {}
    for stream, table in STREAM_TABLE.items():
        added[table] = store.write(landed_rows(parsed, stream))
        fresh[stream] = with_date_key(landed_rows(parsed, stream, ORIGIN))
    for stream in ("stockpile", "barge"):
        added[FACT_OF[stream]] = store.write(fresh[stream].select(fact_schema(stream).names), "date_key")
    replaced = _update_hauling(store, tables, fresh["hauling"], added)
    store.publish(replaced, added)
    return count


def _update_hauling(store: PublishedTables, tables: dict, fresh: DataFrame, added: dict) -> dict:
    """Write the new hauling facts, and the days on which new trips change stored cycle times."""
    schema = fact_schema("hauling")
    known = store.read(tables["trips"], TRIPS_DDL)
    unloaded = fresh.where("cycle_phase = 'unloaded'").select("truck_id", "timestamp").distinct()
    every = known.select("truck_id", "timestamp").unionByName(unloaded).withColumn("cycle_phase", F.lit("unloaded"))
    old = known.select("truck_id", "timestamp", F.col("cycle_time_minutes").alias("_before"), F.lit(True).alias("_known"))
    changed = cycle_times(every).join(old, ["truck_id", "timestamp"], "left").where(
        F.col("_known").isNull() | ~F.col("cycle_time_minutes").eqNullSafe(F.col("_before")))
    folder = store.write(changed.select("truck_id", "timestamp", "cycle_time_minutes", date_key("timestamp").alias("date_key"), F.col("_known").isNotNull().alias("was_known")))
    changes = store.read(folder, f"{TRIPS_DDL}, was_known boolean")
    trips = small(changes.select("truck_id", "timestamp", F.col("cycle_time_minutes").alias("_now"), F.lit(True).alias("_changed")))

    def with_changes(rows: DataFrame, is_trip: str) -> DataFrame:
        joined = rows.join(trips, ["truck_id", "timestamp"], "left")
        now = F.when(F.col("_changed") & F.expr(is_trip), F.col("_now")).otherwise(F.col("cycle_time_minutes"))
        return joined.withColumn("cycle_time_minutes", now).select(rows.columns)

    # A new row at the time of a known trip takes that trip's cycle time, which need not have changed.
    same = small(known.join(unloaded, ["truck_id", "timestamp"], "left_semi").select("truck_id", "timestamp", "cycle_time_minutes"))
    rows = fresh.join(same, ["truck_id", "timestamp"], "left").withColumn(
        "cycle_time_minutes", F.expr("case when cycle_phase = 'unloaded' then cycle_time_minutes end"))
    added["fact_hauling"] = store.write(with_changes(rows.select(schema.names), "cycle_phase = 'unloaded'"), "date_key")

    replaced = {}
    days = {day: tables["fact_hauling"][day] for day in _days(changes.where("was_known"))}
    if days:
        # Rows added in this run join the rewritten days as separate files.
        replaced["fact_hauling"] = store.write(with_changes(store.read(days, schema), "cycle_phase = 'unloaded'"), "date_key")
        trip_days = {day: tables["trips"][day] for day in days}
        replaced["trips"] = store.write(with_changes(store.read(trip_days, TRIPS_DDL), "true"), "date_key")
    added["trips"] = store.write(changes.where("not was_known").drop("was_known"), "date_key")
    return replaced


def facts_by_day(store: PublishedTables) -> DataFrame:
    """Rows of each fact table per day, by origin, and the sum of cycle times: fact_table, date_key, landed_rows, added_rows, cycle_minutes."""
    tables, out = store.tables(), None
    for stream, fact in FACT_OF.items():
        cycle = exact_sum("cycle_time_minutes") if stream == "hauling" else F.lit(None).cast("double")
        counts = store.read(tables[fact], fact_schema(stream)).groupBy("date_key").agg(
            F.count(F.when(F.col(ORIGIN).isNull(), 1)).alias("landed_rows"), F.count(ORIGIN).alias("added_rows"), cycle.alias("cycle_minutes"))
        counts = counts.select(F.lit(fact).alias("fact_table"), "date_key", "landed_rows", "added_rows", "cycle_minutes")
        out = counts if out is None else out.unionByName(counts)
    return out


def event_rows(store: PublishedTables, table: str) -> DataFrame:
    """An event table of the set: the landed rows and those of messages."""
    return store.read(store.tables()[table], SCHEMAS[table])
