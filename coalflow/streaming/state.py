"""Current state per truck, stockpile and barge, kept live from the three event streams.

The state is, per (entity_type, entity_id), the maximum of the struct ``(timestamp, remaining columns of the
reading...)``, which is the newest reading with ties going to the row greatest in its remaining columns.  A
late reading changes the state only when it is newer.  A maximum doesn't depend on order or repetition, so any
batching, restart or replayed batch gives the same final state.

The table is stored in hash buckets.  A batch reads the buckets of the entities it holds, rewrites those in which
something changed, and publishes them in one step, so readers always find the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coalflow.operators.joins import small
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import BARGE, HAULING, STOCKPILE

STATE = "current_state"
# Parts of the stored table; changing it needs a new table.
BUCKETS = 16

_KINDS = (
    ("truck", "truck_id", HAULING, "status", "payload_ton"),
    ("stockpile", "stockpile_id", STOCKPILE, None, "level_percentage"),
    ("barge", "barge_id", BARGE, "status", "loaded_tonnage"),
)


def entity_readings(df: DataFrame, kind: str) -> DataFrame:
    """Readings of one entity type in the shared layout used for the state aggregate."""
    ordered = {k: [f.name for f in schema.fields if f.name not in (key, "timestamp")] for k, key, schema, _, _ in _KINDS}
    cols = []
    for k, key, schema, status, value in _KINDS:
        rest = F.struct(*[F.col(c) for c in ordered[k]]) if k == kind else F.lit(None).cast(
            "struct<" + ",".join(f"`{c}`:{schema[c].dataType.simpleString()}" for c in ordered[k]) + ">")
        cols.append(rest.alias(f"_{k}"))
    _, key, _, status, value = next(x for x in _KINDS if x[0] == kind)
    reading = F.struct(
        F.col("timestamp"), *cols,
        (F.col(status) if status else F.lit(None).cast("string")).alias("status"),
        F.col(value).cast("double").alias("value"),
    )
    return df.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id"), reading.alias("_r"))


def _all_readings(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    return entity_readings(hauling, "truck").unionByName(entity_readings(stockpile, "stockpile")).unionByName(entity_readings(barge, "barge"))


def _flat(state: DataFrame) -> DataFrame:
    return state.select("entity_type", "entity_id", "_r.timestamp", "_r.status", "_r.value")


def current_state(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    """Newest reading per entity over the event tables.

    Columns: entity_type, entity_id, timestamp, status, value.
    """
    return _flat(_all_readings(hauling, stockpile, barge).groupBy("entity_type", "entity_id").agg(F.max("_r").alias("_r")))


def upsert_state(store: PublishedTables, readings: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge a batch of readings into the stored state.

    The newest time of each entity comes first, since the maximum of whole readings would sort all of them; only
    readings of that time are compared in full.
    """
    times = readings.groupBy(F.col("entity_type").alias("_type"), F.col("entity_id").alias("_id")).agg(F.max("_r.timestamp").alias("_time")).persist()
    held_now = (F.col("entity_type") == F.col("_type")) & F.col("entity_id").eqNullSafe(F.col("_id")) & F.col("_r.timestamp").eqNullSafe(F.col("_time"))
    newest = readings.join(small(times), held_now, "left_semi").groupBy("entity_type", "entity_id").agg(F.max("_r").alias("_r"))
    bucket = F.pmod(F.xxhash64("entity_type", "entity_id"), F.lit(buckets)).cast("int")
    newest = newest.withColumn("bucket", bucket).persist()
    try:
        held = store.tables().get(STATE, {})
        met = {str(row.bucket) for row in newest.select("bucket").distinct().collect()}
        stored = store.read({key: held[key] for key in met & held.keys()}, newest.schema)
        both = newest.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
        merged = both.groupBy("entity_type", "entity_id", "bucket").agg(
            F.max("_r").alias("_r"), F.max(F.when(~F.col("_new"), F.col("_r"))).alias("_old"))
        changed = merged.where(~F.col("_r").eqNullSafe(F.col("_old"))).select("bucket").distinct()
        keys = [row.bucket for row in changed.collect()]
        if keys:
            store.publish(replaced={STATE: store.write(merged.where(F.col("bucket").isin(keys)).select(newest.columns), "bucket")})
    finally:
        newest.unpersist()
        times.unpersist()


def stored_state(store: PublishedTables) -> DataFrame:
    """The current state as last published, with the columns of :func:`current_state`."""
    empty = [store.spark.createDataFrame([], schema) for _, _, schema, _, _ in _KINDS]
    return _flat(store.read(store.tables().get(STATE, {}), _all_readings(*empty).schema))


def start_current_state(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, store: PublishedTables,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current-state table in ``store`` up to date with three streams of events."""
    return (_all_readings(hauling, stockpile, barge).writeStream
            .foreachBatch(lambda batch, _: upsert_state(store, batch))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
