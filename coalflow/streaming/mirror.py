"""Mirror landed events continuously into day-partitioned lake tables, exactly once, and keep their files large.

Each micro-batch adds its files to the days it holds and publishes them together with its number, so a batch that
is replayed after a restart is not added twice.  The trigger interval trades latency against file count;
:func:`merge_small_files` merges what the batches leave, while readers go on with the files they have.
Repeated source rows are copied as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coalflow.functions.columns import date_key
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import SCHEMAS

MIRROR_INTERVAL = "5 minutes"


def mirror_schema(table: str) -> T.StructType:
    return T.StructType([*SCHEMAS[table].fields, T.StructField("date_key", T.IntegerType())])


def start_mirror(events: DataFrame, store: PublishedTables, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every row of a streaming event table, with its ``date_key``, to its mirror in ``store``.

    Each mirror has a store of its own, since one job at a time may write to a store.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        store.publish(added={table: store.write(batch, "date_key")}, batch=(table, batch_id))

    return (events.withColumn("date_key", date_key("timestamp")).writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": MIRROR_INTERVAL})).start())


def mirrored(store: PublishedTables, table: str) -> DataFrame:
    """The rows mirrored so far."""
    return store.read(store.tables().get(table, {}), mirror_schema(table))


def mirror_counts(stores: dict[str, PublishedTables]) -> DataFrame:
    """Rows per (table_name, date_key) in each mirror; ``stores`` has the store of each table."""
    out = None
    for table, store in stores.items():
        counts = mirrored(store, table).groupBy("date_key").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "date_key", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def merge_small_files(stores: dict[str, PublishedTables]) -> DataFrame:
    """Merge the small files of each mirror's days into files of the recommended size, 200 to 256 MB.

    Returns table_name, date_key, row_count, files_before and files_after, one row per day.
    """
    counts = []
    for table, store in stores.items():
        before = store.files(store.tables()[table])
        store.merge_small_files(table, mirror_schema(table), "date_key")
        after = store.files(store.tables()[table])
        counts += [(table, int(day), len(before[day]), len(after[day])) for day in after]
    files = next(iter(stores.values())).spark.createDataFrame(counts, "table_name string, date_key int, files_before long, files_after long")
    return mirror_counts(stores).join(files, ["table_name", "date_key"])
