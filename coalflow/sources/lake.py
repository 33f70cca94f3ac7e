"""Writing and maintaining lake tables: full overwrite, retention, mirror lag and curated views.

Tables are written by path as Parquet.  Facts are partitioned by ``date_key`` so that time-bounded queries
read only their days; files are capped in rows so that a busy day does not become one huge file.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coalflow.functions.clock import instant, ts_lit
from coalflow.functions.columns import boundaries_crossed, date_key
from coalflow.operators.parallel import by_whole_row
from coalflow.sources.tables import EVENT_TABLES, SCHEMAS, Lake

if TYPE_CHECKING:
    from coalflow.sources.published import PublishedTables

MAX_RECORDS_PER_FILE = 2_000_000


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> int:
    """Replace the table at ``path`` in full with ``df`` and return the rows written.

    The count is observed while writing, so the data is computed once.
    """
    obs = Observation(f"rows_{abs(hash(path))}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:  # else every task writes a file for every day; large days are still split
        counted = counted.hint("rebalance", partition_by)
    writer = counted.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def retained(events: DataFrame, as_of: datetime | str, days: int = 90) -> DataFrame:
    """Rows newer than ``as_of - days``; rows dated after ``as_of`` stay, rows without a timestamp go."""
    cutoff = instant(as_of) - timedelta(days=days)
    return events.where(F.col("timestamp") > ts_lit(cutoff))


def apply_retention(tables: dict[str, DataFrame], out_root: str, as_of: datetime | str, days: int = 90
                    ) -> tuple[DataFrame, DataFrame]:
    """Rewrite each event table under ``out_root`` with only its retained rows, partitioned by day.

    Returns ``(kept, removed)``: kept rows per (table_name, date_key) read back from the rewritten tables,
    and removed rows per table.
    """
    spark = next(iter(tables.values())).sparkSession
    kept_parts, removed = [], []
    for name, df in tables.items():
        cutoff = instant(as_of) - timedelta(days=days)
        old = ~F.coalesce(F.col("timestamp") > ts_lit(cutoff), F.lit(False))
        marked = df.withColumn("_old", old)
        obs = Observation(f"retention_{name}")
        marked = marked.observe(obs, F.count(F.when(F.col("_old"), 1)).alias("removed"))
        keep = marked.where(~F.col("_old")).drop("_old").withColumn("date_key", date_key("timestamp")).hint("rebalance", "date_key")
        path = f"{out_root}/{name}"
        keep.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("date_key").parquet(path)
        removed.append((name, int(obs.get["removed"])))
        back = spark.read.parquet(path)
        kept_parts.append(back.groupBy("date_key").agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), F.col("date_key").cast("int"), "row_count"))
    kept = kept_parts[0]
    for part in kept_parts[1:]:
        kept = kept.unionByName(part)
    return kept, spark.createDataFrame(removed, "table_name string, removed_rows bigint")


def mirror_lag(source: DataFrame, mirror: DataFrame, as_of: datetime | str) -> DataFrame:
    """How far a mirror lags its source: rows each side, pending rows, completion and oldest pending age.

    Events have no id, so pending rows are the multiset difference of whole rows: a row stored twice in the source
    and once in the mirror leaves one pending.
    """
    both = source.withColumn("_side", F.lit(1)).union(mirror.withColumn("_side", F.lit(-1)))
    missing = F.greatest(F.sum("_side"), F.lit(0))
    rows = by_whole_row(both, source, mirror).groupBy(*source.columns).agg(
        F.count(F.when(F.col("_side") == 1, 1)).alias("_source"), F.count(F.when(F.col("_side") == -1, 1)).alias("_mirror"),
        missing.alias("_pending"))
    one = rows.agg(*[F.coalesce(F.sum(f"_{name}"), F.lit(0)).cast("long").alias(f"{column}_rows") for name, column in (
        ("source", "source"), ("mirror", "mirrored"), ("pending", "pending"))],
        F.min(F.when(F.col("_pending") > 0, F.col("timestamp"))).alias("_oldest"))
    completion = F.when(F.col("source_rows") == 0, F.lit(100.0)).otherwise(
        F.round((F.col("mirrored_rows") * F.lit(100)).cast("decimal(38,6)") / F.col("source_rows"), 1).cast("double")
    )
    return one.select(
        "source_rows",
        "mirrored_rows",
        "pending_rows",
        completion.alias("completion_pct"),
        F.when(F.col("_oldest").isNull(), F.lit(None).cast("long"))
        .otherwise(boundaries_crossed("minute", F.col("_oldest"), ts_lit(instant(as_of)))).alias("oldest_pending_minutes"),
    )


def register_views(lake, names) -> DataFrame:
    """Expose stored tables to SQL by name, without copying them, and list them with columns and rows.

    ``lake`` is a :class:`coalflow.sources.tables.Lake`.  Columns: table_name, columns, row_count.
    """
    spark = lake.spark
    out = None
    for name in names:
        df = lake.table(name)
        df.createOrReplaceTempView(name)
        listed = spark.sql(f"SELECT '{name}' AS table_name, {len(df.columns)} AS columns, count(*) AS row_count "
                           f"FROM {name}")
        out = listed if out is None else out.unionByName(listed)
    return out


# One-line description of each analyst-facing column.
COLUMN_DESCRIPTIONS = {
    "truck_id": "Haul truck identifier as reported by the truck.",
    "timestamp": "Time of the reading, UTC.",
    "speed_kmh": "Ground speed in km/h.",
    "payload_ton": "Payload carried, in tons; on an unloaded reading it is the tons delivered.",
    "status": "Reported operating status.",
    "route": "Route name the truck is assigned to.",
    "cycle_phase": "Phase of the haul cycle.",
    "cycle_time_minutes": "Minutes since the truck's previous unloaded reading, on unloaded readings only.",
    "stockpile_id": "Stockpile identifier as reported by the level sensor.",
    "level_percentage": "Fill level in percent of capacity.",
    "estimated_tonnage": "Estimated tons on the stockpile.",
    "max_capacity_ton": "Capacity in tons as reported with the reading.",
    "coal_quality": "Coal grade code reported with the reading.",
    "temperature_celsius": "Stockpile temperature in degrees Celsius.",
    "barge_id": "Barge identifier.",
    "jetty_id": "Jetty where the barge is berthed.",
    "loading_rate_tph": "Loading rate in tons per hour.",
    "loaded_tonnage": "Tons loaded so far.",
    "target_tonnage": "Tons to load in this visit.",
    "eta_completion": "Expected completion time of the load, UTC.",
    "full_date": "Calendar date.",
    "year": "Calendar year.",
    "month": "Month number, 1 to 12.",
    "day": "Day of the month.",
    "month_name": "English month name.",
    "week_of_year": "ISO week number.",
    "day_name": "English day name.",
}

# Technical columns hidden from analysts in each curated view.
CURATED_DROP = {
    "fact_hauling": ("latitude", "longitude", "date_key"),
    "fact_stockpile": ("date_key",),
    "fact_barge_loading": ("date_key",),
    "dim_date": ("date_key", "shift_number"),
}


def curated_view(df: DataFrame, table: str) -> DataFrame:
    """The analyst view of a star table: technical columns dropped, a description on each column."""
    kept = [c for c in df.columns if c not in CURATED_DROP.get(table, ())]
    return df.select(*[
        F.col(c).alias(c, metadata={"comment": COLUMN_DESCRIPTIONS.get(c, c)}) for c in kept
    ])


def create_event_tables(lake: Lake, store: PublishedTables) -> DataFrame:
    """Create the event tables by name, with declared columns, over files in ``store``, and list the columns.

    Rows are loaded only where a table has no complete load yet, so a second run changes nothing, and one after a load
    that broke off loads everything.  The tables lie in the database named after the store's folder.
    Columns: table_name, column_name, position, data_type, filled_rows.
    """
    spark = lake.spark
    database = re.sub(r"\W", "_", store.folder.rsplit("/", 1)[-1])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    listed = None
    for name in EVENT_TABLES:
        fields = SCHEMAS[name].fields
        if name not in store.tables():
            store.publish(replaced={name: store.write(lake.table(name).select(SCHEMAS[name].names))})
        [[location]] = store.tables()[name].values()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet LOCATION '{location}'")
        counts = spark.table(f"{database}.{name}").agg(*(F.count(f.name).alias(f.name) for f in fields))
        rows = counts.select(F.explode(F.array(*(
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(place).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("filled_rows"))
            for place, f in enumerate(fields, 1)))).alias("column")).select("column.*")
        listed = rows if listed is None else listed.unionByName(rows)
    return listed
