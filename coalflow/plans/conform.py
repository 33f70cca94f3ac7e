"""Clean the event tables: documented spellings for ids, routes, statuses and phases, and every reading once.

Texts that differ only in letter case, white space or the kind of dash mean the same thing.  Each text is
reduced to a key without these differences and looked up in the documented texts; master data is joined by
that key, after a size check, so events are not shuffled for it.  Only dropping repeated rows shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coalflow.functions.columns import date_key
from coalflow.operators.joins import small
from coalflow.plans.quality import BARGE_STATUSES, HAULING_STATUSES, PHASES
from coalflow.sources.lake import overwrite_table
from coalflow.sources.tables import ENTITY_KEY, SCHEMAS, Lake

# All characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085                 　"
)
EN_DASH = "\u2013"

# Master table and column that documents each id or route, by event table.
DOCUMENTED_IN = {
    "hauling_events": {"truck_id": ("dim_truck", "truck_id"), "route": ("dim_route", "route_name")},
    "stockpile_events": {"stockpile_id": ("dim_stockpile", "stockpile_id")},
    "barge_loading_events": {"barge_id": ("dim_barge", "barge_id"), "jetty_id": ("dim_jetty", "jetty_id")},
}
DOCUMENTED_AS = {
    "hauling_events": {"status": HAULING_STATUSES, "cycle_phase": PHASES},
    "stockpile_events": {},
    "barge_loading_events": {"status": BARGE_STATUSES},
}


def spelling_key(text: str | Column) -> Column:
    """The text in lower case, without white space and with en dashes as hyphens."""
    return F.translate(F.lower(text), EN_DASH + WHITE_SPACE, "-")


def with_documented(events: DataFrame, column: str, documented: DataFrame) -> DataFrame:
    """Replace ``column`` by the text of ``documented`` (one column) that it matches, else by null.

    Where several documented texts match, the identical one counts, else the smallest.
    """
    texts = documented.toDF("_text").where(F.col("_text").isNotNull())
    by_key = texts.groupBy(spelling_key("_text").alias("_key")).agg(F.collect_set("_text").alias("_texts"))
    joined = events.join(small(by_key), spelling_key(column) == F.col("_key"), "left")
    match = F.when(F.array_contains("_texts", F.col(column)), F.col(column)).otherwise(F.array_min("_texts"))
    return joined.withColumn(column, match).drop("_key", "_texts")


def with_known(column: str, known: tuple[str, ...]) -> Column:
    """``column`` as the known text that it matches, else null; known texts are in lower case without spaces."""
    return F.when(spelling_key(column).isin(*known), spelling_key(column))


def spelled_events(lake: Lake, table: str, events: DataFrame | None = None) -> DataFrame:
    """Events of ``table`` with documented spellings, and each row as it came in ``_given``."""
    events = lake.table(table) if events is None else events
    names = SCHEMAS[table].names
    out = events.select(*names, F.struct(*names).alias("_given"))
    for column, (dim, key) in DOCUMENTED_IN[table].items():
        out = with_documented(out, column, lake.table(dim).select(key))
    for column, known in DOCUMENTED_AS[table].items():
        out = out.withColumn(column, with_known(column, known))
    return out


def conform_table(lake: Lake, table: str, out_root: str, events: DataFrame | None = None) -> None:
    """Write the cleaned rows of an event table, by day, and under ``unknown_ids`` the rows whose own id no
    master table has, unchanged.  ``events`` are taken in place of the stored table if given."""
    spelled = spelled_events(lake, table, events)
    known = F.col(ENTITY_KEY[table]).isNotNull()
    spelled.where(~known).select("_given.*").write.mode("overwrite").parquet(f"{out_root}/unknown_ids/{table}")
    kept = spelled.where(known).drop("_given").distinct().withColumn("date_key", date_key("timestamp"))
    overwrite_table(kept, f"{out_root}/{table}", partition_by="date_key")


def value_counts(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows per value of every conformed column: table_name, column_name, value, row_count.

    Each table is read once: rows are counted per combination of values first, and then per value.
    """
    out = None
    for table, rows in cleaned.items():
        columns = [*DOCUMENTED_IN[table], *DOCUMENTED_AS[table]]
        combined = rows.groupBy(*columns).agg(F.count("*").alias("_rows"))
        each = combined.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_of"))
        counts = each.groupBy(F.lit(table).alias("table_name"), "_of.column_name", "_of.value").agg(F.sum("_rows").alias("row_count"))
        out = counts if out is None else out.unionByName(counts)
    return out


def conform_events(lake: Lake, out_root: str) -> DataFrame:
    """Write the three cleaned event tables and the rows with unknown ids, and count the cleaned values."""
    for table in ENTITY_KEY:
        conform_table(lake, table, out_root)
    return value_counts({table: lake.spark.read.parquet(f"{out_root}/{table}") for table in ENTITY_KEY})
