"""Star schema: calendar, fact tables, star joins and the full rebuild.

Facts keep every event row (repeats, glitches and unknown ids included) and add the UTC ``date_key`` they
are partitioned by.  The hauling fact also carries the measured cycle time on unloaded readings.  Only the
~1% of hauling rows that are unloaded readings take part in the cycle-time computation and its join; the
rest of the table streams straight through to the writer without a shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coalflow.functions.clock import instant
from coalflow.functions.columns import date_key, date_key_of_date
from coalflow.operators.joins import lookup
from coalflow.operators.runs import cycle_times
from coalflow.sources.lake import overwrite_table
from coalflow.sources.tables import Lake

CALENDAR_START = date(2025, 1, 1)
CALENDAR_DAYS = 730


def dim_date(spark: SparkSession, as_of: datetime | str, start: date = CALENDAR_START,
             days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` dates from ``start``.

    ``shift_number`` is one value for every date: 1 when the hour of ``as_of`` is before 14:00 UTC, else 2,
    which is how the calendar has always been stamped at build time.  Work-shift analyses use
    :func:`coalflow.functions.columns.shift_of` instead, which reads each event's own hour.
    """
    shift = 1 if instant(as_of).hour < 14 else 2
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("full_date"))
    return cal.select(
        "full_date",
        date_key_of_date("full_date").alias("date_key"),
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.lit(shift).alias("shift_number"),
    )


def with_date_key(events: DataFrame) -> DataFrame:
    return events.withColumn("date_key", date_key("timestamp"))


def _is_unloaded():
    return F.coalesce(F.col("cycle_phase") == "unloaded", F.lit(False))


def unloaded_with_cycles(hauling: DataFrame) -> DataFrame:
    """The hauling readings whose phase is exactly 'unloaded', each with its measured cycle time.

    These are the only fact rows that carry a cycle time; queries about cycle times read just them.
    """
    rows = with_date_key(hauling).where(_is_unloaded())
    joined = rows.join(cycle_times(hauling), on=["truck_id", "timestamp"], how="left")
    return joined.select(*_fact_columns(hauling))


def _fact_columns(hauling: DataFrame) -> list[str]:
    """Columns of the hauling fact; a table partitioned by day already has its ``date_key``."""
    return [*(c for c in hauling.columns if c != "date_key"), "date_key", "cycle_time_minutes"]


def fact_hauling(hauling: DataFrame) -> DataFrame:
    """Every hauling reading with ``date_key`` and, on unloaded readings, the measured cycle time."""
    others = with_date_key(hauling).where(~_is_unloaded()).withColumn("cycle_time_minutes", F.lit(None).cast("double"))
    return others.select(*_fact_columns(hauling)).unionByName(unloaded_with_cycles(hauling))


def fact_stockpile(stockpile: DataFrame) -> DataFrame:
    return with_date_key(stockpile)


def fact_barge_loading(barge: DataFrame) -> DataFrame:
    return with_date_key(barge)


def star_join_hauling(fact: DataFrame, dim_truck: DataFrame, dim_route: DataFrame, calendar: DataFrame) -> DataFrame:
    """Hauling fact with truck, route and date attributes; facts without a match keep nulls.

    Position columns are left out, as in the curated fact.  Dimension lookups are broadcast after a size
    check, so the fact is never shuffled.
    """
    out = fact.select(
        "truck_id", "timestamp", "speed_kmh", "payload_ton", "status", "route", "cycle_phase", "date_key",
        "cycle_time_minutes",
    )
    out = lookup(out, dim_truck, "truck_id", "truck_id", {
        "truck_name": "truck_name", "truck_type": "truck_type", "max_payload_ton": "max_payload_ton",
        "operator_name": "operator_name",
    })
    out = lookup(out, dim_route, "route", "route_name", {
        "route_id": "route_id", "origin": "origin", "destination": "destination", "distance_km": "distance_km",
        "route_category": "route_category",
    })
    return lookup(out, calendar, "date_key", "date_key", {"full_date": "full_date", "shift_number": "shift_number"})


def star_join_barge(fact: DataFrame, dim_barge: DataFrame, dim_jetty: DataFrame, calendar: DataFrame) -> DataFrame:
    """Barge-loading fact with barge, jetty and date attributes; facts without a match keep nulls."""
    out = lookup(fact, dim_barge, "barge_id", "barge_id", {
        "barge_name": "barge_name", "owner": "owner", "max_capacity_ton": "barge_capacity_ton",
        "vessel_type": "vessel_type",
    })
    out = lookup(out, dim_jetty, "jetty_id", "jetty_id", {
        "jetty_name": "jetty_name", "location": "jetty_location", "conveyor_count": "conveyor_count",
        "max_loading_rate_tph": "max_loading_rate_tph",
    })
    return lookup(out, calendar, "date_key", "date_key", {"full_date": "full_date"})


def build_star_schema(lake: Lake, out_root: str, as_of: datetime | str) -> DataFrame:
    """Rebuild the nine star tables under ``out_root`` and report rows written per table.

    Each table replaces its previous version in full; facts are partitioned by ``date_key``.  A table that
    fails is reported with its error and the others still run.  Columns: table_name, row_count, error.
    """
    spark = lake.spark
    builders = [
        ("dim_truck", lambda: lake.dim_truck, None),
        ("dim_route", lambda: lake.dim_route, None),
        ("dim_stockpile", lambda: lake.dim_stockpile, None),
        ("dim_barge", lambda: lake.dim_barge, None),
        ("dim_jetty", lambda: lake.dim_jetty, None),
        ("dim_date", lambda: dim_date(spark, as_of), None),
        ("fact_hauling", lambda: fact_hauling(lake.hauling), "date_key"),
        ("fact_stockpile", lambda: fact_stockpile(lake.stockpile), "date_key"),
        ("fact_barge_loading", lambda: fact_barge_loading(lake.barge), "date_key"),
    ]
    report = []
    for name, build, partition in builders:
        try:
            rows = overwrite_table(build(), f"{out_root}/{name}", partition_by=partition)
            report.append((name, rows, None))
        except Exception as exc:  # one failed table must not stop the others
            report.append((name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, "table_name string, row_count bigint, error string")