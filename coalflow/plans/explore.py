"""Exploration queries over the event tables: per-truck tonnage, current state, trends and snapshots.

Where a query keeps a display order it sorts a result that is already small (one row per truck, stockpile,
barge, route or bucket), with key columns added so that the order is total.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.functions.clock import DAY, HOUR, lookback, ts_lit, upto
from coalflow.functions.columns import (
    boundaries_crossed,
    equals_exact,
    exact,
    exact_sum,
    floor_time,
    in_exact,
    rounded,
    rounded_avg,
)
from coalflow.operators.latest import latest_per_key
from coalflow.plans.dashboard import is_trip, progress_pct


def event_counts(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    """Stored rows of each event table, repeats and any timestamp included."""
    parts = [("hauling_events", hauling), ("stockpile_events", stockpile), ("barge_loading_events", barge)]
    out = None
    for name, df in parts:
        counted = df.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("row_count"))
        counted = counted.select(F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def truck_tonnage(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per truck over the last day: tons delivered (1 decimal), trips, and tons per trip.

    The average divides the already rounded total, as the dashboard does.  Largest total first.
    """
    trips = lookback(hauling, as_of, DAY).where(is_trip())
    per_truck = trips.groupBy("truck_id").agg(
        F.coalesce(F.round(F.sum(exact("payload_ton")), 1), F.lit(0).cast("decimal(38,1)")).alias("_total"),
        F.count(F.lit(1)).alias("trip_count"),
    )
    return per_truck.select(
        "truck_id",
        F.col("_total").cast("double").alias("total_tonnage"),
        "trip_count",
        rounded(F.col("_total") / F.col("trip_count"), 1).alias("avg_per_trip"),
    ).orderBy(F.col("total_tonnage").desc(), F.col("truck_id"))


def stale_idle_trucks(hauling: DataFrame, as_of: datetime | str, minutes: int = 30) -> DataFrame:
    """Trucks whose latest reading is idle and more than ``minutes`` minute boundaries old.

    This is the age of the newest row, not the length of the idle spell (see the idle-truck alert for that).
    """
    latest = latest_per_key(hauling, "truck_id", as_of)
    idle_minutes = boundaries_crossed("minute", F.col("timestamp"), ts_lit(as_of))
    return (
        latest.where(equals_exact("status", "idle"))
        .select("truck_id", "status", idle_minutes.alias("idle_minutes"), "latitude", "longitude")
        .where(F.col("idle_minutes") > minutes)
    )


def route_speed(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Mean moving speed per route text over the last day, 1 decimal, fastest first."""
    rows = lookback(hauling, as_of, DAY).where(F.col("speed_kmh") > 0)
    out = rows.groupBy("route").agg(rounded_avg("speed_kmh", 1).alias("avg_speed"))
    return out.orderBy(F.col("avg_speed").desc(), F.col("route").asc_nulls_first())


def phase_distribution(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Trucks per cycle phase of their latest reading, largest first."""
    latest = latest_per_key(hauling, "truck_id", as_of)
    out = latest.groupBy("cycle_phase").agg(F.count(F.lit(1)).alias("truck_count"))
    return out.orderBy(F.col("truck_count").desc(), F.col("cycle_phase").asc_nulls_first())


def stockpile_snapshot(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    """Latest state of every stockpile id as stored, lowest level first."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of)
    return latest.select(
        "stockpile_id", "level_percentage", "estimated_tonnage", "max_capacity_ton", "temperature_celsius",
        "coal_quality",
    ).orderBy(F.col("level_percentage").asc_nulls_first(), "stockpile_id")


def low_stockpiles(stockpile: DataFrame, as_of: datetime | str, threshold: float = 30.0) -> DataFrame:
    """Stockpiles whose latest level is below ``threshold`` (latest chosen first, filtered after)."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of)
    return latest.where(F.col("level_percentage") < threshold).select(
        "stockpile_id", "level_percentage", "estimated_tonnage"
    )


def level_trend(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    """Hourly mean level per stockpile over the last day, 1 decimal."""
    rows = lookback(stockpile, as_of, DAY)
    out = rows.groupBy(floor_time("timestamp", 3600).alias("hour"), "stockpile_id").agg(
        rounded_avg("level_percentage", 1).alias("avg_level")
    )
    return out.orderBy("hour", "stockpile_id")


def hot_stockpiles(stockpile: DataFrame, as_of: datetime | str, limit: float = 50.0) -> DataFrame:
    latest = latest_per_key(stockpile, "stockpile_id", as_of)
    return latest.where(F.col("temperature_celsius") > limit).select(
        "stockpile_id", "temperature_celsius", "level_percentage"
    )


def barge_snapshot(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    latest = latest_per_key(barge, "barge_id", as_of)
    return latest.select(
        "barge_id", "jetty_id", "status", "loaded_tonnage", "target_tonnage", "loading_rate_tph", "eta_completion",
        progress_pct().alias("progress"),
    )


def shipped_today(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """Tonnage over the last day's loaded or departed readings, each reading adding its load again."""
    rows = lookback(barge, as_of, DAY).where(in_exact("status", ("loaded", "departed")))
    return rows.agg(
        F.coalesce(exact_sum("loaded_tonnage"), F.lit(0.0)).alias("total_shipped"),
        F.count_distinct("barge_id").alias("barge_count"),
    )


def jetty_rate(barge: DataFrame) -> DataFrame:
    """Mean loading rate of all loading readings per jetty id text, whole t/h."""
    rows = barge.where(F.col("status") == "loading")
    return rows.groupBy("jetty_id").agg(rounded_avg("loading_rate_tph", 0).alias("avg_rate"))


def speeding_trucks(hauling: DataFrame, as_of: datetime | str, limit: float = 35.0) -> DataFrame:
    latest = latest_per_key(hauling, "truck_id", as_of)
    return latest.where(F.col("speed_kmh") > limit).select("truck_id", "timestamp", "speed_kmh", "status", "route")


def delivered_trend(hauling: DataFrame, as_of: datetime | str, bucket_minutes: int = 10) -> DataFrame:
    """Tons and trips per ``bucket_minutes`` over the last hour."""
    trips = lookback(hauling, as_of, HOUR).where(is_trip())
    return trips.groupBy(floor_time("timestamp", bucket_minutes * 60).alias("bucket_start")).agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("tons"), F.count(F.lit(1)).alias("trips")
    )


def temperature_trend(stockpile: DataFrame, stockpile_id: str, as_of: datetime | str,
                      hours: int = 6, bucket_minutes: int = 30) -> DataFrame:
    """One stockpile's mean temperature per ``bucket_minutes`` over the last ``hours``, 1 decimal."""
    rows = lookback(stockpile.where(F.col("stockpile_id") == stockpile_id), as_of, timedelta(hours=hours))
    return rows.groupBy(floor_time("timestamp", bucket_minutes * 60).alias("bucket_start")).agg(
        rounded_avg("temperature_celsius", 1).alias("avg_temperature")
    )


def leading_barge(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """The barge whose latest reading is furthest through its load; ties to the smallest id."""
    latest = latest_per_key(barge, "barge_id", as_of)
    rows = latest.select(
        "barge_id", "status", "loaded_tonnage", "target_tonnage", progress_pct(digits=None).alias("progress")
    ).where(F.col("progress").isNotNull())
    return rows.orderBy(F.col("progress").desc(), F.col("barge_id").asc()).limit(1)


def barge_timeline(barge: DataFrame, barge_id: str, as_of: datetime | str, hours: int = 2) -> DataFrame:
    """One barge's readings over the last ``hours``, oldest first."""
    rows = lookback(barge.where(F.col("barge_id") == barge_id), as_of, timedelta(hours=hours))
    return rows.select("timestamp", "status", "loaded_tonnage", "loading_rate_tph").orderBy("timestamp")


def recent_events(df: DataFrame, as_of: datetime | str, k: int = 5) -> DataFrame:
    """The ``k`` newest rows of an event table, newest first; remaining columns break ties."""
    rows = upto(df, as_of)
    order = [F.col("timestamp").desc()] + [F.col(c).asc_nulls_first() for c in df.columns if c != "timestamp"]
    return rows.orderBy(*order).limit(k)


def asset_counts(dim_truck: DataFrame, dim_stockpile: DataFrame, dim_barge: DataFrame, dim_jetty: DataFrame,
                 dim_route: DataFrame) -> DataFrame:
    """Number of trucks, stockpiles, barges, jetties and routes in the master data."""
    parts = [("truck", dim_truck), ("stockpile", dim_stockpile), ("barge", dim_barge), ("jetty", dim_jetty),
             ("route", dim_route)]
    out = None
    for name, df in parts:
        n = df.agg(F.count(F.lit(1)).alias("assets")).select(F.lit(name).alias("asset_type"), "assets")
        out = n if out is None else out.unionByName(n)
    return out


def entities_in_status(df: DataFrame, key: str, status: str, as_of: datetime | str) -> DataFrame:
    """Entities whose latest reading has exactly ``status`` (trucks idle now, barges waiting now)."""
    latest = latest_per_key(df, key, as_of)
    return latest.where(F.col("status") == status).select(key, "timestamp", "status")


def top_stockpile(stockpile: DataFrame, as_of: datetime | str, by: str = "temperature_celsius") -> DataFrame:
    """The stockpile whose latest reading is highest in ``by`` (hottest or fullest); ties to the smallest id."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of).where(F.col(by).isNotNull())
    return latest.orderBy(F.col(by).desc(), "stockpile_id").limit(1).select(
        "stockpile_id", "timestamp", "level_percentage", "estimated_tonnage", "temperature_celsius")


def port_route_trucks(hauling: DataFrame, text: str = "Port") -> DataFrame:
    """Trucks seen on routes whose name contains ``text`` (case-sensitive), with their readings per route."""
    rows = hauling.where(F.col("route").contains(text))
    return rows.groupBy("truck_id", "route").agg(F.count(F.lit(1)).alias("readings"))


def fleet_register(dim_truck: DataFrame) -> DataFrame:
    """The truck master list with its commissioning date read from either stored format (yyyy-MM-dd or
    dd/MM/yyyy); text in neither format gives a null date."""
    raw = F.col("commissioning_date")
    iso = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    dmy = F.when(raw.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(raw, "dd/MM/yyyy"))
    return dim_truck.select("truck_id", "truck_name", "truck_type", "max_payload_ton", "operator_name",
                            F.coalesce(iso, dmy).alias("commissioned_on"))


def formatted_kpis(kpis: DataFrame, tons: list[str], fractions: list[str]) -> DataFrame:
    """Display text for report cards: tons as ``#,##0`` and fractions as ``0.0%``; other columns as they are."""
    cols = []
    for c in kpis.columns:
        if c in tons:
            cols.append(F.format_number(F.round(exact(c), 0), 0).alias(c))
        elif c in fractions:
            cols.append(F.concat(F.format_number(F.round(exact(c) * F.lit(100), 1), 1), F.lit("%")).alias(c))
        else:
            cols.append(F.col(c))
    return kpis.select(*cols)


def tonnage_estimate_check(stockpile: DataFrame) -> DataFrame:
    """Each reading's tonnage recomputed as level / 100 x capacity in whole tons, against the stored one."""
    derived = F.round(exact("level_percentage") * exact("max_capacity_ton") / F.lit(100), 0).cast("double")
    return stockpile.select(
        "stockpile_id", "timestamp", "level_percentage", "max_capacity_ton", "estimated_tonnage",
        derived.alias("derived_tonnage"), (F.col("estimated_tonnage") - derived).alias("tonnage_gap"))
