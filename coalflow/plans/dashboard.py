"""Live dashboard datasets: one small DataFrame per tile, recomputed over landed events at a given time.

Each tile reads only the columns and time range it needs; time filters are literals, so Parquet row-group
statistics (and ``date_key`` partitions, when present) skip the rest.  Current-state tiles use the latest row
per asset.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.functions.clock import DAY, HOUR, instant, lookback, ts_lit, upto
from coalflow.functions.columns import (
    MICROS_PER_HOUR,
    classify,
    equals_exact,
    exact,
    exact_sum,
    floor_time,
    not_equal_exact,
    rounded,
    rounded_avg,
    rounded_sum,
)
from coalflow.operators.latest import latest_per_key
from coalflow.operators.topk import ranked


def is_trip():
    """A completed trip: a hauling reading whose status is exactly 'unloaded'."""
    return F.col("status") == "unloaded"


def progress_pct(loaded: str = "loaded_tonnage", target: str = "target_tonnage", digits: int | None = 0):
    """Loading progress ``loaded / target * 100``, exact and rounded half away from zero (None: unrounded).

    Null when the target is 0 or null, or the loaded tonnage is null.
    """
    t = F.col(target)
    if digits is None:
        return F.when(t.isNull() | (t == 0), F.lit(None).cast("double")).otherwise(F.col(loaded) / t * F.lit(100.0))
    ratio = exact(loaded) * F.lit(100) / exact(target)
    return F.when(t.isNull() | (t == 0), F.lit(None).cast("double")).otherwise(rounded(ratio, digits))


def tile_total_tonnage(hauling: DataFrame, as_of: datetime | str, span=DAY) -> DataFrame:
    """Tons delivered by completed trips (status 'unloaded') in the window, rounded to whole tons."""
    trips = lookback(hauling, as_of, span).where(is_trip())
    return trips.agg(F.coalesce(rounded_sum("payload_ton", 0), F.lit(0.0)).alias("total_tonnage"))


def tile_active_trucks(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Trucks whose latest reading is not exactly 'idle' (a null status counts as active)."""
    latest = latest_per_key(hauling, "truck_id", as_of)
    return latest.agg(F.count(F.when(not_equal_exact("status", "idle"), 1)).alias("active_count"))


def tile_loaded_speed(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Mean speed of loaded, moving trucks over the last day, 1 decimal."""
    rows = lookback(hauling, as_of, DAY).where((F.col("status") == "loaded") & (F.col("speed_kmh") > 0))
    return rows.agg(rounded_avg("speed_kmh", 1).alias("avg_speed_kmh"))


def tile_truck_map(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each truck's newest reading within the last hour: position and state."""
    recent = lookback(hauling, as_of, HOUR)
    latest = latest_per_key(recent, "truck_id")
    return latest.select(
        "truck_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "status", "payload_ton",
        "speed_kmh",
    )


def tile_hauling_trend(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per minute over the last hour: tons (whole) and rows carrying a payload, which the tile calls trips."""
    rows = lookback(hauling, as_of, HOUR).where(F.col("payload_ton") > 0)
    return rows.groupBy(floor_time("timestamp", 60).alias("minute")).agg(
        rounded_sum("payload_ton", 0).alias("tons"), F.count(F.lit(1)).alias("trips")
    )


def tile_stockpile_levels(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    latest = latest_per_key(stockpile, "stockpile_id", as_of)
    return latest.select("stockpile_id", "level_percentage", "estimated_tonnage", "temperature_celsius")


def tile_barge_status(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    latest = latest_per_key(barge, "barge_id", as_of)
    return latest.select(
        "barge_id", "jetty_id", "status", "loaded_tonnage", "target_tonnage", progress_pct().alias("progress"),
        "loading_rate_tph",
    )


def tile_top_trucks(hauling: DataFrame, as_of: datetime | str, k: int = 10) -> DataFrame:
    """The ``k`` trucks with the most tons by trip over the last day (tons rounded before ranking)."""
    trips = lookback(hauling, as_of, DAY).where(is_trip())
    per_truck = trips.groupBy("truck_id").agg(rounded_sum("payload_ton", 0).alias("tons"))
    top = ranked(per_truck, [F.col("tons").desc_nulls_last(), F.col("truck_id").asc()], k)
    return top.select(F.col("rank_no").cast("int"), "truck_id", "tons")


def tile_temperature(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    latest = latest_per_key(stockpile, "stockpile_id", as_of)
    t = F.col("temperature_celsius")
    status = classify(t, [(t > 60, "🔴 CRITICAL"), (t > 50, "🟡 WARNING")], "🟢 NORMAL")
    return latest.select("stockpile_id", "temperature_celsius", status.alias("temp_status"))


def event_feed_rows(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    """All readings of the three streams as (timestamp, event_type, item_id)."""
    return (
        hauling.select("timestamp", F.lit("Hauling").alias("event_type"), F.col("truck_id").alias("item_id"))
        .unionByName(stockpile.select("timestamp", F.lit("Stockpile").alias("event_type"),
                                      F.col("stockpile_id").alias("item_id")))
        .unionByName(barge.select("timestamp", F.lit("Barge").alias("event_type"), F.col("barge_id").alias("item_id")))
    )


def tile_event_feed(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, as_of: datetime | str,
                    k: int = 20) -> DataFrame:
    """The ``k`` newest readings across all streams, ties by event type and then item id."""
    rows = event_feed_rows(upto(hauling, as_of), upto(stockpile, as_of), upto(barge, as_of))
    return rows.orderBy(F.col("timestamp").desc(), F.col("event_type").asc(), F.col("item_id").asc()).limit(k)


def tile_cycle_time(fact_hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Mean measured cycle time over the last day, whole minutes."""
    rows = lookback(fact_hauling, as_of, DAY).where(F.col("cycle_time_minutes").isNotNull())
    return rows.agg(rounded_avg("cycle_time_minutes", 0).alias("avg_cycle_time"))


def tile_loading_progress(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each barge's most recent loading reading, filtered first and then the latest taken."""
    loading = upto(barge, as_of).where(F.col("status") == "loading")
    latest = latest_per_key(loading, "barge_id")
    return latest.select(
        "barge_id", "timestamp", "jetty_id", "loaded_tonnage", "target_tonnage", "loading_rate_tph",
        progress_pct().alias("progress"),
    )


def tile_gross_payload(hauling: DataFrame, as_of: datetime | str, bucket_seconds: int = 3600) -> DataFrame:
    """Hourly sum of every reported payload over the last day, whatever the status."""
    rows = lookback(hauling, as_of, DAY)
    return rows.groupBy(floor_time("timestamp", bucket_seconds).alias("hour")).agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("gross_payload"), F.count(F.lit(1)).alias("readings")
    )


def tile_barge_queue(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per barge: hours to its ETA, rate against 1,000 t/h, and barges waiting at its jetty."""
    as_of = instant(as_of)
    latest = latest_per_key(barge, "barge_id", as_of)
    waiting = (
        latest.where(equals_exact("status", "waiting") & F.col("jetty_id").isNotNull())
        .groupBy("jetty_id").agg(F.count(F.lit(1)).alias("_waiting"))
    )
    to_eta = (F.unix_micros("eta_completion") - F.unix_micros(ts_lit(as_of))).cast("decimal(38,6)") / F.lit(
        MICROS_PER_HOUR
    )
    joined = latest.join(waiting, on="jetty_id", how="left")
    return joined.select(
        "barge_id",
        "jetty_id",
        "status",
        rounded(to_eta, 1).alias("hours_to_eta"),
        (F.col("loading_rate_tph") / F.lit(1000.0)).alias("rate_vs_target"),
        F.when(F.col("jetty_id").isNull(), F.lit(0).cast("long"))
        .otherwise(F.coalesce(F.col("_waiting"), F.lit(0).cast("long"))).alias("waiting_at_jetty"),
    )
