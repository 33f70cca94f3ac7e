"""The seventeen measures of the semantic model, evaluated under any grouping and dimension slicers.

Measures that count distinct trucks, stockpiles or barges are computed in two steps: first per grouping key
and entity (with partial aggregation before the shuffle, so a hot truck contributes one row per task), then
per grouping key.  One plan computes all measures of a fact at once; no ``Expand`` of the data for several
distinct counts is needed.

Measure semantics (kept as the model defines them):

* trips are hauling rows with status exactly 'unloaded'; total tonnage and trips are null without trips;
* average payload per trip is tonnage / trips, or 0 without trips; tonnage vs target divides by 15,000 t;
* active trucks have any row not exactly 'idle' (a null status counts), idle trucks any 'idle' row, so a
  truck can be both; utilization divides active trucks by the trucks seen in the slice, 0 when none active;
* stockpile utilization divides summed readings by the summed capacity of the stockpile dimension (so it
  grows with the number of readings); critical stockpiles have a largest level below 30; current level
  averages each stockpile's latest level;
* loading efficiency is summed loaded over summed target; shipped tonnage adds each loaded or departed
  reading's load again; barge wait counts hour boundaries from a waiting row to its expected completion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coalflow.functions.columns import (
    boundaries_crossed,
    exact,
    in_exact,
    not_equal_exact,
    safe_divide,
)

DAILY_TARGET_TON = 15000.0


def _null_if_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(None)).otherwise(c)


def hauling_measures(fact: DataFrame, by: Sequence[str] = (), trucks_as: str | None = None) -> DataFrame:
    """Hauling measures per ``by`` group over fact_hauling rows (one row when ``by`` is empty).

    Readings without a truck id count in tons and trips, but not as a truck.  The number of trucks is added
    under the name ``trucks_as`` if given.

    Columns: by..., total_tonnage, total_trips, avg_payload_per_trip, avg_cycle_time, tonnage_vs_target,
    active_trucks, idle_trucks, truck_utilization.
    """
    by = list(by)
    trip = F.col("status") == "unloaded"
    if "cycle_time_minutes" not in fact.columns:
        fact = fact.withColumn("cycle_time_minutes", F.lit(None).cast("double"))
    per_truck = fact.groupBy(*by, "truck_id").agg(
        F.sum(F.when(trip, exact("payload_ton"))).alias("_tons"),
        F.count(F.when(trip, 1)).alias("_trips"),
        F.sum(exact("cycle_time_minutes")).alias("_cyc_sum"),
        F.count("cycle_time_minutes").alias("_cyc_n"),
        F.max(not_equal_exact("status", "idle")).alias("_active"),
        F.max(F.coalesce(F.col("status") == "idle", F.lit(False))).alias("_idle"),
    )
    known = F.col("truck_id").isNotNull()
    agg = per_truck.groupBy(*by).agg(
        F.sum("_tons").alias("_tons"),
        F.sum("_trips").alias("_trips"),
        F.sum("_cyc_sum").alias("_cyc_sum"),
        F.sum("_cyc_n").alias("_cyc_n"),
        F.count(F.when(known & F.col("_active"), 1)).alias("_active_n"),
        F.count(F.when(known & F.col("_idle"), 1)).alias("_idle_n"),
        F.count("truck_id").alias("_trucks"),
    )
    total_tonnage = F.when(F.col("_trips") > 0, F.col("_tons").cast("double"))
    total_trips = _null_if_zero(F.col("_trips"))
    active = _null_if_zero(F.col("_active_n"))
    return agg.select(
        *by,
        total_tonnage.alias("total_tonnage"),
        total_trips.alias("total_trips"),
        safe_divide(total_tonnage, total_trips, 0.0).alias("avg_payload_per_trip"),
        F.when(F.col("_cyc_n") > 0, F.col("_cyc_sum").cast("double") / F.col("_cyc_n")).alias("avg_cycle_time"),
        (total_tonnage / F.lit(DAILY_TARGET_TON)).alias("tonnage_vs_target"),
        active.alias("active_trucks"),
        _null_if_zero(F.col("_idle_n")).alias("idle_trucks"),
        F.when(active.isNull(), F.lit(0.0)).otherwise(active / F.col("_trucks")).alias("truck_utilization"),
        *([F.col("_trucks").alias(trucks_as)] if trucks_as else []),
    )


def _latest_level(order_cols: Sequence[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in order_cols]))


def stockpile_measures(fact: DataFrame, dim_stockpile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stockpile measures per ``by`` group over fact_stockpile rows.

    Columns: by..., stockpile_utilization, avg_temperature, critical_stockpiles, current_level, avg_level.
    The utilization divisor is the capacity of the whole stockpile dimension, not narrowed by the group.
    """
    by = list(by)
    order = ["timestamp"] + [c for c in fact.columns if c not in ("stockpile_id", "timestamp", *by)]
    per_pile = fact.groupBy(*by, "stockpile_id").agg(
        F.sum(exact("estimated_tonnage")).alias("_tons"),
        F.sum(exact("temperature_celsius")).alias("_temp_sum"),
        F.count("temperature_celsius").alias("_temp_n"),
        F.sum(exact("level_percentage")).alias("_lvl_sum"),
        F.count("level_percentage").alias("_lvl_n"),
        F.max("level_percentage").alias("_max_level"),
        _latest_level(order).alias("_latest"),
    )
    capacity = dim_stockpile.agg(F.sum(exact("max_capacity_ton")).alias("_capacity"))
    agg = per_pile.groupBy(*by).agg(
        F.sum("_tons").alias("_tons"),
        F.sum("_temp_sum").alias("_temp_sum"),
        F.sum("_temp_n").alias("_temp_n"),
        F.sum("_lvl_sum").alias("_lvl_sum"),
        F.sum("_lvl_n").alias("_lvl_n"),
        F.count(F.when(F.col("_max_level") < 30, 1)).alias("_critical"),
        F.avg(exact(F.col("_latest.level_percentage"))).alias("_current"),
    ).crossJoin(F.broadcast(capacity))
    return agg.select(
        *by,
        safe_divide(F.col("_tons").cast("double"), F.col("_capacity").cast("double"), None).alias("stockpile_utilization"),
        F.when(F.col("_temp_n") > 0, F.col("_temp_sum").cast("double") / F.col("_temp_n")).alias("avg_temperature"),
        _null_if_zero(F.col("_critical")).alias("critical_stockpiles"),
        F.col("_current").cast("double").alias("current_level"),
        F.when(F.col("_lvl_n") > 0, F.col("_lvl_sum").cast("double") / F.col("_lvl_n")).alias("avg_level"),
    )


def shipping_measures(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Barge-shipping measures per ``by`` group over fact_barge_loading rows.

    Columns: by..., loading_efficiency, avg_loading_rate, barges_completed, total_shipped, avg_barge_wait.
    """
    by = list(by)
    done = in_exact("status", ("loaded", "departed"))
    loading = F.col("status") == "loading"
    waiting = (F.col("status") == "waiting") & F.col("eta_completion").isNotNull()
    wait_hours = boundaries_crossed("hour", F.col("timestamp"), F.col("eta_completion"))
    per_barge = fact.groupBy(*by, "barge_id").agg(
        F.sum(exact("loaded_tonnage")).alias("_loaded"),
        F.sum(exact("target_tonnage")).alias("_target"),
        F.sum(F.when(loading, exact("loading_rate_tph"))).alias("_rate_sum"),
        F.count(F.when(loading, F.col("loading_rate_tph"))).alias("_rate_n"),
        F.max(done).alias("_done"),
        F.sum(F.when(done, exact("loaded_tonnage"))).alias("_shipped"),
        F.count(F.when(done, 1)).alias("_done_rows"),
        F.sum(F.when(waiting, wait_hours)).alias("_wait_sum"),
        F.count(F.when(waiting, 1)).alias("_wait_n"),
    )
    agg = per_barge.groupBy(*by).agg(
        F.sum("_loaded").alias("_loaded"),
        F.sum("_target").alias("_target"),
        F.sum("_rate_sum").alias("_rate_sum"),
        F.sum("_rate_n").alias("_rate_n"),
        F.count(F.when(F.col("_done"), 1)).alias("_completed"),
        F.sum("_shipped").alias("_shipped"),
        F.sum("_done_rows").alias("_done_rows"),
        F.sum("_wait_sum").alias("_wait_sum"),
        F.sum("_wait_n").alias("_wait_n"),
    )
    return agg.select(
        *by,
        safe_divide(F.col("_loaded").cast("double"), F.col("_target").cast("double"), 0.0).alias("loading_efficiency"),
        F.when(F.col("_rate_n") > 0, F.col("_rate_sum").cast("double") / F.col("_rate_n")).alias("avg_loading_rate"),
        _null_if_zero(F.col("_completed")).alias("barges_completed"),
        F.when(F.col("_done_rows") > 0, F.col("_shipped").cast("double")).alias("total_shipped"),
        F.when(F.col("_wait_n") > 0, F.col("_wait_sum").cast("double") / F.col("_wait_n")).alias("avg_barge_wait"),
    )


HAULING_MEASURES = (
    "total_tonnage", "total_trips", "avg_payload_per_trip", "avg_cycle_time", "tonnage_vs_target",
    "active_trucks", "idle_trucks", "truck_utilization",
)
STOCKPILE_MEASURES = ("stockpile_utilization", "avg_temperature", "critical_stockpiles", "current_level")
SHIPPING_MEASURES = ("loading_efficiency", "avg_loading_rate", "barges_completed", "total_shipped", "avg_barge_wait")
ALL_MEASURES = HAULING_MEASURES + STOCKPILE_MEASURES + SHIPPING_MEASURES
