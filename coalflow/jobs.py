"""Runnable queries: one function per named query, each taking ``(spark, root)``.

``root`` is a folder holding the event, message and master tables as ``<name>.parquet``.  Each function
reads what it needs, applies the query's default parameters and returns a DataFrame; nothing is collected.
Jobs that write tables or run streams put their output in a fresh folder under the shared work folder (see
:func:`coalflow.session.shared_dir`) and return what they wrote, read back.

Default parameters: questions about "now" are asked at ``REPLAY_AS_OF`` so that a replay over stored events
is reproducible; pass another time to the plan functions for live use.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from coalflow.functions.clock import HOUR
from coalflow.operators.parallel import spread_if_narrow
from coalflow.operators.runs import barge_loads as _barge_loads
from coalflow.operators.runs import reading_change as _reading_change
from coalflow.operators.runs import state_runs
from coalflow.plans import alerts, analyses, conform, dashboard, episodes, explore, measures, network, quality, reports, requests, star, upkeep
from coalflow.session import job_dir, run_dir, use_utc
from coalflow.sources import lake as lake_ops
from coalflow.sources import telemetry
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import EVENT_TABLES, Lake
from coalflow.streaming import alerts as alert_stream
from coalflow.streaming import dashboard as dashboard_stream
from coalflow.streaming import fleet as fleet_stream
from coalflow.streaming import ingest as ingest_stream
from coalflow.streaming import mirror as mirror_stream
from coalflow.streaming import starving as starving_stream
from coalflow.streaming import state as state_stream
from coalflow.streaming import trend as trend_stream

REPLAY_AS_OF = datetime(2025, 6, 14, 18, 0, tzinfo=timezone.utc)
RETENTION_AS_OF = datetime(2025, 6, 15, 0, 0, tzinfo=timezone.utc)
RULES_SINCE = datetime(2025, 6, 1, 0, 0, tzinfo=timezone.utc)
TIMELINE_BARGE = "BG-00001"
TREND_STOCKPILE = "SP-CROM"
SLICE_TRUCK_TYPES = ["HX-90 Rigid Hauler"]
SLICE_ROUTE_CATEGORIES = ["Pit-to-ROM"]


def open_lake(spark: SparkSession, root: str) -> Lake:
    use_utc(spark)
    return Lake(spark, root)


# ---- dashboard tiles ----

def tile_total_tonnage(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_total_tonnage(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_active_trucks(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_active_trucks(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_loaded_speed(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_loaded_speed(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_truck_map(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_truck_map(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_hauling_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_hauling_trend(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_stockpile_levels(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_stockpile_levels(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def tile_barge_status(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_barge_status(open_lake(spark, root).barge, REPLAY_AS_OF)


def tile_top_trucks(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_top_trucks(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_temperature(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_temperature(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def tile_event_feed(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return dashboard.tile_event_feed(lake.hauling, lake.stockpile, lake.barge, REPLAY_AS_OF)


def tile_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_cycle_time(star.unloaded_with_cycles(open_lake(spark, root).hauling), REPLAY_AS_OF)


def tile_loading_progress(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_loading_progress(open_lake(spark, root).barge, REPLAY_AS_OF)


def tile_gross_payload(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_gross_payload(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tile_barge_queue(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_barge_queue(open_lake(spark, root).barge, REPLAY_AS_OF)


def tile_active_alerts(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return alerts.tile_active_alerts(lake.hauling, lake.stockpile, lake.barge, lake.dim_stockpile, lake.dim_jetty,
                                     REPLAY_AS_OF)


# ---- exploration ----

def event_counts(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return explore.event_counts(lake.hauling, lake.stockpile, lake.barge)


def truck_tonnage(spark: SparkSession, root: str) -> DataFrame:
    return explore.truck_tonnage(open_lake(spark, root).hauling, REPLAY_AS_OF)


def stale_idle_trucks(spark: SparkSession, root: str) -> DataFrame:
    return explore.stale_idle_trucks(open_lake(spark, root).hauling, REPLAY_AS_OF)


def route_speed(spark: SparkSession, root: str) -> DataFrame:
    return explore.route_speed(open_lake(spark, root).hauling, REPLAY_AS_OF)


def phase_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.phase_distribution(open_lake(spark, root).hauling, REPLAY_AS_OF)


def stockpile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return explore.stockpile_snapshot(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def low_stockpiles(spark: SparkSession, root: str) -> DataFrame:
    return explore.low_stockpiles(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def level_trend(spark: SparkSession, root: str) -> DataFrame:
    return explore.level_trend(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def hot_stockpiles(spark: SparkSession, root: str) -> DataFrame:
    return explore.hot_stockpiles(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def barge_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return explore.barge_snapshot(open_lake(spark, root).barge, REPLAY_AS_OF)


def shipped_today(spark: SparkSession, root: str) -> DataFrame:
    return explore.shipped_today(open_lake(spark, root).barge, REPLAY_AS_OF)


def jetty_rate(spark: SparkSession, root: str) -> DataFrame:
    return explore.jetty_rate(open_lake(spark, root).barge)


def speeding_trucks(spark: SparkSession, root: str) -> DataFrame:
    return explore.speeding_trucks(open_lake(spark, root).hauling, REPLAY_AS_OF)


def delivered_trend(spark: SparkSession, root: str) -> DataFrame:
    return explore.delivered_trend(open_lake(spark, root).hauling, REPLAY_AS_OF)


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return explore.temperature_trend(open_lake(spark, root).stockpile, TREND_STOCKPILE, REPLAY_AS_OF)


def leading_barge(spark: SparkSession, root: str) -> DataFrame:
    return explore.leading_barge(open_lake(spark, root).barge, REPLAY_AS_OF)


def barge_timeline(spark: SparkSession, root: str) -> DataFrame:
    return explore.barge_timeline(open_lake(spark, root).barge, TIMELINE_BARGE, REPLAY_AS_OF)


# ---- alerts ----

def alert_low_level(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_low_level(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def alert_overfill(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_overfill(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def alert_temperature(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_temperature(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def alert_stuck_sensor(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_stuck_sensor(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def alert_idle_truck(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_idle_truck(open_lake(spark, root).hauling, REPLAY_AS_OF)


def alert_slow_loading(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_slow_loading(open_lake(spark, root).barge, REPLAY_AS_OF)


def alert_rate_drop(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_rate_drop(open_lake(spark, root).barge, REPLAY_AS_OF)


def alert_starved_barge(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return alerts.alert_starved_barge(lake.stockpile, lake.barge, lake.dim_stockpile, lake.dim_jetty, REPLAY_AS_OF)


def alert_barge_wait(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_barge_wait(open_lake(spark, root).barge, REPLAY_AS_OF)


def recommend_actions(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return alerts.recommend_actions(lake.stockpile, lake.barge, lake.dim_stockpile, lake.dim_jetty, REPLAY_AS_OF)


def top_issues(spark: SparkSession, root: str) -> DataFrame:
    return alerts.top_issues(tile_active_alerts(spark, root))


# ---- star schema ----

def _calendar(spark: SparkSession) -> DataFrame:
    return star.dim_date(spark, REPLAY_AS_OF)


def build_fact_hauling(spark: SparkSession, root: str) -> DataFrame:
    """Writes fact_hauling partitioned by date_key, replacing any previous version, and reads it back."""
    out = f"{job_dir(spark, 'fact_hauling', root)}/fact_hauling"
    fact = star.fact_hauling(open_lake(spark, root).hauling)
    lake_ops.overwrite_table(fact, out, partition_by="date_key")
    return spark.read.parquet(out).select(*fact.columns)


def build_fact_stockpile(spark: SparkSession, root: str) -> DataFrame:
    out = f"{job_dir(spark, 'fact_stockpile', root)}/fact_stockpile"
    fact = star.fact_stockpile(open_lake(spark, root).stockpile)
    lake_ops.overwrite_table(fact, out, partition_by="date_key")
    return spark.read.parquet(out).select(*fact.columns)


def build_fact_barge_loading(spark: SparkSession, root: str) -> DataFrame:
    out = f"{job_dir(spark, 'fact_barge_loading', root)}/fact_barge_loading"
    fact = star.fact_barge_loading(open_lake(spark, root).barge)
    lake_ops.overwrite_table(fact, out, partition_by="date_key")
    return spark.read.parquet(out).select(*fact.columns)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return star.build_star_schema(open_lake(spark, root), job_dir(spark, "star", root), REPLAY_AS_OF)


def star_join_hauling(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return star.star_join_hauling(star.fact_hauling(lake.hauling), lake.dim_truck, lake.dim_route, _calendar(spark))


def star_join_barge(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return star.star_join_barge(star.fact_barge_loading(lake.barge), lake.dim_barge, lake.dim_jetty, _calendar(spark))


def curated_hauling_view(spark: SparkSession, root: str) -> DataFrame:
    """Registers curated views over the three facts and the calendar, and returns the hauling one."""
    lake = open_lake(spark, root)
    views = {
        "fact_hauling": star.fact_hauling(lake.hauling),
        "fact_stockpile": star.fact_stockpile(lake.stockpile),
        "fact_barge_loading": star.fact_barge_loading(lake.barge),
        "dim_date": _calendar(spark),
    }
    for name, df in views.items():
        lake_ops.curated_view(df, name).createOrReplaceTempView(f"curated_{name}")
    return spark.table("curated_fact_hauling")


# ---- measures and reports ----

def hauling_measures_by_day(spark: SparkSession, root: str) -> DataFrame:
    fact = star.fact_hauling(open_lake(spark, root).hauling)
    return measures.hauling_measures(fact, by=["date_key"])


def stockpile_measures_by_day(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    m = measures.stockpile_measures(star.fact_stockpile(lake.stockpile), lake.dim_stockpile, by=["date_key"])
    return m.select("date_key", *measures.STOCKPILE_MEASURES)


def shipping_measures_by_day(spark: SparkSession, root: str) -> DataFrame:
    return measures.shipping_measures(star.fact_barge_loading(open_lake(spark, root).barge), by=["date_key"])


def measures_by_slice(spark: SparkSession, root: str) -> DataFrame:
    from coalflow.plans.slicing import StarTables, evaluate_measures

    tables = StarTables.from_lake(open_lake(spark, root), REPLAY_AS_OF)
    return evaluate_measures(tables, list(measures.ALL_MEASURES), by=["full_date"],
                             slicers={"route_category": SLICE_ROUTE_CATEGORIES})


def date_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analyses.date_rollup(star.fact_hauling(open_lake(spark, root).hauling), _calendar(spark))


def report_hauling_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_hauling_kpis(star.fact_hauling(open_lake(spark, root).hauling))


def report_daily_tonnage(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_daily_tonnage(star.fact_hauling(open_lake(spark, root).hauling), _calendar(spark))


def report_route_category(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_route_category(lake.hauling, lake.dim_route)


def report_top_trucks(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_top_trucks(lake.hauling, lake.dim_truck)


def report_cycle_vs_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_cycle_vs_trips(star.fact_hauling(open_lake(spark, root).hauling))


def report_stockpile_kpis(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_stockpile_kpis(star.fact_stockpile(lake.stockpile), lake.dim_stockpile)


def report_stockpile_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_stockpile_history(open_lake(spark, root).stockpile)


def report_level_gauges(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_level_gauges(lake.stockpile, lake.dim_stockpile, REPLAY_AS_OF)


def report_level_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_level_matrix(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def report_shipping_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_shipping_kpis(star.fact_barge_loading(open_lake(spark, root).barge))


def report_monthly_shipped(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_monthly_shipped(lake.barge, lake.dim_barge, REPLAY_AS_OF)


def report_barge_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_barge_status(open_lake(spark, root).barge)


def report_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_rate_trend(star.fact_barge_loading(lake.barge), lake.dim_jetty)


def report_barge_history(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return reports.report_barge_history(_barge_loads(lake.barge), lake.dim_barge, lake.dim_jetty)


# ---- sequences and graph ----

def status_runs(spark: SparkSession, root: str) -> DataFrame:
    return state_runs(open_lake(spark, root).hauling, "truck_id", "status", REPLAY_AS_OF)


def reading_change(spark: SparkSession, root: str) -> DataFrame:
    return _reading_change(open_lake(spark, root).stockpile, "stockpile_id", "level_percentage", REPLAY_AS_OF)


def barge_loads(spark: SparkSession, root: str) -> DataFrame:
    loads = _barge_loads(open_lake(spark, root).barge)
    return loads.select("barge_id", "load_no", "start_time", "end_time", "duration_hours", "jetty_id",
                        "peak_tonnage", "completed")


def stock_at_barge_readings(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.stock_at_barge_readings(lake.barge, lake.stockpile, lake.dim_jetty, lake.dim_stockpile)


def entity_edges(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return network.entity_edges(lake.hauling, lake.barge, lake.dim_route, lake.dim_stockpile, lake.dim_jetty)


def entity_states(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return network.entity_states(lake.hauling, lake.stockpile, lake.barge, REPLAY_AS_OF)


def related_entities(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return network.related_entities(lake.hauling, lake.barge)


# ---- analyses ----

def shift_comparison(spark: SparkSession, root: str) -> DataFrame:
    return analyses.shift_comparison(open_lake(spark, root).hauling)


def target_projection(spark: SparkSession, root: str) -> DataFrame:
    return analyses.target_projection(open_lake(spark, root).hauling, REPLAY_AS_OF)


def operations_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.operations_summary(lake.hauling, lake.stockpile, lake.barge, REPLAY_AS_OF)


def flow_balance(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.flow_balance(lake.hauling, _barge_loads(lake.barge), lake.dim_route, lake.dim_stockpile,
                                 lake.dim_jetty)


def stockpile_runway(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.stockpile_runway(lake.stockpile, lake.barge, lake.dim_stockpile, lake.dim_jetty, REPLAY_AS_OF)


def stockpile_risk(spark: SparkSession, root: str) -> DataFrame:
    return analyses.stockpile_risk(open_lake(spark, root).stockpile, REPLAY_AS_OF)


def distance_cycle_correlation(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.distance_cycle_correlation(star.unloaded_with_cycles(lake.hauling), lake.dim_route)


def route_efficiency(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.route_efficiency(lake.hauling, lake.dim_route)


def truck_route_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analyses.truck_route_ranking(open_lake(spark, root).hauling)


def day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return analyses.day_over_day(open_lake(spark, root).hauling, REPLAY_AS_OF)


def lowest_production_day(spark: SparkSession, root: str) -> DataFrame:
    return analyses.lowest_production_day(open_lake(spark, root).hauling, REPLAY_AS_OF)


def bottleneck(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.bottleneck(lake.hauling, lake.stockpile, lake.barge, REPLAY_AS_OF)


def trucks_needed(spark: SparkSession, root: str) -> DataFrame:
    return analyses.trucks_needed(open_lake(spark, root).hauling, REPLAY_AS_OF)


def shipping_capacity(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.shipping_capacity(lake.dim_barge, lake.dim_jetty)


def jetty_capacity(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.jetty_capacity(lake.barge, lake.dim_jetty, REPLAY_AS_OF)


def whatif_loading_rate(spark: SparkSession, root: str) -> DataFrame:
    return analyses.whatif_loading_rate(open_lake(spark, root).barge, REPLAY_AS_OF)


def whatif_target(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.whatif_target(lake.hauling, lake.dim_truck)


def whatif_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analyses.whatif_breakdown(open_lake(spark, root).hauling)


def stockpile_status(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.stockpile_status(lake.stockpile, lake.dim_stockpile, REPLAY_AS_OF)


def longest_waiting_barge(spark: SparkSession, root: str) -> DataFrame:
    return analyses.longest_waiting_barge(open_lake(spark, root).barge, REPLAY_AS_OF)


def route_production(spark: SparkSession, root: str) -> DataFrame:
    return analyses.route_production(open_lake(spark, root).hauling)


def truck_type_production(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.truck_type_production(lake.hauling, lake.dim_truck)


def fastest_cycles(spark: SparkSession, root: str) -> DataFrame:
    return analyses.fastest_cycles(star.unloaded_with_cycles(open_lake(spark, root).hauling))


def jetty_productivity(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.jetty_productivity(lake.barge, _barge_loads(lake.barge), lake.dim_jetty)


def fleet_speed(spark: SparkSession, root: str) -> DataFrame:
    return analyses.fleet_speed(open_lake(spark, root).hauling, REPLAY_AS_OF)


def stock_totals(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.stock_totals(lake.stockpile, lake.dim_stockpile, REPLAY_AS_OF)


def sliced_hauling_kpis(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.sliced_hauling_kpis(lake.hauling, lake.dim_truck, lake.dim_route, SLICE_TRUCK_TYPES,
                                        SLICE_ROUTE_CATEGORIES)


def fleet_performance(spark: SparkSession, root: str) -> DataFrame:
    return analyses.fleet_performance(star.fact_hauling(open_lake(spark, root).hauling))


def approx_distinct_trucks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.approx_distinct_trucks(star.with_date_key(open_lake(spark, root).hauling))


# ---- quality ----

def derive_status_from_phase(spark: SparkSession, root: str) -> DataFrame:
    return quality.derive_status_from_phase(open_lake(spark, root).hauling)


def recompute_eta(spark: SparkSession, root: str) -> DataFrame:
    return quality.recompute_eta(open_lake(spark, root).barge)


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return quality.event_quality_report(lake.hauling, lake.stockpile, lake.barge, lake.dim_truck, lake.dim_route,
                                        lake.dim_stockpile, lake.dim_barge, lake.dim_jetty)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return episodes.alert_incidents(lake.stockpile, lake.barge, REPLAY_AS_OF)


def haul_cycles(spark: SparkSession, root: str) -> DataFrame:
    return episodes.haul_cycles(open_lake(spark, root).hauling)


def conform_events(spark: SparkSession, root: str) -> DataFrame:
    """Writes the cleaned event tables and the rows with unknown ids, and counts the values that are left."""
    return conform.conform_events(open_lake(spark, root), job_dir(spark, "conformed", root))


# ---- ingestion, export and lake maintenance ----

def ingest_telemetry_batch(spark: SparkSession, root: str) -> DataFrame:
    """Lands good messages in the three event tables, quarantines bad ones, and returns per-message validity."""
    out = run_dir(spark, "ingest")
    parsed = telemetry.parse_messages(spread_if_narrow(open_lake(spark, root).messages))
    telemetry.land_messages(parsed, out).write.parquet(f"{out}/message_counts")
    return spark.read.parquet(f"{out}/{telemetry.VALIDITY}")


def update_star_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Takes all messages into the landed history and brings the three facts up to date; a later run takes in
    only messages that are new since."""
    lake, store = open_lake(spark, root), PublishedTables(spark, job_dir(spark, "facts", root))
    upkeep.take_in_messages(store, lake, lake.messages)
    return upkeep.facts_by_day(store)


def recover_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Lands what can be recovered of the messages that the ingestion sets aside."""
    out = run_dir(spark, "recovery")
    parsed = telemetry.parse_messages(spread_if_narrow(open_lake(spark, root).messages))
    telemetry.quarantined(parsed).write.parquet(f"{out}/quarantine")
    return telemetry.recover_messages(spark.read.parquet(f"{out}/quarantine"), out)


def export_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Writes the hauling events as JSON lines and returns the written lines."""
    out = f"{run_dir(spark, 'export')}/hauling_events"
    telemetry.write_json_lines(open_lake(spark, root).hauling, out)
    return spark.read.text(out)


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the event tables without old rows, writes the table ``removed_rows`` beside them, and returns
    the rows kept per day."""
    lake = open_lake(spark, root)
    out = job_dir(spark, "retention", root)
    kept, removed = lake_ops.apply_retention({t: lake.table(t) for t in EVENT_TABLES}, out, RETENTION_AS_OF)
    removed.write.mode("overwrite").parquet(f"{out}/removed_rows")
    return kept


# ---- streams ----
# Each stream job drains what has landed (``availableNow``) and returns the result read back.  Its folder is
# the same for every run over one source, so a later run continues after the rows already taken.  Live deployments start the same queries with a processing-time trigger.

DRAIN = {"availableNow": True}
STREAM_AS_OF = datetime(2025, 6, 15, 0, 0, tzinfo=timezone.utc)


def ingest_telemetry_stream(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "ingest_stream", root)
    query = ingest_stream.start_ingest(open_lake(spark, root).stream("telemetry_messages"), f"{out}/tables",
                                       f"{out}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    return ingest_stream.landed_messages(spark, f"{out}/tables")


def maintain_current_state(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "current_state", root)
    lake, store = open_lake(spark, root), PublishedTables(spark, f"{out}/tables")
    state_stream.start_current_state(*[lake.stream(table) for table in EVENT_TABLES], store, f"{out}/checkpoint",
                                     trigger=DRAIN).awaitTermination()
    return state_stream.stored_state(store)


def fleet_size_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Adds the readings that are new since the last run to the stored daily summaries, and answers from those."""
    out = job_dir(spark, "fleet_size", root)
    store = PublishedTables(spark, f"{out}/tables")
    fleet_stream.start_fleet_summaries(open_lake(spark, root).stream("hauling_events"), store, f"{out}/checkpoint",
                                       trigger=DRAIN).awaitTermination()
    return fleet_stream.fleet_size_by_period(store)


def mirror_events_to_lake(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "mirror", root)
    lake = open_lake(spark, root)
    stores = {table: PublishedTables(spark, f"{out}/lake/{table}") for table in EVENT_TABLES}
    for table, store in stores.items():
        mirror_stream.start_mirror(lake.stream(table), store, table, f"{out}/checkpoint/{table}", trigger=DRAIN).awaitTermination()
    return mirror_stream.mirror_counts(stores)


def stream_trend(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "trend", root)
    lake = open_lake(spark, root)
    query = trend_stream.start_trend(lake.stream("hauling_events"), STREAM_AS_OF, f"{out}/trend",
                                     f"{out}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    return trend_stream.trend_so_far(lake.hauling, STREAM_AS_OF, f"{out}/trend")


def stream_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "rule_alerts", root)
    query = alert_stream.start_rule_alerts(open_lake(spark, root).stream("stockpile_events"), RULES_SINCE,
                                           f"{out}/alerts", f"{out}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def stream_duration_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "duration_alerts")
    lake = open_lake(spark, root)
    readings = alert_stream.duration_readings(lake.stream("hauling_events"), lake.stream("stockpile_events"),
                                              lake.stream("barge_loading_events"))
    query = alert_stream.start_duration_alerts(readings, f"{out}/alerts", f"{out}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def stream_starved_barges(spark: SparkSession, root: str) -> DataFrame:
    """Takes the readings that are new since the last run into the stored spells, and returns all spells."""
    out = job_dir(spark, "starved_barges", root)
    lake, store = open_lake(spark, root), PublishedTables(spark, f"{out}/tables")
    starving_stream.start_starved_spells(lake.stream("stockpile_events"), lake.stream("barge_loading_events"),
                                         lake.dim_stockpile, lake.dim_jetty, store, f"{out}/checkpoint",
                                         trigger=DRAIN).awaitTermination()
    return starving_stream.starved_spells(store)


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_stream.refresh_dashboard(open_lake(spark, root), REPLAY_AS_OF)


# ---- further questions of the operations team ----

def asset_counts(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return explore.asset_counts(lake.dim_truck, lake.dim_stockpile, lake.dim_barge, lake.dim_jetty, lake.dim_route)


def idle_trucks_now(spark: SparkSession, root: str) -> DataFrame:
    return explore.entities_in_status(open_lake(spark, root).hauling, "truck_id", "idle", REPLAY_AS_OF)


def waiting_barges_now(spark: SparkSession, root: str) -> DataFrame:
    return explore.entities_in_status(open_lake(spark, root).barge, "barge_id", "waiting", REPLAY_AS_OF)


def hottest_stockpile(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_stockpile(open_lake(spark, root).stockpile, REPLAY_AS_OF, "temperature_celsius")


def fullest_stockpile(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_stockpile(open_lake(spark, root).stockpile, REPLAY_AS_OF, "level_percentage")


def recent_hauling_events(spark: SparkSession, root: str) -> DataFrame:
    return explore.recent_events(open_lake(spark, root).hauling, REPLAY_AS_OF)


def tonnage_estimate_check(spark: SparkSession, root: str) -> DataFrame:
    return explore.tonnage_estimate_check(open_lake(spark, root).stockpile)


def barge_progress_named(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return analyses.barge_progress_named(lake.barge, lake.dim_barge, lake.dim_jetty, REPLAY_AS_OF)


def port_route_trucks(spark: SparkSession, root: str) -> DataFrame:
    return explore.port_route_trucks(open_lake(spark, root).hauling)


def fleet_register(spark: SparkSession, root: str) -> DataFrame:
    return explore.fleet_register(open_lake(spark, root).dim_truck)


def formatted_hauling_kpis(spark: SparkSession, root: str) -> DataFrame:
    kpis = reports.report_hauling_kpis(star.fact_hauling(open_lake(spark, root).hauling))
    return explore.formatted_kpis(kpis, tons=["total_tonnage", "avg_payload_per_trip"], fractions=["truck_utilization"])


def tile_total_tonnage_hour(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tile_total_tonnage(open_lake(spark, root).hauling, REPLAY_AS_OF, span=HOUR)


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Registers every stored table as a SQL view by name and lists them with their row counts."""
    return lake_ops.register_views(open_lake(spark, root), [*EVENT_TABLES, "telemetry_messages", "dim_truck",
                                                            "dim_route", "dim_stockpile", "dim_barge", "dim_jetty"])


def hauling_preview_sql(spark: SparkSession, root: str) -> DataFrame:
    """Ten newest hauling readings read through SQL over the registered view."""
    lake_ops.register_views(open_lake(spark, root), ["hauling_events"])
    return spark.sql(
        "SELECT * FROM hauling_events ORDER BY timestamp DESC, truck_id NULLS FIRST, latitude NULLS FIRST, "
        "longitude NULLS FIRST, speed_kmh NULLS FIRST, payload_ton NULLS FIRST, status NULLS FIRST, "
        "route NULLS FIRST, cycle_phase NULLS FIRST LIMIT 10")


def asset_lookup(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return requests.asset_lookup({kind: lake.table(f"dim_{kind}") for kind in requests.ASSETS})


def report_level_vs_temperature(spark: SparkSession, root: str) -> DataFrame:
    return requests.level_vs_temperature(open_lake(spark, root).stockpile)


def sliced_hauling_page(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return requests.hauling_page(lake.hauling, lake.dim_truck, lake.dim_route)


def sliced_shipping_kpis(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return requests.shipping_page(lake.barge, lake.dim_barge, lake.dim_jetty)


def standstill_causes(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return requests.standstill_causes(lake.hauling, lake.dim_route)


def shift_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return requests.shift_summary(lake.hauling, lake.stockpile, lake.barge)


def create_event_tables(spark: SparkSession, root: str) -> DataFrame:
    """Creates the three event tables in a database of their own, loads the landed rows the first time, and
    lists their columns."""
    return lake_ops.create_event_tables(open_lake(spark, root), PublishedTables(spark, job_dir(spark, "event_tables", root)))
