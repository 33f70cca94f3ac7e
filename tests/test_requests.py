"""Look-ups and summaries on hand-written rows, and jobs over other table layouts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from coalflow import jobs
from coalflow.functions.columns import date_key, exact_sum
from coalflow.plans import analyses, quality, requests
from coalflow.session import run_dir
from coalflow.sources.tables import BARGE, DIM_JETTY, DIM_ROUTE, EVENT_TABLES, HAULING, STOCKPILE, Lake

DAY = datetime(2025, 6, 2)


def truck(name, minutes, status="idle", phase="idle", payload=0.0, route="A-B"):
    return (name, DAY + timedelta(minutes=minutes), 0.1, 0.1, 10.0, payload, status, route, phase)


def test_remaining_tons_need_both_tonnages(spark):
    rows = [("B1", DAY, "J", 100.0, 50.0, 150.0, "loading", None), ("B2", DAY, "J", 100.0, None, 150.0, "loading", None),
            ("B3", DAY, "J", 100.0, 50.0, None, "loading", None), ("B4", DAY, "J", 100.0, 200.0, 150.0, "loading", None)]
    barge = spark.createDataFrame(rows, BARGE)
    eta = {r.barge_id: r.derived_eta for r in quality.recompute_eta(barge).collect()}
    assert eta == {"B1": DAY + timedelta(hours=1), "B2": None, "B3": None, "B4": DAY}
    hours = {r.barge_id: r.hours_now for r in analyses.whatif_loading_rate(barge, DAY).collect()}
    assert hours == {"B1": 1.0, "B2": None, "B3": None, "B4": 0.0}


@pytest.mark.parametrize(("times", "want"), [((41.3, 41.3, 41.3), None), ((10.0, 20.0, 30.0), 1.0)])
def test_correlation_needs_variation(spark, times, want):
    routes = spark.createDataFrame([(i, f"R{i}", "a", "b", 5.0 * i, "c") for i in (1, 2, 3)], DIM_ROUTE)
    trips = spark.createDataFrame([(f"R{i}", t) for i, t in enumerate(times, 1)], "route string, cycle_time_minutes double")
    for row in analyses.distance_cycle_correlation(trips, routes).collect():
        assert row.pearson_r == (want if want is None else pytest.approx(want))


def test_a_huge_reading_is_summed(spark):
    readings = spark.createDataFrame([(1.5,), (1e21,), (None,)], "tons double")
    assert readings.agg(exact_sum("tons")).first()[0] == pytest.approx(1e21)


def test_standstill_hours(spark):
    rows = [truck("T", 0), truck("T", 0), truck("T", 20, "loaded", "queuing"), truck("T", 40, "loaded", "hauling"), truck("T", 350), truck("T", 365),
            truck("U", 0), truck("U", 31)]
    routes = spark.createDataFrame([(1, "A-B", "A", "B", 1.0, "x")], DIM_ROUTE)
    got = {(r.cause, r.destination): (r.readings, round(r.hours * 60), round(r.share, 3)) for r in
           requests.standstill_causes(spark.createDataFrame(rows, HAULING), routes).collect()}
    assert got == {("idle", "B"): (5, 35, 0.636), ("queuing", "B"): (1, 20, 0.364)}


def test_shift_summary_carries_stock_forward(spark):
    hauling = spark.createDataFrame([truck("T", 420, "unloaded", "unloaded", 30.0), truck("U", 425), truck("T", 1500, "unloaded", "unloaded", None)], HAULING)
    stockpile = spark.createDataFrame([("S", DAY + timedelta(hours=7), 20.0, 100.0, 500.0, "Q", 30.0)], STOCKPILE)
    barge = spark.createDataFrame([("B", DAY + timedelta(hours=19), "J", 1.0, 7.0, 9.0, "loaded", None)], BARGE)
    got = [tuple(r)[1:] for r in requests.shift_summary(hauling, stockpile, barge).orderBy("shift_date", "shift").collect()]
    assert got == [(1, 30.0, 30 / 15000, 0.5, None, 100.0, 1, 0), (2, None, None, 1.0, 7.0, 100.0, 1, 0)]


def test_a_reading_with_a_wrong_date_adds_one_shift(spark):
    hauling = spark.createDataFrame([truck("T", 420)], HAULING)
    stockpile = spark.createDataFrame([("S", day, 20.0, 100.0, 500.0, "Q", 30.0) for day in (DAY + timedelta(hours=7), datetime(9999, 6, 1, 7))], STOCKPILE)
    got = requests.shift_summary(hauling, stockpile, spark.createDataFrame([], BARGE)).orderBy("shift_date").collect()
    assert [(r.shift_date.year, r.stock_on_hand) for r in got] == [(DAY.year, 100.0), (9999, 100.0)]


def test_status_slicer_reaches_only_some_cards(spark):
    jetties = spark.createDataFrame([("J", "Jetty", "North Port", 1, 1.0), ("K", "Other", "South Port", 1, 1.0)], DIM_JETTY)
    rows = [("B", DAY, "J", 100.0, 5.0, 9.0, "loading", None), ("B", DAY, "J", 0.0, 9.0, 9.0, "loaded", None),
            ("C", DAY, "K", 0.0, 9.0, 9.0, "loaded", None), ("D", DAY, "J", 0.0, 0.0, 9.0, "waiting", DAY + timedelta(hours=2))]
    barges = spark.createDataFrame([], "barge_id string, barge_name string")
    shown = requests.shipping_page(spark.createDataFrame(rows, BARGE), barges, jetties).first()
    assert tuple(shown) == (9.0, 1, 100.0, None)
    both = requests.shipping_page(spark.createDataFrame(rows, BARGE), barges, jetties, statuses=()).first()
    assert tuple(both) == (9.0, 1, 100.0, 2.0)


def test_asset_lookup_ignores_case(spark, sf0001):
    masters = {kind: Lake(spark, sf0001).table(f"dim_{kind}") for kind in requests.ASSETS}
    every = requests.asset_lookup(masters)
    assert every.count() == sum(m.count() for m in masters.values())
    found = requests.asset_lookup(masters, ["stockpile", "jetty"], "NORTH port").collect()
    assert found and all("north port" in " ".join(str(v) for v in r).lower() for r in found)


@pytest.fixture(scope="module")
def by_day(spark, sf0001):
    """The tables as folders of files, the event tables partitioned by day."""
    out, lake = run_dir(spark, "by-day"), Lake(spark, sf0001)
    for name in EVENT_TABLES:
        lake.table(name).withColumn("date_key", date_key("timestamp")).write.partitionBy("date_key").parquet(f"{out}/{name}.parquet")
    for name in ("telemetry_messages", "dim_truck", "dim_route", "dim_stockpile", "dim_barge", "dim_jetty"):
        lake.table(name).repartition(2).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", [
    "build_fact_hauling", "date_rollup", "report_hauling_kpis", "curated_hauling_view", "hauling_measures_by_day", "create_event_tables",
    "stream_trend", "stream_rule_alerts", "ingest_telemetry_stream", "mirror_events_to_lake", "maintain_current_state",
])
def test_layout_does_not_matter_and_jobs_can_run_again(spark, sf0001, by_day, name):
    job = getattr(jobs, name)
    one = job(spark, sf0001)
    rows = sorted(map(str, one.collect()))
    assert rows and sorted(map(str, job(spark, by_day).select(one.columns).collect())) == rows
    assert sorted(map(str, job(spark, by_day).select(one.columns).collect())) == rows


def test_reports_of_jobs_are_written(spark, sf0001):
    jobs.apply_retention(spark, sf0001)
    from coalflow.session import job_dir

    removed = spark.read.parquet(os.path.join(job_dir(spark, "retention", sf0001), "removed_rows"))
    assert {r.table_name for r in removed.collect()} == set(EVENT_TABLES)
