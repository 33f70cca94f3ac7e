"""Star schema laws, calendar and shift rules, time-window boundaries and measure slicing."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from coalflow.functions.columns import shift_of
from coalflow.plans import explore, star
from coalflow.plans.measures import ALL_MEASURES
from coalflow.plans.slicing import StarTables, evaluate_measures
from coalflow.sources.tables import BARGE, DIM_JETTY, HAULING, STOCKPILE, Lake

AS_OF = datetime(2025, 6, 14, 18, 0)


def _odd(data_dir: str) -> str:
    root = os.path.join(data_dir, "odd")
    return root if os.path.isdir(root) else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")


def test_calendar(spark):
    cal = star.dim_date(spark, AS_OF)
    assert cal.count() == 730
    last = cal.where(F.col("full_date") == F.lit(date(2026, 12, 31))).first()
    assert (last.date_key, last.week_of_year, last.month_name, last.day_name) == (20261231, 53, "December", "Thursday")
    assert {r.shift_number for r in cal.select("shift_number").distinct().collect()} == {2}
    assert star.dim_date(spark, datetime(2025, 6, 14, 9)).select("shift_number").distinct().first()[0] == 1


def test_facts_keep_every_row(spark, data_dir):
    lake = Lake(spark, _odd(data_dir))
    for events, fact in [(lake.hauling, star.fact_hauling(lake.hauling)),
                         (lake.stockpile, star.fact_stockpile(lake.stockpile)),
                         (lake.barge, star.fact_barge_loading(lake.barge))]:
        assert fact.count() == events.count()
        assert fact.drop("date_key", "cycle_time_minutes").exceptAll(events).count() == 0


def test_shift_rule(spark):
    # Made-up instants around the shift edges.
    stamps = [datetime(2025, 6, 10, 2, 0), datetime(2025, 6, 10, 6, 0), datetime(2025, 6, 10, 17, 59, 59, 999999),
              datetime(2025, 6, 10, 18, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "timestamp timestamp")
    shift_date, shift = shift_of("timestamp")
    got = [(r.d, r.s) for r in df.select(shift_date.alias("d"), shift.alias("s")).collect()]
    assert got == [(date(2025, 6, 9), 2), (date(2025, 6, 10), 1), (date(2025, 6, 10), 1), (date(2025, 6, 10), 2)]


def test_window_edges_are_exclusive_then_inclusive(spark):
    # Made-up trips exactly at the window's two edges, one null payload and one repeat.
    rows = [("T1", datetime(2025, 6, 13, 18, 0), None, None, 0.0, 10.0, "unloaded", "R", "unloaded"),
            ("T1", AS_OF, None, None, 0.0, 20.0, "unloaded", "R", "unloaded"),
            ("T1", AS_OF, None, None, 0.0, 20.0, "unloaded", "R", "unloaded"),
            ("T2", datetime(2025, 6, 14, 12, 0), None, None, 0.0, None, "unloaded", "R", "unloaded"),
            ("T3", datetime(2025, 6, 14, 12, 0), None, None, 0.0, 5.0, "Unloaded", "R", "unloaded")]
    df = spark.createDataFrame(rows, HAULING)
    got = {r.truck_id: (r.total_tonnage, r.trip_count, r.avg_per_trip) for r in explore.truck_tonnage(df, AS_OF).collect()}
    assert got == {"T1": (40.0, 2, 20.0), "T2": (0.0, 1, 0.0)}


def test_distinct_truck_estimate_is_within_five_percent(spark, data_dir):
    from coalflow.plans.analyses import approx_distinct_trucks

    for table_set in ("sf0.1", "odd"):
        root = os.path.join(data_dir, table_set) if table_set != "odd" else _odd(data_dir)
        fact = star.with_date_key(Lake(spark, root).hauling)
        exact = fact.groupBy("date_key").agg(F.count_distinct("truck_id").alias("n"))
        joined = approx_distinct_trucks(fact).join(exact, on="date_key", how="full").collect()
        assert joined and all(abs(r.truck_estimate - r.n) <= 0.05 * r.n for r in joined)


def test_measures_add_up_and_slicers_stay_in_their_fact(spark, sf001):
    tables = StarTables.from_lake(Lake(spark, sf001), AS_OF)
    total = evaluate_measures(tables, ["total_tonnage", "total_trips", "avg_temperature"]).first()
    by_day = evaluate_measures(tables, ["total_tonnage", "total_trips"], by=["date_key"])
    sums = by_day.agg(F.sum("total_tonnage").alias("t"), F.sum("total_trips").alias("n")).first()
    assert abs(sums.t - total.total_tonnage) < 1e-6 and sums.n == total.total_trips
    sliced = evaluate_measures(tables, ["total_trips", "avg_temperature"], slicers={"route_category": ["Pit-to-ROM"]})
    row = sliced.first()
    assert row.total_trips < total.total_trips and row.avg_temperature == total.avg_temperature
    everything = evaluate_measures(tables, list(ALL_MEASURES), by=["full_date"])
    assert everything.columns == ["full_date", *ALL_MEASURES]


def test_a_measure_with_a_status_condition_ignores_the_status_slicer(spark):
    # Made-up readings: T1 delivers 30 t and hauls 31 t, T2 idles, and one delivery of 5 t has no truck id.
    day = datetime(2025, 6, 1)
    hauls = [("T1", "unloaded", 30.0), ("T1", "loaded", 31.0), ("T2", "idle", 0.0), (None, "unloaded", 5.0)]
    loads = [("B1", "JT-1", "loaded", 70.0), ("B1", "JT-1", "loading", 60.0), ("B2", "JT-2", "departed", 8.0)]
    dims = {"dim_jetty": spark.createDataFrame([("JT-1", "", "North", 1, 1.0), ("JT-2", "", "South", 1, 1.0)], DIM_JETTY)}
    tables = StarTables(
        star.fact_hauling(spark.createDataFrame([(t, day, None, None, 1.0, p, s, "R", s) for t, s, p in hauls], HAULING)),
        star.fact_stockpile(spark.createDataFrame([], STOCKPILE)),
        star.fact_barge_loading(spark.createDataFrame([(b, day, j, 900.0, t, 100.0, s, None) for b, j, s, t in loads], BARGE)), dims)
    names = ["truck_utilization", "total_tonnage", "active_trucks", "total_shipped", "loading_efficiency"]
    assert tuple(evaluate_measures(tables, names).first()) == (0.5, 35.0, 1, 78.0, 138 / 300)
    assert tuple(evaluate_measures(tables, names, slicers={"status": ["loaded"]}).first()) == (1.0, 35.0, 1, 78.0, 0.7)
    by_status = evaluate_measures(tables, ["total_tonnage", "truck_utilization"], by=["status"]).collect()
    assert {r.status: (r.total_tonnage, r.truck_utilization) for r in by_status} == {
        "unloaded": (35.0, 1.0), "loaded": (35.0, 1.0), "idle": (35.0, 1.0)}
    north = evaluate_measures(tables, ["total_shipped", "total_tonnage"], slicers={"location": ["North"]}).first()
    assert tuple(north) == (70.0, 35.0)
    with pytest.raises(ValueError, match="colour"):
        evaluate_measures(tables, names, slicers={"colour": ["red"]})
