"""Documented spellings, unknown ids and repeated rows, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from coalflow.plans.conform import conform_events
from coalflow.session import run_dir
from coalflow.sources.tables import SCHEMAS, Lake

T0, T1 = datetime(2025, 6, 1, 23, 59), datetime(2025, 6, 2)


def haul(truck, time=T0, status="loaded", route="Pit A - ROM", phase="hauling", payload=10.0):
    return truck, time, None, None, 20.0, payload, status, route, phase


TABLES = {
    "dim_truck": [(t, "", "", 1.0, "", None) for t in ("HT-1", "ht-2", "HT-2", "HT 3")],
    "dim_route": [(1, "Pit A - ROM", "", "", 1.0, ""), (2, "Pit B–Port", "", "", 1.0, "")],
    "dim_stockpile": [("SP-A", "", "", 1.0, "")],
    "dim_barge": [("BG-1", "", "", 1.0, "")],
    "dim_jetty": [("JT-1", "", "", 1, 1.0)],
    "hauling_events": [
        haul("HT-1"), haul("HT-1"), haul(" ht-1 "), haul("HT–1", route="pit a–rom"),  # one reading, four ways
        haul("HT-1", payload=11.0, route="PIT B - PORT"),
        haul("ht-2", T1), haul("HT-2", T1), haul("Ht-2", T1),  # both spellings documented: the third takes the smaller
        haul("ht3", T1, "LOADED ", "Pit C", "flying"), haul("HT-9"), haul("HT-9"), haul("", T1), haul(None, T1),
    ],
    "stockpile_events": [("sp–a", T0, 1.0, None, None, None, None), ("SP-A", T0, 1.0, None, None, None, None)],
    "barge_loading_events": [("BG-1", T0, "jt-1", 1.0, 1.0, 1.0, "Waiting ", None), ("BG-1", T1, "JT-7", 1.0, 1.0, 1.0, None, None)],
}


@pytest.fixture(scope="module")
def conformed(spark):
    root, out = run_dir(spark, "odd-spellings"), run_dir(spark, "conformed-test")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}")
    return {(r.table_name, r.column_name, r.value): r.row_count for r in conform_events(Lake(spark, root, suffix=""), out).collect()}, out


def test_values_are_the_documented_ones(conformed):
    counts, _ = conformed
    hauling, barge = "hauling_events", "barge_loading_events"
    assert counts == {
        (hauling, "truck_id", "HT-1"): 2, (hauling, "truck_id", "ht-2"): 1, (hauling, "truck_id", "HT-2"): 1, (hauling, "truck_id", "HT 3"): 1,
        (hauling, "route", "Pit A - ROM"): 3, (hauling, "route", "Pit B–Port"): 1, (hauling, "route", None): 1,
        (hauling, "status", "loaded"): 5, (hauling, "cycle_phase", "hauling"): 4, (hauling, "cycle_phase", None): 1,
        ("stockpile_events", "stockpile_id", "SP-A"): 1,
        (barge, "barge_id", "BG-1"): 2, (barge, "jetty_id", "JT-1"): 1, (barge, "jetty_id", None): 1,
        (barge, "status", "waiting"): 1, (barge, "status", None): 1,
    }


def test_rows_with_unknown_ids_are_kept_apart_unchanged(spark, conformed):
    apart = spark.read.parquet(f"{conformed[1]}/unknown_ids/hauling_events").collect()
    assert sorted(map(tuple, apart), key=str) == sorted([haul("HT-9"), haul("HT-9"), haul("", T1), haul(None, T1)], key=str)
    assert spark.read.parquet(f"{conformed[1]}/hauling_events").where("date_key = 20250602").count() == 3
