"""Incidents and haul cycles on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from coalflow.plans.episodes import alert_incidents, haul_cycles
from coalflow.sources.tables import BARGE, HAULING, STOCKPILE

T0 = datetime(2025, 6, 1, 8)


def test_incidents_end_after_quiet_time(spark):
    # Level by minute: exactly an hour between alerts keeps an incident open, a minute more ends it.
    levels = {0: 45.0, 60: 29.0, 60.5: 60.0, 121: 40.0, 121.5: 41.0, 500: 95.0}
    rows = [("S", T0 + timedelta(minutes=m), level, None, None, None, None) for m, level in levels.items()] * 2
    got = alert_incidents(spark.createDataFrame(rows, STOCKPILE), spark.createDataFrame([], BARGE), T0 + timedelta(minutes=560)).collect()
    minute = {r: (r.start_time - T0).total_seconds() / 60 for r in got}
    assert sorted((r.rule, minute[r], r.readings, r.worst_value, r.severity, r.is_open) for r in got) == [
        ("LOW_LEVEL", 0, 2, 29.0, "CRITICAL", False), ("LOW_LEVEL", 121, 2, 40.0, "WARNING", False), ("OVERFILL", 500, 1, 95.0, "CRITICAL", True)]


@pytest.mark.parametrize("bucket_seconds", [60, 420, 86_400])
def test_cycles_do_not_depend_on_buckets(spark, bucket_seconds):
    steps = [(0, "Loading ", 0, "A"), (10, "hauling", 30, "A"), (30, "unloading", 30, "A"), (32, "unloaded", None, "A"), (33, "unloaded", 30, None),
             (33, "unloaded", 29, "Z"), (35, "flying", 0, "A"), (40, "returning", 0, "A"), (80, "idle", 0, "A"), (90, "idle", 0, "A")]
    rows = [("T", T0 + timedelta(minutes=m), None, None, 1.0, None if tons is None else float(tons), "x", route, phase) for m, phase, tons, route in steps]
    got = haul_cycles(spark.createDataFrame(rows + rows[:4], HAULING), bucket_seconds=bucket_seconds).orderBy("cycle_no").collect()
    first, second = [tuple(r)[4:] for r in got]
    # Route, tons, then minutes loading, hauling, queuing, unloading, returning and idle.
    assert first == ("A", 30.0, 10.0, 20.0, 0.0, 10.0, 0.0, 0.0, True)
    assert second == (None, None, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0, False)  # 40 minutes of silence don't count
