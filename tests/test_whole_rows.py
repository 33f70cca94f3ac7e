"""Counts of whole rows send the rows on as they are read, rather than gather nearly all of them first."""

from __future__ import annotations

from datetime import datetime

import pytest

from coalflow.plans.quality import _repeated_rows
from coalflow.sources.lake import mirror_lag
from coalflow.sources.tables import HAULING

NOON = datetime(2025, 6, 1, 12)


@pytest.fixture()
def hauling(spark):
    # Made-up readings: one comes three times, once with a zero of the other sign; one has no values.
    rows = [("T1", NOON, lat, 1.0, 2.0, 3.0, "idle", "R", "idle") for lat in (0.0, 0.0, -0.0, 5.0)]
    return spark.createDataFrame([*rows, ("T2", NOON, *[None] * 7)], HAULING)


def first_step(df):
    """The part of the plan before its first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_repeated_rows(hauling):
    found = _repeated_rows("hauling_events", hauling)
    assert "Aggregate" not in first_step(found)
    assert [r.failing_rows for r in found.collect()] == [2]


def test_mirror_lag(hauling):
    found = mirror_lag(hauling, hauling.where("latitude = 5").unionByName(hauling.limit(1)), NOON)
    assert "Aggregate" not in first_step(found)
    assert [tuple(r) for r in found.collect()] == [(5, 2, 3, 40.0, 0)]
    assert [tuple(r) for r in mirror_lag(hauling.limit(0), hauling.limit(0), NOON).collect()] == [(0, 0, 0, 100.0, None)]
