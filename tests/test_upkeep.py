"""Facts kept up to date from messages equal facts built anew, and readers see whole changes only."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from coalflow.plans import upkeep
from coalflow.plans.star import fact_hauling
from coalflow.session import run_dir
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import MESSAGES, SCHEMAS, STREAM_TABLE, Lake

T0 = datetime(2025, 6, 1, 12)


def same_rows(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def trips(hours: list[float], truck: str = "HT-1", phase: str = "unloaded"):
    """Made-up readings at these hours after noon of the first day."""
    return [(truck, T0 + timedelta(hours=h), None, None, 10.0, 30.0, "unloaded", "R", phase) for h in hours]


@pytest.fixture()
def landed(spark):
    """A lake with three trips: at noon, and 20 and 70 hours later."""
    root = run_dir(spark, "upkeep-lake")
    for table in STREAM_TABLE.values():
        rows = trips([0, 20, 70]) + trips([1, 30], phase="hauling") if table == "hauling_events" else []
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{root}/{table}")
    return Lake(spark, root, suffix="")


def test_bad_messages_are_set_aside_once(spark, landed):
    store = PublishedTables(spark, run_dir(spark, "facts-bad"))
    messages = spark.createDataFrame([(1, "hauling", 0, T0, "{"), (2, "hauling", 0, T0, None)], MESSAGES)
    for _ in range(2):
        upkeep.take_in_messages(store, landed, messages)
    kept = store.read(store.tables()["quarantine"], "message_id long, reason string").collect()
    assert sorted(map(tuple, kept)) == [(1, "malformed JSON"), (2, "empty body")]
