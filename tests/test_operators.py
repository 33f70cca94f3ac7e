"""Sequence and state operators against brute-force versions on small hand-built rows.

The Spark operators split each entity's history into time buckets and stitch the bucket edges; the
brute-force versions below sort each entity's whole history in Python.  Tiny buckets (one second) force
nearly every row onto a bucket edge.  Rows include ties on the timestamp, repeated rows and nulls.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from coalflow.operators.asof import as_of_lookup
from coalflow.operators.latest import latest_per_key
from coalflow.operators.runs import barge_loads, cycle_times, open_runs, state_runs
from coalflow.sources.tables import BARGE, HAULING, STOCKPILE

T0 = datetime(2025, 6, 1, 0, 0)
AS_OF = T0 + timedelta(hours=6)


def _null_low(v):
    return (0, "") if v is None else (1, v)


def _row_key(t):
    return tuple(str(x) if isinstance(x, dict) else _null_low(x) for x in t)


def _order_key(row, cols):
    return tuple(_null_low(row[c]) for c in cols)


def hauling_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        truck = rnd.choice(["T1", "T2", "T3"])
        ts = T0 + timedelta(seconds=rnd.choice([0, 5, 5, 30, 60, 61, 120, 300, 301]) * rnd.randint(0, 60))
        status = rnd.choice(["idle", "idle", "loaded", "unloaded", "empty", None, "IDLE"])
        phase = rnd.choice(["unloaded", "hauling", "idle", None])
        row = (truck, ts, rnd.choice([None, -2.5, -2.6]), 115.0, float(rnd.randint(0, 40)),
               rnd.choice([None, 30.0, 41.5]), status, rnd.choice(["R1", None]), phase)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # an exact repeat
    return rows


@pytest.fixture(scope="module")
def hauling(spark):
    return spark.createDataFrame(hauling_rows(7), HAULING)


def test_latest_per_key_matches_brute_force(spark, hauling):
    rows = [r.asDict() for r in hauling.collect()]
    order = ["timestamp", *[c for c in HAULING.fieldNames() if c not in ("truck_id", "timestamp")]]
    want = {}
    for r in rows:
        if r["timestamp"] > AS_OF:
            continue
        best = want.get(r["truck_id"])
        if best is None or _order_key(r, order) > _order_key(best, order):
            want[r["truck_id"]] = r
    got = {r["truck_id"]: r.asDict() for r in latest_per_key(hauling, "truck_id", AS_OF).collect()}
    assert got == want


def brute_runs(rows, key, value, order, as_of):
    out = []
    by_key = {}
    for r in rows:
        if r["timestamp"] <= as_of:
            by_key.setdefault(r[key], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: _order_key(r, order))
        runs = []
        for r in rs:
            if runs and runs[-1]["value"] == r[value]:
                runs[-1]["readings"] += 1
            else:
                runs.append({"value": r[value], "start": r["timestamp"], "readings": 1})
        for i, run in enumerate(runs):
            end = runs[i + 1]["start"] if i + 1 < len(runs) else as_of
            out.append((k, run["value"], run["start"], end, (end - run["start"]).total_seconds() / 60,
                        run["readings"], i + 1 == len(runs)))
    return sorted(out, key=_row_key)


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600])
def test_state_runs_match_brute_force(spark, hauling, bucket_seconds):
    order = ["timestamp", *[c for c in HAULING.fieldNames() if c not in ("truck_id", "timestamp")]]
    want = brute_runs([r.asDict() for r in hauling.collect()], "truck_id", "status", order, AS_OF)
    got = state_runs(hauling, "truck_id", "status", AS_OF, bucket_seconds=bucket_seconds).collect()
    got = sorted([tuple(r) for r in got], key=_row_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5:] == w[5:] and g[4] == pytest.approx(w[4])


def test_open_runs_are_the_last_runs(spark, hauling):
    every = state_runs(hauling, "truck_id", "status", AS_OF).where("is_open")
    fast = open_runs(hauling, "truck_id", "status", AS_OF)
    assert sorted(map(tuple, every.collect())) == sorted(map(tuple, fast.collect()))


def test_open_runs_on_real_tables(spark, sf001):
    from coalflow.sources.tables import Lake

    lake = Lake(spark, sf001)
    for df, key, value in [(lake.hauling, "truck_id", "status"), (lake.stockpile, "stockpile_id", "level_percentage"),
                           (lake.barge, "barge_id", "status")]:
        every = state_runs(df, key, value, "2025-06-14 18:00:00").where("is_open")
        fast = open_runs(df, key, value, "2025-06-14 18:00:00")
        assert every.exceptAll(fast).count() == 0 and fast.exceptAll(every).count() == 0


@pytest.mark.parametrize("bucket_seconds", [1, 3600])
def test_cycle_times_match_brute_force(spark, hauling, bucket_seconds):
    rows = [r.asDict() for r in hauling.collect()]
    stamps = {}
    for r in rows:
        if r["cycle_phase"] == "unloaded":
            stamps.setdefault(r["truck_id"], set()).add(r["timestamp"])
    want = {}
    for truck, ts_set in stamps.items():
        ordered = sorted(ts_set)
        for i, ts in enumerate(ordered):
            if i == 0:
                want[(truck, ts)] = None
            else:
                gap_us = (ts - ordered[i - 1]) // timedelta(microseconds=1)
                tenths = (gap_us * 10 * 2 + 60_000_000) // (60_000_000 * 2)
                want[(truck, ts)] = tenths / 10
    got = {(r.truck_id, r.timestamp): r.cycle_time_minutes
           for r in cycle_times(hauling, bucket_seconds=bucket_seconds).collect()}
    assert got == want


def barge_rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    t = T0
    for _ in range(300):
        t += timedelta(seconds=rnd.choice([0, 1, 30, 90]))
        status = rnd.choice(["waiting", "loading", "loading", "loaded", "departed", None, "Loading"])
        rows.append((rnd.choice(["B1", "B2"]), t, rnd.choice(["J1", None, "j1"]), rnd.choice([0.0, 800.0, 400.0]),
                     float(rnd.randint(0, 9000)), rnd.choice([9000.0, 0.0, None]), status, None))
    return rows


@pytest.mark.parametrize("bucket_seconds", [1, 3600])
def test_barge_loads_match_brute_force(spark, bucket_seconds):
    data = barge_rows(3)
    df = spark.createDataFrame(data, BARGE)
    order = ["timestamp", *[c for c in BARGE.fieldNames() if c not in ("barge_id", "timestamp")]]
    rows = [r.asDict() for r in df.collect() if r.status in ("waiting", "loading", "loaded", "departed")]
    want = []
    for barge in sorted({r["barge_id"] for r in rows}):
        rs = sorted([r for r in rows if r["barge_id"] == barge], key=lambda r: _order_key(r, order))
        loads = []
        for i, r in enumerate(rs):
            if i == 0 or (rs[i - 1]["status"] in ("loaded", "departed") and r["status"] in ("waiting", "loading")):
                loads.append([])
            loads[-1].append(r)
        for n, load in enumerate(loads, start=1):
            jetties = [r["jetty_id"] for r in load if r["jetty_id"] is not None]
            want.append((barge, n, load[0]["timestamp"], load[-1]["timestamp"], jetties[0] if jetties else None,
                         max((r["loaded_tonnage"] for r in load), default=None),
                         any(r["status"] in ("loaded", "departed") for r in load)))
    got = barge_loads(df, bucket_seconds=bucket_seconds).select(
        "barge_id", "load_no", "start_time", "end_time", "jetty_id", "peak_tonnage", "completed").collect()
    assert sorted(map(tuple, got), key=_row_key) == sorted(want, key=_row_key)


def test_as_of_lookup_matches_brute_force(spark):
    rnd = random.Random(11)
    stock = [("S1" if rnd.random() < 0.7 else "S2", T0 + timedelta(seconds=rnd.randint(0, 3000)),
              rnd.choice([None, 10.0, 20.0, 35.5]), None, None, None, None) for _ in range(200)]
    probes = [("B1", T0 + timedelta(seconds=rnd.randint(-100, 3200)), rnd.choice(["S1", "S2", None, "S9"]))
              for _ in range(150)]
    sdf = spark.createDataFrame(stock, STOCKPILE)
    pdf = spark.createDataFrame(probes, "barge_id string, timestamp timestamp, stockpile_id string")
    got = as_of_lookup(pdf, "stockpile_id", sdf, "stockpile_id", ["level_percentage"], bucket_seconds=60)
    got = sorted(((r.barge_id, r.timestamp, r.stockpile_id, r._found.asDict() if r._found else None)
                  for r in got.collect()), key=_row_key)
    order = ["timestamp", "level_percentage", "estimated_tonnage", "max_capacity_ton", "coal_quality",
             "temperature_celsius"]
    want = []
    for b, ts, key in probes:
        cands = [dict(zip(STOCKPILE.fieldNames(), s)) for s in stock if s[0] == key and s[1] <= ts]
        best = max(cands, key=lambda r: _order_key(r, order)) if cands else None
        want.append((b, ts, key, {"_at": best["timestamp"], "level_percentage": best["level_percentage"]} if best else None))
    assert got == sorted(want, key=_row_key)


def test_results_ignore_partitioning(spark, sf001):
    from coalflow.plans.explore import truck_tonnage
    from coalflow.sources.tables import Lake

    hauling = Lake(spark, sf001).hauling
    base = truck_tonnage(hauling, "2025-06-14 18:00:00")
    shuffled = truck_tonnage(hauling.repartition(7, F.rand(3)), "2025-06-14 18:00:00")
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
