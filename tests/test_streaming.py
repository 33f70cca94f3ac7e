"""Streaming jobs equal their batch counterparts, across micro-batches, stops and restarts.

Each test lays the source rows into a watched folder a few files at a time, drains the stream, adds more
files, restarts the stream from the same checkpoint and drains again.
"""

from __future__ import annotations

import pickle
import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coalflow import jobs
from coalflow.functions.columns import date_key
from coalflow.operators.latest import latest_per_key
from coalflow.session import run_dir
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import BARGE, EVENT_TABLES, HAULING, STOCKPILE, Lake
from coalflow.streaming import alerts as alert_stream
from coalflow.streaming import fleet, ingest, mirror, state, trend

DRAIN = {"availableNow": True}


@pytest.fixture()
def work(spark):
    return run_dir(spark, "stream-test")


def _parts(df, column, pieces):
    """Split a table into ``pieces`` consecutive slices of ``column``'s values (as they would arrive)."""
    key = F.unix_micros(column) if dict(df.dtypes)[column] == "timestamp" else F.col(column)
    keyed = df.withColumn("_k", key)
    bounds = keyed.approxQuantile("_k", [i / pieces for i in range(1, pieces)], 0.0)
    out, low = [], None
    for high in bounds + [None]:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("_k") > low)
        if high is not None:
            cond = cond & (F.col("_k") <= high)
        out.append(keyed.where(cond).drop("_k"))
        low = high
    return out


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_lands_each_message_once(spark, sf001, work):
    messages = Lake(spark, sf001).messages
    src = Lake(spark, f"{work}/src", suffix="")
    parts = _parts(messages, "message_id", 3)
    for p in parts[:2]:
        _land(p, src.path("telemetry_messages"))
    ingest.start_ingest(src.stream("telemetry_messages"), f"{work}/out", f"{work}/ck", DRAIN).awaitTermination()
    _land(parts[2], src.path("telemetry_messages"))
    ingest.start_ingest(src.stream("telemetry_messages"), f"{work}/out", f"{work}/ck", DRAIN).awaitTermination()
    landed = ingest.landed_messages(spark, f"{work}/out")
    batch = jobs.ingest_telemetry_batch(spark, sf001).where("is_valid").drop("is_valid")
    assert landed.count() == landed.select("message_id").distinct().count()
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
    good = spark.read.parquet(f"{work}/out/hauling_events").drop("batch_id")
    assert good.count() == batch.where("stream = 'hauling'").count()


def test_current_state_equals_latest_rows(spark, sf001, work):
    lake = Lake(spark, sf001)
    src = Lake(spark, f"{work}/src", suffix="")
    halves = {t: _parts(lake.table(t), "timestamp", 2) for t in EVENT_TABLES}
    for t in EVENT_TABLES:
        _land(halves[t][1], src.path(t))  # the later half first: the earlier rows then arrive late
    streams = [src.stream(t) for t in EVENT_TABLES]
    store = PublishedTables(spark, f"{work}/state")
    state.start_current_state(*streams, store, f"{work}/ck", DRAIN).awaitTermination()
    held = state.stored_state(store)  # this reader keeps the table as it was
    first = held.collect()
    for t in EVENT_TABLES:
        _land(halves[t][0], src.path(t))
    streams = [src.stream(t) for t in EVENT_TABLES]
    state.start_current_state(*streams, store, f"{work}/ck", DRAIN).awaitTermination()
    assert sorted(held.collect()) == sorted(first)
    got = state.stored_state(store)
    want = state.current_state(lake.hauling, lake.stockpile, lake.barge)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    trucks = latest_per_key(lake.hauling, "truck_id").select(
        F.col("truck_id").alias("entity_id"), "timestamp", "status", F.col("payload_ton").alias("value"))
    assert got.where("entity_type = 'truck'").drop("entity_type").exceptAll(trucks).count() == 0


def test_state_buckets_change_only_with_newer_readings(spark, work):
    # Made-up readings of 40 trucks; then one newer reading, and older and repeated ones.
    t0 = datetime(2025, 6, 1)
    def readings(rows):
        hauling = spark.createDataFrame([(truck, time, None, None, 1.0, 2.0, "idle", "R", "idle") for truck, time in rows], HAULING)
        return state._all_readings(hauling, spark.createDataFrame([], STOCKPILE), spark.createDataFrame([], BARGE))

    store = PublishedTables(spark, f"{work}/state")
    state.upsert_state(store, readings([(f"T{i}", t0) for i in range(40)]))
    before = store.tables()[state.STATE]
    state.upsert_state(store, readings([("T1", t0), ("T2", t0 - timedelta(days=1))]))
    assert store.version() == 1
    state.upsert_state(store, readings([("T1", t0 + timedelta(days=1)), ("T2", t0)]))
    after = store.tables()[state.STATE]
    assert len([part for part in after if after[part] != before.get(part)]) == 1
    assert {r.entity_id: r.timestamp for r in state.stored_state(store).collect()} == {
        f"T{i}": t0 + timedelta(days=i == 1) for i in range(40)}


def test_fleet_summaries_count_each_truck_once_a_period(spark, work):
    # Made-up readings: a Sunday, a Monday and the next month; T1 comes every day, and 500 trucks on the Monday.
    days = [datetime(2025, 6, 29, 23), datetime(2025, 6, 30), datetime(2025, 7, 1, 5)]
    rows = [("T1", day) for day in days] + [("t1", days[0])] + [(f"M{i}", days[1]) for i in range(500)]
    src = Lake(spark, f"{work}/src", suffix="")
    store = PublishedTables(spark, f"{work}/tables")

    def take(part):
        _land(spark.createDataFrame([(t, day, None, None, 1.0, 2.0, "idle", "R", "idle") for t, day in part], HAULING), src.path("hauling_events"))
        fleet.start_fleet_summaries(src.stream("hauling_events"), store, f"{work}/ck", DRAIN).awaitTermination()

    take(rows[:300])
    sunday = store.tables()[fleet.SUMMARIES]["20250629"]
    take(rows[300:] + rows[4:100])
    assert store.tables()[fleet.SUMMARIES]["20250629"] == sunday
    got = {(r.period, str(r.period_start)): r.truck_estimate for r in fleet.fleet_size_by_period(store).collect()}
    want = {("day", "2025-06-29"): 2, ("day", "2025-06-30"): 501, ("day", "2025-07-01"): 1, ("week", "2025-06-23"): 2,
            ("week", "2025-06-30"): 501, ("month", "2025-06-01"): 502, ("month", "2025-07-01"): 1}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_mirror_copies_every_row_once(spark, sf001, work):
    lake = Lake(spark, sf001)
    src, store, table = Lake(spark, f"{work}/src", suffix=""), PublishedTables(spark, f"{work}/lake"), "barge_loading_events"
    for part in _parts(lake.barge, "timestamp", 2):
        _land(part, src.path(table))
        mirror.start_mirror(src.stream(table), store, table, f"{work}/ck", DRAIN).awaitTermination()
    copied = mirror.mirrored(store, table).drop("date_key")
    assert copied.exceptAll(lake.barge).count() == 0 and lake.barge.exceptAll(copied).count() == 0
    # A batch replayed after a restart is not added again.
    version = store.version()
    store.publish(added={table: {"20250601": ["nowhere"]}}, batch=(table, 1))
    assert store.version() == version


def test_merging_files_leaves_rows_and_readers_alone(spark, sf001, work, monkeypatch):
    table, barge = "barge_loading_events", Lake(spark, sf001).barge.withColumn("date_key", date_key("timestamp"))
    store = PublishedTables(spark, f"{work}/lake")
    for part in [*_parts(barge, "timestamp", 3), barge]:  # every row twice
        store.publish(added={table: store.write(part, "date_key")})
    reader = mirror.mirrored(store, table)
    want = barge.unionByName(barge)
    with monkeypatch.context() as broken:
        broken.setattr(store, "publish", lambda **_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            mirror.merge_small_files({table: store})
    for rows in (reader, mirror.mirrored(store, table)):
        assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
    report = mirror.merge_small_files({table: store}).collect()
    assert all(r.files_after == 1 < r.files_before for r in report) and sum(r.row_count for r in report) == want.count()
    version = store.version()
    assert all(r.files_before == r.files_after == 1 for r in mirror.merge_small_files({table: store}).collect())
    assert store.version() == version
    for rows in (reader, mirror.mirrored(store, table)):
        assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()


def test_merged_files_have_the_size_asked_for(spark, work):
    store, schema = PublishedTables(spark, f"{work}/sizes"), "day int, text string"
    rows = spark.range(40_000).selectExpr("cast(id % 2 as int) day", "sha2(cast(id as string), 512) text").repartition(8)
    for _ in range(3):
        store.publish(added={"t": store.write(rows.where("day = 0 or text < '4'"), "day")})
    store.merge_small_files("t", schema, "day", least=2 * 10**6, best=2_300_000)
    sizes = {part: sorted(held.values()) for part, held in store.files(store.tables()["t"]).items()}
    assert len(sizes["1"]) == 1 and len(sizes["0"]) > 1 and all(1.5e6 < size < 3.2e6 for size in sizes["0"])


def test_trend_stream_equals_batch(spark, sf001, work):
    lake = Lake(spark, sf001)
    as_of = datetime(2025, 6, 15)
    trend.start_trend(lake.stream("hauling_events"), as_of, f"{work}/trend", f"{work}/ck", DRAIN).awaitTermination()
    got = trend.trend_so_far(lake.hauling, as_of, f"{work}/trend")
    want = trend.minute_trend(lake.hauling, as_of)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rule_alerts_stream_equals_batch(spark, sf001, work):
    lake = Lake(spark, sf001)
    since = datetime(2025, 6, 1)
    alert_stream.start_rule_alerts(lake.stream("stockpile_events"), since, f"{work}/alerts", f"{work}/ck",
                                   DRAIN).awaitTermination()
    got = spark.read.parquet(f"{work}/alerts")
    want = alert_stream.rule_alerts(lake.stockpile, since)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_duration_alerts_fire_once_per_run(spark, work):
    # Made-up readings: truck T1 idles from 00:00 to 00:45, then hauls; truck T2 idles only 20 minutes.
    t0 = datetime(2025, 6, 1)
    rows = []
    for minute in range(0, 120, 5):
        rows.append(("T1", t0 + timedelta(minutes=minute), None, None, 10.0, 0.0,
                     "idle" if minute < 45 else "loaded", "R", "idle"))
        rows.append(("T2", t0 + timedelta(minutes=minute), None, None, 10.0, 0.0,
                     "idle" if 30 <= minute < 50 else "loaded", "R", "idle"))
    hauling = spark.createDataFrame(rows, HAULING)
    src = Lake(spark, f"{work}/src", suffix="")
    for part in _parts(hauling, "timestamp", 3):
        _land(part, src.path("hauling_events"))
    _land(spark.createDataFrame([], STOCKPILE), src.path("stockpile_events"))
    _land(spark.createDataFrame([], BARGE), src.path("barge_loading_events"))
    readings = alert_stream.duration_readings(src.stream("hauling_events"), src.stream("stockpile_events"),
                                              src.stream("barge_loading_events"))
    alert_stream.start_duration_alerts(readings, f"{work}/alerts", f"{work}/ck", DRAIN).awaitTermination()
    got = spark.read.parquet(f"{work}/alerts").collect()
    assert [(r.rule, r.entity_id, r.run_start) for r in got] == [("IDLE_TRUCK", "T1", t0)]


def test_duration_alerts_follow_a_run_across_a_restart(spark, work):
    # Made-up readings: T1 idles from 00:00 until 03:00 the next day; the first rows to land are only 20 minutes of it.
    t0 = datetime(2025, 6, 1)
    src = Lake(spark, f"{work}/src", suffix="")
    _land(spark.createDataFrame([], STOCKPILE), src.path("stockpile_events"))
    _land(spark.createDataFrame([], BARGE), src.path("barge_loading_events"))

    def take(minutes):
        rows = [("T1", t0 + timedelta(minutes=m), None, None, 0.0, 0.0, "idle" if m < 1620 else "loaded", "R", "idle") for m in minutes]
        _land(spark.createDataFrame(rows, HAULING), src.path("hauling_events"))
        readings = alert_stream.duration_readings(*[src.stream(table) for table in EVENT_TABLES])
        alert_stream.start_duration_alerts(readings, f"{work}/alerts", f"{work}/ck", DRAIN).awaitTermination()
        return [(r.entity_id, r.run_start) for r in spark.read.parquet(f"{work}/alerts").collect()]

    assert take(range(0, 21, 5)) == []
    assert take(range(1700, 21, -5)) == [("T1", t0)]
    assert take(range(1705, 1800, 5)) == [("T1", t0)]


class HeldState:
    """State of one entity in memory; ``stored`` counts the bytes written to it."""

    def __init__(self):
        self.value, self.held, self.stored = None, {}, 0

    def getValueState(self, *_):
        return HeldState()

    def getMapState(self, *_):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def keys(self):
        return iter(list(self.held))

    def getValue(self, key):
        return self.held.get(key)

    def updateValue(self, key, value):
        self.held[key] = value
        self.stored += len(pickle.dumps(value))

    def removeKey(self, key):
        del self.held[key]

    def listTimers(self):
        return []

    def registerTimer(self, _):
        pass


def test_duration_alerts_store_an_unsorted_history_once(monkeypatch):
    # Made-up readings of a stockpile, shuffled: its level stays for 50 readings, over 8 hours, then for 20, over 3.
    monkeypatch.setattr(alert_stream, "ROWS_AT_ONCE", 200, raising=False)
    stored = []
    for repeats in (10, 40):  # the same time with more readings
        times = [(n, datetime(2025, 6, 1) + timedelta(minutes=10 * n)) for n in range(700) for _ in range(repeats)]
        random.Random(5).shuffle(times)
        rows = pd.DataFrame({"timestamp": [time for _, time in times], "tie": "{}", "value": [str(n // 70 * 2 + (n % 70 >= 50)) for n, _ in times]})
        state_held, follower = HeldState(), alert_stream.RunFollower()
        follower.init(state_held)
        clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
        first = list(follower.handleInputRows(("stockpile", "SP-1"), (rows[i:i + 100] for i in range(0, len(rows), 100)), clock))
        stored.append(state_held.stored)
        late = SimpleNamespace(getCurrentWatermarkInMs=lambda: 1_748_736_000_000 + 600_000 * 700)  # 700 readings after 2025-06-01
        got = pd.concat([*first, *follower.handleExpiredTimer(("stockpile", "SP-1"), late, None)])
        want = [datetime(2025, 6, 1) + timedelta(minutes=700 * run) for run in range(10)]
        assert [time.to_pydatetime().replace(tzinfo=None) for time in got["run_start"]] == want
        assert (got["minutes"] == 370).all() and not state_held.held
    assert stored[1] < 5 * stored[0]


def test_state_compares_only_the_newest_readings_in_full(spark, work, monkeypatch):
    # Made-up readings of one truck: the newest time comes twice, and the greater speed counts.
    t0, seen = datetime(2025, 6, 1), []
    monkeypatch.setattr(state, "small", lambda df: seen.append(df) or df)
    rows = [("T1", t0 + timedelta(hours=hour), None, None, speed, speed, "idle", "R", "idle") for hour, speed in ((0, 9.0), (1, 2.0), (1, 3.0))]
    readings = state._all_readings(*[spark.createDataFrame(part, schema) for part, schema in ((rows, HAULING), ([], STOCKPILE), ([], BARGE))])
    store = PublishedTables(spark, f"{work}/state")
    state.upsert_state(store, readings)
    assert [(r.entity_id, r.value) for r in state.stored_state(store).collect()] == [("T1", 3.0)]
    assert "SortAggregate" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_each_merged_file_has_its_own_task(spark, work):
    store = PublishedTables(spark, f"{work}/days")
    rows = spark.range(3000).selectExpr("cast(id % 30 as int) day", "id")
    for _ in range(2):
        store.publish(added={"t": store.write(rows, "day")})
    store.merge_small_files("t", "day int, id long", "day")
    # The number in a file's name is that of the task's partition.
    tasks = [place.rsplit("/", 1)[1].split("-")[1] for held in store.files(store.tables()["t"]).values() for place in held]
    assert len(tasks) == len(set(tasks)) == 30
