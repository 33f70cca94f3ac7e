"""Live alerts from the event streams.

Threshold rules are stateless: every stockpile reading newer than the rule's activation is tested as it
arrives, and matches are appended to an alerts table by the exactly-once file sink.

Duration rules (a truck idle for over 30 minutes, a level sensor stuck for over 6 hours, a barge waiting
for over 4 hours) need each entity's readings in time order, which a stream does not deliver.  A stateful
processor per entity keeps readings by the day until the watermark has passed them, and extends the entity's
current run day by day; it fires once per run, when a later reading, the next run's start, or the watermark
(through a timer) shows the run has lasted longer than the limit.  The buffer holds only the
readings within the watermark delay, so state stays small however long the history.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from coalflow.functions.clock import ts_lit
from coalflow.functions.columns import MICROS_PER_HOUR, MICROS_PER_MINUTE
from coalflow.plans.alerts import evaluate_rules, stockpile_rules

STREAM_WATERMARK = "10 minutes"


def rule_alerts(stockpile: DataFrame, since: datetime | str) -> DataFrame:
    """Threshold alerts on every stockpile reading newer than ``since``: one row per matching rule.

    The rules are those of the batch alerts (:func:`coalflow.plans.alerts.stockpile_rules`), evaluated per
    reading with no state.  Columns: rule, entity_id, timestamp, value, severity.
    """
    rows = stockpile.where(F.col("timestamp") > ts_lit(since))
    return evaluate_rules(rows, stockpile_rules()).select("rule", "entity_id", "timestamp", "value", "severity")


def start_rule_alerts(stockpile: DataFrame, since: datetime | str, table_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    return (rule_alerts(stockpile, since).writeStream.format("parquet").option("path", table_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start())


# Duration rules: entity type -> (rule name, value that counts, limit in microseconds).
# A value of None means any non-null value (a stuck sensor repeats whatever level it shows).
DURATION_RULES = {
    "truck": ("IDLE_TRUCK", "idle", 30 * 60 * 1_000_000),
    "stockpile": ("STUCK_SENSOR", None, 6 * 3600 * 1_000_000),
    "barge": ("BARGE_WAIT", "waiting", 4 * 3600 * 1_000_000),
}

OUTPUT_SCHEMA = ("rule string, entity_type string, entity_id string, run_start timestamp, detected_at timestamp, "
                 "minutes double")
RUN_SCHEMA = "value string, start long, fired boolean"
# Waiting readings lie in pieces, by the day they were taken on, their earliest time and a number.
PIECE_KEY = "day long, first long, number long"
PIECE_SCHEMA = "readings binary"
DAY = 24 * MICROS_PER_HOUR
# Arriving readings of one entity that are held before they are stored.
ROWS_AT_ONCE = 100_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def duration_readings(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    """The readings the duration rules follow, in one layout: the followed value as text and a tie-breaker."""
    def one(df: DataFrame, kind: str, key: str, value: str) -> DataFrame:
        rest = [c for c in df.columns if c not in (key, "timestamp")]
        return df.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id"), "timestamp",
                         F.col(value).cast("string").alias("value"),
                         F.to_json(F.struct(*[F.col(c) for c in rest])).alias("tie"))
    return (one(hauling, "truck", "truck_id", "status")
            .unionByName(one(stockpile, "stockpile", "stockpile_id", "level_percentage"))
            .unionByName(one(barge, "barge", "barge_id", "status")))


def packed(readings: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, readings.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(readings)
    return sink.getvalue().to_pybytes()


class RunFollower(StatefulProcessor):
    """Follows one entity's current run.

    Readings wait in pieces until the watermark has passed them.  A piece is written once and read once however many
    follow it, and days are taken one at a time, so a long history that arrives at once is never held as a whole.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", RUN_SCHEMA)
        self.waiting = handle.getMapState("waiting", PIECE_KEY, PIECE_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        places, fresh, count = [tuple(place) for place in self.waiting.keys()], [], 0
        for pdf in rows:
            fresh.append(pa.table({
                "ts": pdf["timestamp"].astype("datetime64[us]").astype("int64").to_numpy(),
                "tie": pa.array(pdf["tie"].fillna(""), pa.string()), "value": pa.array(pdf["value"], pa.string(), from_pandas=True)}))
            count += len(pdf)
            if count >= ROWS_AT_ONCE:
                self.keep(pa.concat_tables(fresh), places)
                fresh, count = [], 0
        if fresh:
            self.keep(pa.concat_tables(fresh), places)
        yield self.follow(key, timerValues.getCurrentWatermarkInMs(), places)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self.follow(key, timerValues.getCurrentWatermarkInMs(), [tuple(place) for place in self.waiting.keys()])

    def keep(self, readings: pa.Table, places: list[tuple]) -> None:
        """Store readings as new pieces, one a day, and add these to ``places``."""
        times = readings["ts"].to_numpy()
        days, number = times // DAY, max((place[2] for place in places), default=-1) + 1
        for day in np.unique(days):
            taken = days == day
            place = (int(day), int(times[taken].min()), number)
            self.waiting.updateValue(place, (packed(readings.filter(pa.array(taken))),))
            places.append(place)

    def follow(self, key: tuple, watermark_ms: int, places: list[tuple]) -> pd.DataFrame:
        """Extend the run by the readings that the watermark has passed, and give the alerts that this fires."""
        rule, followed, limit = DURATION_RULES[key[0]]
        started = self.run.exists()
        value, start, fired = self.run.get() if started else (None, 0, False)
        watermark, out = watermark_ms * 1000, []

        def followed_value(text: str | None) -> bool:
            return text is not None if followed is None else text == followed

        def lasts_too_long(until: int) -> bool:
            return started and not fired and followed_value(value) and until - start > limit

        due = [place for place in places if place[1] <= watermark]
        for day in sorted({place[0] for place in due}):
            pieces = [place for place in due if place[0] == day]
            rows = pa.concat_tables([pa.ipc.open_stream(self.waiting.getValue(place)[0]).read_all() for place in pieces])
            for place in pieces:
                self.waiting.removeKey(place)
                places.remove(place)
            passed = rows["ts"].to_numpy() <= watermark
            if not passed.all():
                self.keep(rows.filter(pa.array(~passed)), places)
            rows = rows.filter(pa.array(passed)).sort_by([("ts", "ascending"), ("tie", "ascending")])
            times, values = rows["ts"].to_numpy(), rows["value"].combine_chunks().dictionary_encode("encode")
            codes, texts = values.indices.to_numpy(), values.dictionary.to_pylist()
            # Runs begin where the value changes.  Each is tested by its readings and by the next run's first one.
            begins = np.flatnonzero(np.diff(codes)) + 1
            if not started or texts[codes[0]] != value:
                begins = np.append(0, begins)
            if lasts_too_long(times[begins[0]] if len(begins) else times[-1]):
                out.append((start, int(times[np.searchsorted(times, start + limit, "right")])))
                fired = True
            if len(begins):
                starts, ends = times[begins], np.append(times[begins[1:]], times[-1])
                late = np.array([followed_value(text) for text in texts])[codes[begins]] & (ends - starts > limit)
                for first in starts[late]:
                    out.append((int(first), int(times[np.searchsorted(times, first + limit, "right")])))
                value, start, fired, started = texts[codes[-1]], int(starts[-1]), bool(late[-1]), True
        if lasts_too_long(watermark):
            out.append((start, watermark))
            fired = True
        if started:
            self.run.update((value, start, fired))
        # Wake up when the watermark passes the earliest waiting reading or the open run's limit.
        wake = [min(place[1] for place in places) // 1000 + 1] if places else []
        if lasts_too_long(start + limit + 1):
            wake.append((start + limit) // 1000 + 1)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if wake:
            self.handle.registerTimer(min(wake))
        return pd.DataFrame({
            "rule": pd.Series([rule] * len(out), dtype=object), "entity_type": pd.Series([key[0]] * len(out), dtype=object),
            "entity_id": pd.Series([key[1]] * len(out), dtype=object),
            "run_start": pd.to_datetime([row[0] for row in out], unit="us", utc=True),
            "detected_at": pd.to_datetime([row[1] for row in out], unit="us", utc=True),
            "minutes": pd.Series([(row[1] - row[0]) / MICROS_PER_MINUTE for row in out], dtype=float)})


def duration_alerts(readings: DataFrame, watermark: str = STREAM_WATERMARK) -> DataFrame:
    """Live duration alerts over a stream of :func:`duration_readings`; one alert per qualifying run.

    The state function runs in Python workers; this module is shipped with it by value, so the workers do
    not need the package installed.  Its state needs the RocksDB store, which :func:`start_duration_alerts` chooses.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (readings.withWatermark("timestamp", watermark).groupBy("entity_type", "entity_id")
            .transformWithStateInPandas(RunFollower(), OUTPUT_SCHEMA, "append", "eventTime"))


def start_duration_alerts(readings: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                          watermark: str = STREAM_WATERMARK) -> StreamingQuery:
    # A query keeps the settings it was started with; other queries of the session keep theirs.
    conf = readings.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return (duration_alerts(readings, watermark).writeStream.format("parquet").option("path", table_path)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
    finally:
        conf.set(STATE_STORE, before)
