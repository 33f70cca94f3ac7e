"""Spells of barges waiting on low stockpiles do not depend on the order in which readings arrive."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from coalflow.session import run_dir
from coalflow.sources.published import PublishedTables
from coalflow.sources.tables import BARGE, DIM_JETTY, DIM_STOCKPILE, EVENT_TABLES, STOCKPILE, Lake
from coalflow.streaming import starving

DRAIN = {"availableNow": True}
T0 = datetime(2025, 6, 1)


def expected(stock, barges, home, jetties):
    """Walks through all moments for every pair."""
    def states(rows):
        newest = {}
        for row in rows:
            order = tuple((value is not None, value) for value in row[2:])
            newest[row[0], row[1]] = max(newest.get((row[0], row[1]), (order, row)), (order, row), key=lambda held: held[0])
        return {key: held[1] for key, held in newest.items()}

    levels, waits = states(stock), states(barges)
    spells = set()
    for pile in home:
        for barge in {b for b, _ in waits}:
            moments = sorted({t for s, t in levels if s == pile} | {t for b, t in waits if b == barge})
            level = place = start = lowest = None
            for t in moments:
                level = levels[pile, t][2] if (pile, t) in levels else level
                if (barge, t) in waits:
                    row = waits[barge, t]
                    place = jetties.get(row[2]) if row[6] == "waiting" else None
                if level is not None and level < 30 and place == home[pile]:
                    start, lowest = start or t, level if start is None else min(lowest, level)
                elif start:
                    spells.add((pile, barge, start, t, lowest))
                    start = None
            if start:
                spells.add((pile, barge, start, None, lowest))
    return spells


def test_spells_equal_a_walk_through_time_in_any_order_of_arrival(spark):
    # Made-up readings on six days, one of them without any; times are coarse, so that many rows tie.
    rng = random.Random(7)
    home, jetties = {"S1": "North", "S2": "North", "S3": "South"}, {"J1": "North", "J2": "North", "J3": "South"}
    def time():
        return T0 + timedelta(days=rng.choice([0, 1, 3, 4, 5]), hours=rng.randrange(0, 24, 3))

    stock = [(rng.choice(sorted(home)), time(), rng.choice([None, -1.0, 10.0, 29.9, 30.0, 80.0]), 1.0, 2.0, "A", None) for _ in range(70)]
    barges = [(rng.choice(["B1", "B2", "B3"]), time(), rng.choice(["J1", "J2", "J3", "J9", None]), 1.0, None, 3.0,
               rng.choice(["waiting", "waiting", "loading", None]), None) for _ in range(60)]
    dims = (spark.createDataFrame([(pile, pile, place, 1.0, "A") for pile, place in home.items()], DIM_STOCKPILE),
            spark.createDataFrame([(jetty, jetty, place, 1, 1.0) for jetty, place in jetties.items()], DIM_JETTY))
    work = run_dir(spark, "starving-test")
    src, store = Lake(spark, f"{work}/src", suffix=""), PublishedTables(spark, f"{work}/tables")
    seen = ([], [])
    for part in range(4):
        fresh = (stock[part::4] + stock[:3], barges[part::4])  # three rows come again every time
        for table, schema, rows, held in zip(EVENT_TABLES[1:], (STOCKPILE, BARGE), fresh, seen):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src.path(table))
            held.extend(rows)
        starving.start_starved_spells(src.stream("stockpile_events"), src.stream("barge_loading_events"), *dims, store,
                                      f"{work}/checkpoint", DRAIN).awaitTermination()
        got = [tuple(row) for row in starving.starved_spells(store).select(
            "stockpile_id", "barge_id", "start_time", "end_time", "lowest_level").collect()]
        want = expected(*seen, home, jetties)
        assert len(got) == len(want) and set(got) == want
    assert len(want) > 10


def test_no_readings_give_no_spells(spark):
    store = PublishedTables(spark, run_dir(spark, "starving-empty"))
    none = [spark.createDataFrame([], schema) for schema in (STOCKPILE, BARGE)]
    starving.take_readings(store, starving.daily_readings(*none), *[spark.createDataFrame([], s) for s in (DIM_STOCKPILE, DIM_JETTY)])
    assert starving.starved_spells(store).isEmpty()
