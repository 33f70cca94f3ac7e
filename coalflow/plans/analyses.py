"""Operational analyses: production, targets, flow balance, stock runway, capacity and what-if questions.

Each analysis aggregates the large event tables first (partial aggregation before every shuffle) and joins
master data or one-row totals to the small aggregated results.  One-row totals are combined with
``crossJoin``, which is bounded: each side has exactly one row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coalflow.functions.clock import (
    DAY,
    date_range_keys,
    hours_since_midnight,
    instant,
    midnight,
    today,
    ts_lit,
    upto,
)
from coalflow.functions.columns import (
    classify,
    equals_exact,
    exact,
    exact_avg,
    exact_sum,
    hours_between,
    in_exact,
    not_equal_exact,
    safe_divide,
    shift_of,
    utc_date,
)
from coalflow.operators.asof import as_of_lookup
from coalflow.operators.joins import lookup, small
from coalflow.operators.latest import latest_per_key
from coalflow.operators.runs import open_runs, row_order
from coalflow.operators.sequence import ordered_neighbors
from coalflow.operators.topk import ranked
from coalflow.plans.alerts import feeding_jetties
from coalflow.plans.dashboard import is_trip, tile_barge_status
from coalflow.plans.measures import DAILY_TARGET_TON, hauling_measures

NEW_JETTY_TPH = 1000.0


def _one_row(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


def shift_comparison(hauling: DataFrame, tz: str = "UTC") -> DataFrame:
    """Tons and trips per work shift; a night shift belongs to the date it began."""
    shift_date, shift = shift_of("timestamp", tz)
    trips = hauling.where(is_trip())
    return trips.groupBy(shift_date.alias("shift_date"), shift.alias("shift")).agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("total_tonnage"),
        F.count(F.lit(1)).alias("total_trips"),
    )


def target_projection(hauling: DataFrame, as_of: datetime | str, target: float = DAILY_TARGET_TON) -> DataFrame:
    """Today's tons against the daily target with a straight-line projection to the end of the day."""
    elapsed = hours_since_midnight(as_of)
    tons = today(hauling, as_of).where(is_trip()).agg(F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("tons_today"))
    projected = (
        F.lit(None).cast("double") if elapsed == 0
        else F.col("tons_today") + F.col("tons_today") / F.lit(elapsed) * F.lit(24.0 - elapsed)
    )
    return tons.select(
        "tons_today",
        (F.col("tons_today") / F.lit(float(target))).alias("share_of_target"),
        F.lit(float(elapsed)).alias("hours_elapsed"),
        F.lit(24.0 - elapsed).alias("hours_left"),
        projected.alias("projected_tons"),
    ).withColumn("on_track", F.col("projected_tons") >= F.lit(float(target)))


def operations_summary(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, as_of: datetime | str
                       ) -> DataFrame:
    """One row for today: production, target share, fleet use, shipping, stock on hand, low piles, loading barges."""
    production = hauling_measures(today(hauling, as_of)).select(
        "total_tonnage", "tonnage_vs_target", "truck_utilization"
    )
    shipped = today(barge, as_of).where(in_exact("status", ("loaded", "departed"))).agg(
        exact_sum("loaded_tonnage").alias("total_shipped")
    )
    latest_s = latest_per_key(stockpile, "stockpile_id", as_of)
    stock = latest_s.agg(
        exact_sum("estimated_tonnage").alias("stock_on_hand"),
        F.count(F.when(F.col("level_percentage") < 30, 1)).alias("low_stockpiles"),
    )
    loading = latest_per_key(barge, "barge_id", as_of).agg(
        F.count(F.when(equals_exact("status", "loading"), 1)).alias("barges_loading")
    )
    return _one_row(production, shipped, stock, loading).select(
        "total_tonnage", "tonnage_vs_target", "truck_utilization", "total_shipped", "stock_on_hand",
        "low_stockpiles", "barges_loading",
    )


def route_flows(hauling: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Trip tons per known route with its origin and destination (routes matched by exact name)."""
    per_route = hauling.where(is_trip()).groupBy("route").agg(F.sum(exact("payload_ton")).alias("_tons"))
    return per_route.join(small(dim_route.select(F.col("route_name").alias("route"), "origin", "destination")),
                          on="route", how="inner")


def flow_balance(hauling: DataFrame, loads: DataFrame, dim_route: DataFrame, dim_stockpile: DataFrame,
                 dim_jetty: DataFrame) -> DataFrame:
    """Per stockpile: tons hauled in, hauled out, barged out once per load, net and out/in ratio; plus a total.

    ``loads`` is :func:`coalflow.operators.runs.barge_loads`; each completed load counts its peak tonnage once.
    """
    flows = route_flows(hauling, dim_route)
    piles = dim_stockpile.select("stockpile_id", "location")
    hauled_in = flows.groupBy(F.col("destination").alias("location")).agg(F.sum("_tons").alias("_in"))
    hauled_out = flows.groupBy(F.col("origin").alias("location")).agg(F.sum("_tons").alias("_out"))
    per_jetty = loads.where(F.col("completed")).groupBy("jetty_id").agg(F.sum(exact("peak_tonnage")).alias("_barged"))
    barged = per_jetty.join(dim_jetty.select("jetty_id", "location"), on="jetty_id", how="inner").groupBy(
        "location").agg(F.sum("_barged").alias("_barged"))
    zero = F.lit(0).cast("decimal(38,8)")
    per_pile = (
        piles.join(hauled_in, on="location", how="left").join(hauled_out, on="location", how="left")
        .join(barged, on="location", how="left")
        .select("stockpile_id", F.coalesce("_in", zero).alias("_in"), F.coalesce("_out", zero).alias("_out"),
                F.coalesce("_barged", zero).alias("_barged"))
    )
    overall = per_pile.agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"), F.sum("_barged").alias("_barged"))
    overall = overall.select(F.lit(None).cast("string").alias("stockpile_id"), "_in", "_out", "_barged")
    both = per_pile.unionByName(overall)
    return both.select(
        "stockpile_id",
        F.col("_in").cast("double").alias("hauled_in"),
        F.col("_out").cast("double").alias("hauled_out"),
        F.col("_barged").cast("double").alias("barged_out"),
        (F.col("_in") - F.col("_out") - F.col("_barged")).cast("double").alias("net"),
        F.when(F.col("_in") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("_out") + F.col("_barged")).cast("double") / F.col("_in").cast("double")).alias("ratio"),
    )


def stockpile_runway(stockpile: DataFrame, barge: DataFrame, dim_stockpile: DataFrame, dim_jetty: DataFrame,
                     as_of: datetime | str) -> DataFrame:
    """Hours each stockpile's latest stock lasts at the current loading rate of the barges it feeds.

    A stockpile with no jetty in its location draws on all jetties.
    """
    latest_s = latest_per_key(stockpile, "stockpile_id", as_of).select("stockpile_id", "estimated_tonnage")
    loading = latest_per_key(barge, "barge_id", as_of).where(F.col("status") == "loading")
    rate_per_jetty = loading.groupBy("jetty_id").agg(F.sum(exact("loading_rate_tph")).alias("_rate"))
    feeds = feeding_jetties(dim_stockpile, dim_jetty)
    piles_without = dim_stockpile.select("stockpile_id").join(feeds.select("stockpile_id").distinct(),
                                                              on="stockpile_id", how="left_anti")
    all_jetties = piles_without.crossJoin(dim_jetty.select("jetty_id"))
    pile_jetty = feeds.unionByName(all_jetties)
    draw = pile_jetty.join(rate_per_jetty, on="jetty_id", how="inner").groupBy("stockpile_id").agg(
        F.sum("_rate").alias("_draw")
    )
    out = dim_stockpile.select("stockpile_id").join(latest_s, on="stockpile_id", how="left").join(
        draw, on="stockpile_id", how="left")
    rate = F.col("_draw").cast("double")
    return out.select(
        "stockpile_id",
        F.col("estimated_tonnage").alias("stock_ton"),
        rate.alias("draw_rate_tph"),
        F.when(rate.isNull() | (rate == 0), F.lit(None).cast("double"))
        .otherwise(F.col("estimated_tonnage") / rate).alias("runway_hours"),
    )


def stockpile_risk(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    """Risk points from the latest level (< 30: 2, < 50: 1) and temperature (> 60: 2, > 50: 1), highest first."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of)
    lv, t = F.col("level_percentage"), F.col("temperature_celsius")
    level_points = F.when(lv < 30, 2).when(lv < 50, 1).otherwise(0)
    heat_points = F.when(t > 60, 2).when(t > 50, 1).otherwise(0)
    out = latest.select(
        "stockpile_id", "level_percentage", "temperature_celsius",
        level_points.cast("int").alias("level_points"), heat_points.cast("int").alias("heat_points"),
    ).withColumn("risk_score", (F.col("level_points") + F.col("heat_points")).cast("int"))
    return out.orderBy(F.col("risk_score").desc(), F.col("stockpile_id"))


def route_cycle_times(trips_with_cycles: DataFrame) -> DataFrame:
    """Mean and count of measured cycle times per route text."""
    return trips_with_cycles.where(F.col("cycle_time_minutes").isNotNull()).groupBy("route").agg(
        F.sum(exact("cycle_time_minutes")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )


def distance_cycle_correlation(trips_with_cycles: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Route distance against mean measured cycle time, with the sample Pearson r across routes."""
    per_route = route_cycle_times(trips_with_cycles)
    routes = dim_route.select("route_id", "route_name", "distance_km").join(
        per_route.withColumnRenamed("route", "route_name"), on="route_name", how="left"
    ).select("route_id", "route_name", "distance_km",
             (F.col("_sum").cast("double") / F.col("_n")).alias("avg_cycle_time"))
    x, y = F.col("distance_km"), F.col("avg_cycle_time")
    stats = routes.where(x.isNotNull() & y.isNotNull()).agg(
        F.covar_pop(x, y).alias("both"), (F.stddev_pop(x) * F.stddev_pop(y)).alias("each"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("vary"))
    r = F.when(F.col("vary"), F.col("both") / F.nullif("each", F.lit(0.0)))  # without variation there is no correlation
    return routes.crossJoin(stats.select(r.alias("pearson_r")))


def route_efficiency(hauling: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Trip tons per kilometre of route length, per known route."""
    per_route = hauling.where(is_trip()).groupBy("route").agg(
        F.sum(exact("payload_ton")).alias("_tons"), F.count(F.lit(1)).alias("_trips")
    )
    out = dim_route.join(per_route.withColumnRenamed("route", "route_name"), on="route_name", how="left")
    total = F.col("_tons").cast("double")
    return out.select(
        "route_id", "route_name", "distance_km",
        total.alias("total_tonnage"),
        F.coalesce(F.col("_trips"), F.lit(0).cast("long")).alias("total_trips"),
        F.when(total.isNull(), F.lit(None).cast("double")).when(F.col("distance_km") == 0, F.lit(0.0))
        .otherwise(total / F.col("distance_km")).alias("tons_per_km"),
    )


def truck_route_ranking(hauling: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` truck-route pairs that delivered the most tons."""
    pairs = hauling.where(is_trip()).groupBy("truck_id", "route").agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("total_tonnage"),
        F.count(F.lit(1)).alias("total_trips"),
    )
    order = [F.col("total_tonnage").desc(), F.col("truck_id").asc(), F.col("route").asc_nulls_first()]
    top = ranked(pairs, order, k)
    return top.select(F.col("rank_no").cast("int"), "truck_id", "route", "total_tonnage", "total_trips")


def _date_frame(spark: SparkSession, dates: list[date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "full_date date")


def day_over_day(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Tons, trips and utilization for today (up to ``as_of``) and all of yesterday, with the change."""
    as_of = instant(as_of)
    start = midnight(as_of) - DAY
    rows = hauling.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") <= ts_lit(as_of)))
    per_day = hauling_measures(rows.withColumn("full_date", utc_date("timestamp")), by=["full_date"])
    days = _date_frame(hauling.sparkSession, [start.date(), as_of.date()])
    out = days.join(per_day, on="full_date", how="left").select(
        "full_date", "total_tonnage", "total_trips",
        F.coalesce(F.col("truck_utilization"), F.lit(0.0)).alias("truck_utilization"),
    )
    w = Window.orderBy("full_date")
    is_today = F.col("full_date") == F.lit(as_of.date())
    return out.select(
        "*",
        F.when(is_today, F.col("total_tonnage") - F.lag("total_tonnage").over(w)).alias("tonnage_change"),
        F.when(is_today, F.col("total_trips") - F.lag("total_trips").over(w)).alias("trips_change"),
    )


def lowest_production_day(hauling: DataFrame, as_of: datetime | str, days: int = 7) -> DataFrame:
    """The date with the least trip tonnage among the last ``days`` dates (no trips counts as 0)."""
    as_of = instant(as_of)
    dates = [as_of.date() - timedelta(days=i) for i in range(days)]
    start = midnight(as_of) - timedelta(days=days - 1)
    trips = upto(hauling, as_of).where((F.col("timestamp") >= ts_lit(start)) & is_trip())
    per_day = trips.groupBy(utc_date("timestamp").alias("full_date")).agg(F.sum(exact("payload_ton")).alias("_t"))
    out = _date_frame(hauling.sparkSession, dates).join(per_day, on="full_date", how="left").select(
        "full_date", F.coalesce(F.col("_t").cast("double"), F.lit(0.0)).alias("total_tonnage")
    )
    return out.orderBy("total_tonnage", "full_date").limit(1)


def bottleneck(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """Today's tons per hour at hauling, stockpile drawdown and barge loading; the slowest is flagged."""
    hours = hours_since_midnight(as_of)
    per_hour = (lambda c: F.lit(None).cast("double")) if hours == 0 else (lambda c: c / F.lit(hours))
    hauled = today(hauling, as_of).where(is_trip()).agg(
        per_hour(F.coalesce(exact_sum("payload_ton"), F.lit(0.0))).alias("v")
    ).select(F.lit("hauling").alias("stage"), F.lit(0).alias("_o"), "v")
    piles = today(stockpile, as_of).where(F.col("estimated_tonnage").isNotNull())
    seq = ordered_neighbors(piles, ["stockpile_id"], row_order(piles, "stockpile_id"), payload=["estimated_tonnage"])
    fall = F.col("_prev.estimated_tonnage") - F.col("estimated_tonnage")
    drawn = seq.agg(per_hour(F.coalesce(F.sum(F.when(fall > 0, exact(fall))).cast("double"), F.lit(0.0))).alias("v"))
    drawn = drawn.select(F.lit("stockpile_drawdown").alias("stage"), F.lit(1).alias("_o"), "v")
    loading = today(barge, as_of).where(F.col("status") == "loading").agg(exact_avg("loading_rate_tph").alias("v"))
    loading = loading.select(F.lit("barge_loading").alias("stage"), F.lit(2).alias("_o"), "v")
    stages = hauled.unionByName(drawn).unionByName(loading)
    w = Window.orderBy(F.col("v").asc_nulls_last(), F.col("_o"))
    first = F.row_number().over(w) == 1
    return stages.select(
        "stage", F.col("v").alias("tons_per_hour"), (first & F.col("v").isNotNull()).alias("is_bottleneck"), "_o"
    ).orderBy("_o").drop("_o")


def trucks_needed(hauling: DataFrame, as_of: datetime | str, target: float = DAILY_TARGET_TON) -> DataFrame:
    """Extra truck-days needed today to reach ``target`` at today's tons per hauling truck."""
    trips = today(hauling, as_of).where(is_trip())
    agg = trips.agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("tons_today"),
        F.count_distinct("truck_id").alias("hauling_trucks"),
    )
    per_truck = F.when(F.col("hauling_trucks") == 0, F.lit(None).cast("double")).otherwise(
        F.col("tons_today") / F.col("hauling_trucks"))
    shortfall = F.greatest(F.lit(0.0), F.lit(float(target)) - F.col("tons_today"))
    out = agg.select("tons_today", "hauling_trucks", per_truck.alias("tons_per_truck"), shortfall.alias("shortfall"))
    tpt = F.col("tons_per_truck")
    return out.withColumn(
        "trucks_needed",
        F.when(tpt.isNull() | (tpt == 0), F.lit(None).cast("long")).otherwise(F.ceil(F.col("shortfall") / tpt).cast("long")),
    )


def shipping_capacity(dim_barge: DataFrame, dim_jetty: DataFrame, new_jetty_tph: float = NEW_JETTY_TPH) -> DataFrame:
    """Total barge capacity, total jetty rate, hours to load every barge once, and with one more jetty."""
    cap = dim_barge.agg(exact_sum("max_capacity_ton").alias("total_capacity_ton"))
    rate = dim_jetty.agg(exact_sum("max_loading_rate_tph").alias("total_rate_tph"))
    out = cap.crossJoin(rate)
    return out.select(
        "total_capacity_ton", "total_rate_tph",
        safe_divide("total_capacity_ton", "total_rate_tph", None).alias("hours_to_load_all"),
        safe_divide("total_capacity_ton", F.col("total_rate_tph") + F.lit(new_jetty_tph), None).alias(
            "hours_with_new_jetty"),
    )


def jetty_capacity(barge: DataFrame, dim_jetty: DataFrame, as_of: datetime | str) -> DataFrame:
    """Conveyors per jetty against the barges whose latest reading is there and not departed."""
    latest = latest_per_key(barge, "barge_id", as_of)
    assigned = latest.where(not_equal_exact("status", "departed")).groupBy("jetty_id").agg(
        F.count(F.lit(1)).alias("_n"))
    out = dim_jetty.join(assigned, on="jetty_id", how="left")
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return out.select("jetty_id", "jetty_name", "conveyor_count", n.alias("assigned_barges"),
                      safe_divide(n, F.col("conveyor_count"), None).alias("barges_per_conveyor"))


def whatif_loading_rate(barge: DataFrame, as_of: datetime | str, gain: float = 0.2) -> DataFrame:
    """Hours left per loading barge at its current rate and at a rate raised by ``gain``."""
    latest = latest_per_key(barge, "barge_id", as_of)
    rate = F.col("loading_rate_tph")
    rows = latest.where((F.col("status") == "loading") & (rate > 0))
    missing = F.col("target_tonnage") - F.col("loaded_tonnage")
    remaining = F.when(missing.isNotNull(), F.greatest(F.lit(0.0), missing))
    out = rows.select("barge_id", remaining.alias("remaining_ton"), "loading_rate_tph")
    return out.select(
        "*",
        (F.col("remaining_ton") / rate).alias("hours_now"),
        (F.col("remaining_ton") / (rate * F.lit(1.0 + gain))).alias("hours_raised"),
    ).withColumn("hours_saved", F.col("hours_now") - F.col("hours_raised"))


def _trip_rates(trips: DataFrame, unit_keys: list) -> DataFrame:
    """Average payload per trip and trips per (truck, unit) over the given trips, as one row."""
    per_unit = trips.groupBy("truck_id", *unit_keys).agg(
        F.sum(exact("payload_ton")).alias("_tons"), F.count(F.lit(1)).alias("_trips"))
    return per_unit.agg(F.sum("_tons").alias("_tons"), F.sum("_trips").alias("_trips"),
                        F.count(F.lit(1)).alias("_units"))


def whatif_target(hauling: DataFrame, dim_truck: DataFrame, target: float = 20000.0) -> DataFrame:
    """Days to deliver ``target`` with the whole fleet at the average payload and trips per truck-day."""
    rates = _trip_rates(hauling.where(is_trip()), [utc_date("timestamp").alias("_d")])
    fleet = dim_truck.agg(F.count(F.lit(1)).alias("fleet_size"))
    out = fleet.crossJoin(rates).select(
        "fleet_size",
        safe_divide(F.col("_tons").cast("double"), F.col("_trips"), 0.0).alias("avg_payload_per_trip"),
        safe_divide(F.col("_trips"), F.col("_units"), None).alias("trips_per_truck_day"),
    )
    out = out.withColumn("daily_capacity",
                         F.col("fleet_size") * F.col("avg_payload_per_trip") * F.col("trips_per_truck_day"))
    return out.withColumn("days_needed", safe_divide(F.lit(float(target)), F.col("daily_capacity"), None))


def whatif_breakdown(hauling: DataFrame, n: int = 5, tz: str = "UTC") -> DataFrame:
    """Tons lost per shift if ``n`` trucks break down, at the average payload and trips per truck-shift."""
    shift_date, shift = shift_of("timestamp", tz)
    rates = _trip_rates(hauling.where(is_trip()), [shift_date.alias("_sd"), shift.alias("_s")])
    out = rates.select(
        F.lit(n).cast("int").alias("n"),
        safe_divide(F.col("_tons").cast("double"), F.col("_trips"), 0.0).alias("avg_payload_per_trip"),
        safe_divide(F.col("_trips"), F.col("_units"), None).alias("trips_per_truck_shift"),
    )
    return out.withColumn("tons_lost_per_shift",
                          F.col("n") * F.col("avg_payload_per_trip") * F.col("trips_per_truck_shift"))


def stockpile_status(stockpile: DataFrame, dim_stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each known stockpile's latest state: location, actual vs specified quality, fill ratio, safety band."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of).select(
        "stockpile_id", "coal_quality", "estimated_tonnage", "level_percentage", "temperature_celsius")
    out = dim_stockpile.join(latest, on="stockpile_id", how="left")
    t = F.col("temperature_celsius")
    band = classify(t, [(t.isNull(), None), (t > 60, "CRITICAL"), (t > 50, "WARNING")], "NORMAL")
    return out.select(
        "stockpile_id", "location", "coal_quality", "coal_quality_spec",
        safe_divide("estimated_tonnage", "max_capacity_ton", None).alias("fill_ratio"),
        "level_percentage", "temperature_celsius", band.alias("safety_band"),
    )


def longest_waiting_barge(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """The barge whose open waiting run started earliest; none when no barge is waiting."""
    runs = open_runs(barge, "barge_id", "status", as_of)
    waiting = runs.where(F.col("is_open") & (F.col("status") == "waiting"))
    out = waiting.select("barge_id", F.col("run_start").alias("wait_start"),
                         hours_between("run_start", ts_lit(instant(as_of))).alias("wait_hours"))
    return out.orderBy(F.col("wait_hours").desc(), F.col("barge_id")).limit(1)


def route_production(hauling: DataFrame) -> DataFrame:
    """Trip tons and trips per route text."""
    return hauling.where(is_trip()).groupBy("route").agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("total_tonnage"),
        F.count(F.lit(1)).alias("total_trips"),
    )


def truck_type_production(hauling: DataFrame, dim_truck: DataFrame) -> DataFrame:
    """Trucks with trips and their tons per truck type; unknown trucks form a null type."""
    per_truck = hauling.where(is_trip()).groupBy("truck_id").agg(F.sum(exact("payload_ton")).alias("_tons"))
    typed = lookup(per_truck, dim_truck, "truck_id", "truck_id", {"truck_type": "truck_type"})
    out = typed.groupBy("truck_type").agg(
        F.count(F.lit(1)).alias("trucks"), F.coalesce(F.sum("_tons"), F.lit(0)).cast("double").alias("total_tonnage"))
    return out.withColumn("tons_per_truck", F.col("total_tonnage") / F.col("trucks"))


def fastest_cycles(trips_with_cycles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` trucks with the lowest mean measured cycle time."""
    per_truck = trips_with_cycles.where(F.col("cycle_time_minutes").isNotNull()).groupBy("truck_id").agg(
        exact_avg("cycle_time_minutes").alias("avg_cycle_time"), F.count(F.lit(1)).alias("cycles"))
    top = ranked(per_truck, [F.col("avg_cycle_time").asc(), F.col("truck_id").asc()], k)
    return top.select(F.col("rank_no").cast("int"), "truck_id", "avg_cycle_time", "cycles")


def jetty_productivity(barge: DataFrame, loads: DataFrame, dim_jetty: DataFrame) -> DataFrame:
    """Jetties ranked by loaded tonnage summed per reading, with once-per-load tons and load counts."""
    readings = barge.where(in_exact("status", ("loaded", "departed"))).groupBy("jetty_id").agg(
        F.sum(exact("loaded_tonnage")).alias("_reading"))
    per_load = loads.where(F.col("completed")).groupBy("jetty_id").agg(
        F.sum(exact("peak_tonnage")).alias("_load"), F.count(F.lit(1)).alias("_loads"))
    out = dim_jetty.select("jetty_id").join(readings, on="jetty_id", how="left").join(per_load, on="jetty_id", how="left")
    out = out.select(
        "jetty_id",
        F.coalesce(F.col("_reading").cast("double"), F.lit(0.0)).alias("reading_tons"),
        F.coalesce(F.col("_load").cast("double"), F.lit(0.0)).alias("load_tons"),
        F.coalesce(F.col("_loads"), F.lit(0).cast("long")).alias("loads"),
    )
    w = Window.orderBy(F.col("reading_tons").desc(), F.col("jetty_id"))
    return out.select(F.row_number().over(w).cast("int").alias("rank_no"), "*")


def fleet_speed(hauling: DataFrame, as_of: datetime | str) -> DataFrame:
    """Mean speed of trucks whose latest reading is moving."""
    latest = latest_per_key(hauling, "truck_id", as_of).where(F.col("speed_kmh") > 0)
    return latest.agg(F.count(F.lit(1)).alias("moving_trucks"), exact_avg("speed_kmh").alias("avg_speed"))


def stock_totals(stockpile: DataFrame, dim_stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    """Coal on hand and free capacity over the known stockpiles' latest readings."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of).select("stockpile_id", "estimated_tonnage")
    known = dim_stockpile.select("stockpile_id", "max_capacity_ton").join(latest, on="stockpile_id", how="left")
    agg = known.agg(
        F.coalesce(F.sum(exact("estimated_tonnage")), F.lit(0)).alias("_on"),
        F.sum(exact("max_capacity_ton")).alias("_cap"),
    )
    return agg.select(
        F.col("_on").cast("double").alias("on_hand_ton"),
        F.col("_cap").cast("double").alias("capacity_ton"),
        (F.col("_cap") - F.col("_on")).cast("double").alias("free_ton"),
        safe_divide(F.col("_on").cast("double"), F.col("_cap").cast("double"), None).alias("fill_ratio"),
    )


def sliced_hauling_kpis(hauling: DataFrame, dim_truck: DataFrame, dim_route: DataFrame,
                        truck_types: list[str], route_categories: list[str]) -> DataFrame:
    """Trips and tons per truck type under truck-type and route-category slicers.

    Slicers restrict facts through their dimension (an empty list means no slicer); with a slicer set, facts
    whose key matches no dimension row drop out.  Facts are pre-aggregated per (truck, route) first.
    """
    per_pair = hauling.groupBy("truck_id", "route").agg(
        F.count(F.when(is_trip(), 1)).alias("_trips"),
        F.sum(F.when(is_trip(), exact("payload_ton"))).alias("_tons"),
    )
    typed = lookup(per_pair, dim_truck, "truck_id", "truck_id", {"truck_type": "truck_type"})
    typed = lookup(typed, dim_route, "route", "route_name", {"route_category": "route_category"})
    if truck_types:
        typed = typed.where(in_exact("truck_type", truck_types))
    if route_categories:
        typed = typed.where(in_exact("route_category", route_categories))
    out = typed.groupBy("truck_type").agg(F.sum("_trips").alias("trips"), F.sum("_tons").alias("_tons"))
    return out.select("truck_type", "trips",
                      F.when(F.col("trips") > 0, F.col("_tons").cast("double")).alias("total_tonnage"))


def date_rollup(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trip totals drilled by year, month, ISO week and day; the per-trip ratio is recomputed at each level.

    Facts are first reduced to one row per day, so the rollup expands days, not events.
    """
    per_day = fact.groupBy("date_key").agg(
        F.sum(F.when(is_trip(), exact("payload_ton"))).alias("_tons"),
        F.count(F.when(is_trip(), 1)).alias("_trips"),
    )
    dated = per_day.join(small(calendar.select("date_key", "year", "month", "week_of_year", "day")),
                         on="date_key", how="inner")
    rolled = dated.rollup("year", "month", "week_of_year", "day").agg(
        F.sum("_tons").alias("_tons"), F.sum("_trips").alias("_trips"),
        (F.grouping("day") + F.grouping("week_of_year") + F.grouping("month") + F.grouping("year")).alias("level"),
    )
    trips = F.when(F.col("_trips") > 0, F.col("_trips"))
    tons = F.when(F.col("_trips") > 0, F.col("_tons").cast("double"))
    return rolled.select(
        "year", "month", "week_of_year", "day", F.col("level").cast("int"),
        tons.alias("total_tonnage"), trips.alias("total_trips"),
        safe_divide(tons, trips, 0.0).alias("avg_payload_per_trip"),
    )


def approx_distinct_trucks(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct truck ids per day with HyperLogLog++; ``rsd`` is the relative standard deviation."""
    return fact.groupBy("date_key").agg(F.approx_count_distinct("truck_id", rsd).cast("long").alias("truck_estimate"))


def stock_at_barge_readings(barge: DataFrame, stockpile: DataFrame, dim_jetty: DataFrame, dim_stockpile: DataFrame
                            ) -> DataFrame:
    """Each barge reading with the level of the stockpile feeding its jetty as it stood at that moment."""
    feeds = feeding_jetties(dim_stockpile, dim_jetty)
    probes = barge.select("barge_id", "timestamp", "jetty_id", "status").join(
        small(feeds), on="jetty_id", how="left")
    found = as_of_lookup(probes, "stockpile_id", stockpile, "stockpile_id", ["level_percentage"])
    return found.select(
        "barge_id", "timestamp", "jetty_id", "status", "stockpile_id",
        F.col("_found._at").alias("stock_time"), F.col("_found.level_percentage").alias("level_percentage"),
    )


def fleet_performance(fact: DataFrame, first_date: date | None = None, last_date: date | None = None) -> DataFrame:
    m = hauling_measures(date_range_keys(fact, first_date, last_date))
    return m.select("active_trucks", "idle_trucks", "truck_utilization", "avg_cycle_time")


def barge_progress_named(barge: DataFrame, dim_barge: DataFrame, dim_jetty: DataFrame, as_of: datetime | str
                         ) -> DataFrame:
    """Each barge's latest status and loading progress with its barge and jetty names."""
    status = tile_barge_status(barge, as_of)
    named = lookup(status, dim_barge, "barge_id", "barge_id", {"barge_name": "barge_name"})
    return lookup(named, dim_jetty, "jetty_id", "jetty_id", {"jetty_name": "jetty_name"})
