"""Report datasets for the hauling, stockpile and shipping report pages.

Aggregations run first, on the facts; names from master data are attached afterwards to the small results,
so the large tables are never joined to dimensions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.functions.clock import date_range_keys, instant, ts_lit, upto
from coalflow.functions.columns import classify, exact, exact_sum, floor_time, in_exact, safe_divide, utc_date
from coalflow.operators.joins import lookup, small
from coalflow.operators.latest import latest_per_key
from coalflow.operators.topk import ranked
from coalflow.plans.dashboard import is_trip
from coalflow.plans.measures import DAILY_TARGET_TON, hauling_measures, shipping_measures, stockpile_measures

CYCLE_TARGET_MINUTES = 40.0
RATE_TARGET_TPH = 1000.0


def report_hauling_kpis(fact: DataFrame, first_date: date | None = None, last_date: date | None = None) -> DataFrame:
    """Report cards: total tonnage, trips, average payload per trip and truck utilization in the date range."""
    m = hauling_measures(date_range_keys(fact, first_date, last_date))
    return m.select("total_tonnage", "total_trips", "avg_payload_per_trip", "truck_utilization")


def report_daily_tonnage(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tons delivered per calendar date that has trips, beside the 15,000 t daily target."""
    per_day = fact.where(is_trip()).groupBy("date_key").agg(
        F.coalesce(exact_sum("payload_ton"), F.lit(0.0)).alias("total_tonnage")
    )
    dated = per_day.join(small(calendar.select("date_key", "full_date")), on="date_key", how="inner")
    return dated.select("full_date", "total_tonnage", F.lit(DAILY_TARGET_TON).alias("target_tonnage"))


def report_route_category(hauling: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Tons per route category and each category's share of all tons; unknown routes form a null category."""
    per_route = hauling.where(is_trip()).groupBy("route").agg(F.sum(exact("payload_ton")).alias("_tons"))
    categorized = lookup(per_route, dim_route, "route", "route_name", {"route_category": "route_category"})
    per_cat = categorized.groupBy("route_category").agg(
        F.coalesce(F.sum("_tons"), F.lit(0)).alias("_tons")
    )
    total = per_cat.agg(F.sum("_tons").alias("_all"))
    out = per_cat.crossJoin(F.broadcast(total))
    return out.select(
        "route_category",
        F.col("_tons").cast("double").alias("total_tonnage"),
        F.when(F.col("_all") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_tons").cast("double") / F.col("_all").cast("double")).alias("share"),
    )


def report_top_trucks(hauling: DataFrame, dim_truck: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trucks with the most tons delivered over all trips, with name and type."""
    per_truck = hauling.where(is_trip()).groupBy("truck_id").agg(exact_sum("payload_ton").alias("total_tonnage"))
    top = ranked(per_truck, [F.col("total_tonnage").desc_nulls_last(), F.col("truck_id").asc()], k)
    named = lookup(top, dim_truck, "truck_id", "truck_id", {"truck_name": "truck_name", "truck_type": "truck_type"})
    return named.select(F.col("rank_no").cast("int"), "truck_id", "truck_name", "truck_type", "total_tonnage")


def report_cycle_vs_trips(fact: DataFrame) -> DataFrame:
    """Trips and mean measured cycle time per date, beside the 40-minute target."""
    m = hauling_measures(fact, by=["date_key"])
    return m.select("date_key", "total_trips", "avg_cycle_time",
                    F.lit(CYCLE_TARGET_MINUTES).alias("target_cycle_minutes"))


def report_stockpile_kpis(fact: DataFrame, dim_stockpile: DataFrame, first_date: date | None = None,
                          last_date: date | None = None) -> DataFrame:
    """Report cards: current level, plain average level, critical stockpiles, average temperature."""
    m = stockpile_measures(date_range_keys(fact, first_date, last_date), dim_stockpile)
    return m.select("current_level", "avg_level", "critical_stockpiles", "avg_temperature")


def report_stockpile_history(stockpile: DataFrame) -> DataFrame:
    """Hourly mean level and temperature per stockpile, flagged against 30 %, 90 % and 60 °C."""
    out = stockpile.groupBy("stockpile_id", floor_time("timestamp", 3600).alias("hour")).agg(
        F.avg(exact("level_percentage")).cast("double").alias("avg_level"),
        F.avg(exact("temperature_celsius")).cast("double").alias("avg_temperature"),
    )
    return out.select(
        "stockpile_id", "hour", "avg_level", "avg_temperature",
        (F.col("avg_level") < 30).alias("below_30"),
        (F.col("avg_level") > 90).alias("above_90"),
        (F.col("avg_temperature") > 60).alias("above_60c"),
    )


def level_zone(level: str = "level_percentage"):
    """Gauge zone: red below 30 % or above 90 %, yellow below 50 %, else green; null without a level."""
    lv = F.col(level)
    return classify(lv, [(lv.isNull(), None), ((lv < 30) | (lv > 90), "red"), (lv < 50, "yellow")], "green")


def report_level_gauges(stockpile: DataFrame, dim_stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each known stockpile's latest level with its gauge zone."""
    latest = latest_per_key(stockpile, "stockpile_id", as_of).select("stockpile_id", "level_percentage")
    out = dim_stockpile.select("stockpile_id", "stockpile_name", "max_capacity_ton").join(
        latest, on="stockpile_id", how="left"
    )
    return out.select("stockpile_id", "stockpile_name", "max_capacity_ton", "level_percentage",
                      level_zone().alias("zone"))


def report_level_matrix(stockpile: DataFrame, as_of: datetime | str, days: int = 7) -> DataFrame:
    """Mean level per stockpile on each of the last ``days`` dates, one column per date (oldest first).

    The date columns are fixed by ``as_of``, so the pivot is a set of conditional means in one pass.
    """
    as_of = instant(as_of)
    last = as_of.date()
    dates = [last - timedelta(days=days - 1 - i) for i in range(days)]
    start = datetime.combine(dates[0], datetime.min.time(), tzinfo=as_of.tzinfo)
    rows = upto(stockpile, as_of).where(F.col("timestamp") >= ts_lit(start)).withColumn("_d", utc_date("timestamp"))
    cells = [
        F.avg(F.when(F.col("_d") == F.lit(d), exact("level_percentage"))).cast("double").alias(f"day_{i + 1}")
        for i, d in enumerate(dates)
    ]
    return rows.groupBy("stockpile_id").agg(*cells)


def report_shipping_kpis(fact: DataFrame, first_date: date | None = None, last_date: date | None = None) -> DataFrame:
    m = shipping_measures(date_range_keys(fact, first_date, last_date))
    return m.select("total_shipped", "barges_completed", "avg_loading_rate", "avg_barge_wait")


def report_monthly_shipped(barge: DataFrame, dim_barge: DataFrame, as_of: datetime | str, months: int = 6) -> DataFrame:
    """Tonnage shipped per month and barge name over the ``months`` calendar months ending with ``as_of``'s."""
    as_of = instant(as_of)
    y, m = as_of.year, as_of.month - (months - 1)
    while m <= 0:
        y, m = y - 1, m + 12
    start = datetime(y, m, 1, tzinfo=as_of.tzinfo)
    rows = upto(barge, as_of).where((F.col("timestamp") >= ts_lit(start)) & in_exact("status", ("loaded", "departed")))
    d = utc_date("timestamp")
    per_barge = rows.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "barge_id").agg(
        F.sum(exact("loaded_tonnage")).alias("_tons")
    )
    named = lookup(per_barge, dim_barge, "barge_id", "barge_id", {"barge_name": "barge_name"})
    out = named.groupBy("year", "month", "barge_name").agg(F.coalesce(F.sum("_tons"), F.lit(0)).alias("_tons"))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "barge_name",
                      F.col("_tons").cast("double").alias("total_shipped"))


def report_barge_status(barge: DataFrame) -> DataFrame:
    """Readings per status text (not distinct barges)."""
    return barge.groupBy("status").agg(F.count(F.lit(1)).alias("readings"))


def report_rate_trend(fact: DataFrame, dim_jetty: DataFrame) -> DataFrame:
    """Mean loading rate per date and jetty name, beside the 1,000 t/h target."""
    rows = fact.where(F.col("status") == "loading")
    per_jetty = rows.groupBy("date_key", "jetty_id").agg(
        F.sum(exact("loading_rate_tph")).alias("_sum"), F.count("loading_rate_tph").alias("_n")
    )
    named = lookup(per_jetty, dim_jetty, "jetty_id", "jetty_id", {"jetty_name": "jetty_name"})
    out = named.groupBy("date_key", "jetty_name").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return out.select(
        "date_key", "jetty_name",
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("avg_loading_rate"),
        F.lit(RATE_TARGET_TPH).alias("target_rate"),
    )


def report_barge_history(loads: DataFrame, dim_barge: DataFrame, dim_jetty: DataFrame) -> DataFrame:
    """Every barge load with names, peak tonnage, target, loading efficiency and duration."""
    named = lookup(loads, dim_barge, "barge_id", "barge_id", {"barge_name": "barge_name"})
    named = lookup(named, dim_jetty, "jetty_id", "jetty_id", {"jetty_name": "jetty_name"})
    return named.select(
        "barge_id", "load_no", "barge_name", "jetty_name", "start_time", "duration_hours", "peak_tonnage",
        "target_tonnage",
        safe_divide(F.col("_sum_loaded"), F.col("_sum_target"), 0.0).alias("loading_efficiency"),
    )
