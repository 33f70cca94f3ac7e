"""Look-ups and summaries that people ask for by asset, slicer or work shift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coalflow.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, boundaries_crossed, equals_exact, exact_avg, exact_sum, in_exact,
    not_equal_exact, safe_divide, shift_of, utc_date,
)
from coalflow.session import materialize

DAILY_TARGET_TON = 15_000.0

# The columns of each master table that an asset look-up shows.
ASSETS = {
    "truck": {"asset_id": "truck_id", "asset_name": "truck_name", "kind": "truck_type", "holder": "operator_name", "capacity_ton": "max_payload_ton"},
    "route": {"asset_id": "route_id", "asset_name": "route_name", "kind": "route_category", "distance_km": "distance_km"},
    "stockpile": {"asset_id": "stockpile_id", "asset_name": "stockpile_name", "kind": "coal_quality_spec", "location": "location", "capacity_ton": "max_capacity_ton"},
    "barge": {"asset_id": "barge_id", "asset_name": "barge_name", "kind": "vessel_type", "holder": "owner", "capacity_ton": "max_capacity_ton"},
    "jetty": {"asset_id": "jetty_id", "asset_name": "jetty_name", "location": "location", "conveyor_count": "conveyor_count", "max_loading_rate_tph": "max_loading_rate_tph"},
}
ASSET_COLUMNS = {
    "asset_id": "string", "asset_name": "string", "kind": "string", "location": "string", "holder": "string",
    "capacity_ton": "double", "distance_km": "double", "conveyor_count": "int", "max_loading_rate_tph": "double",
}


def asset_lookup(masters: dict[str, DataFrame], asset_types: Sequence[str] = tuple(ASSETS), text: str = "") -> DataFrame:
    """Master rows of the given types that contain ``text`` in an id, name, kind, location or holder, in any case."""
    found = None
    for kind in asset_types:
        columns = [F.col(ASSETS[kind][c]).cast(t).alias(c) if c in ASSETS[kind] else F.lit(None).cast(t).alias(c)
                   for c, t in ASSET_COLUMNS.items()]
        rows = masters[kind].select(F.lit(kind).alias("asset_type"), *columns)
        found = rows if found is None else found.unionByName(rows)
    if text:
        places = ("asset_id", "asset_name", "kind", "location", "holder")
        hits = [F.coalesce(F.contains(F.lower(c), F.lit(text.lower())), F.lit(False)) for c in places]
        found = found.where(hits[0] | hits[1] | hits[2] | hits[3] | hits[4])
    return found


def between_dates(events: DataFrame, first: date | None, last: date | None) -> DataFrame:
    """Rows whose UTC date is in the inclusive range; a missing end is open."""
    day = utc_date("timestamp")
    if first:
        events = events.where(day >= F.lit(first))
    if last:
        events = events.where(day <= F.lit(last))
    return events


def level_vs_temperature(stockpile: DataFrame, first: date | None = None, last: date | None = None,
                         stockpile_ids: Sequence[str] = (), coal_qualities: Sequence[str] = ()) -> DataFrame:
    """Every stockpile reading with a level and a temperature as a chart point, sized by its tonnage."""
    rows = between_dates(stockpile, first, last)
    for column, values in (("stockpile_id", stockpile_ids), ("coal_quality", coal_qualities)):
        if values:
            rows = rows.where(in_exact(column, values))
    return rows.where(F.col("level_percentage").isNotNull() & F.col("temperature_celsius").isNotNull()).select(
        "stockpile_id", "timestamp", "level_percentage", "temperature_celsius", "estimated_tonnage")


def _belonging(events: DataFrame, key: str, master: DataFrame, master_key: str, **listed: Sequence[str]) -> DataFrame:
    """Rows whose key belongs to a master row with a listed value in each named column; no list, no slicer."""
    chosen = {column: values for column, values in listed.items() if values}
    if not chosen:
        return events
    for column, values in chosen.items():
        master = master.where(in_exact(column, values))
    return events.join(master.select(F.col(master_key).alias(key)).distinct(), key, "left_semi")


def _listed(column: str, values: Sequence[str]) -> Column:
    return in_exact(column, values) if values else F.lit(True)


def hauling_page(hauling: DataFrame, dim_truck: DataFrame, dim_route: DataFrame, first: date | None = None,
                 last: date | None = None, truck_names: Sequence[str] = (), route_names: Sequence[str] = (),
                 shifts: Sequence[int] = (1,), statuses: Sequence[str] = ("loaded",)) -> DataFrame:
    """Hauling cards under date, truck, route, shift and status slicers.

    A card with a status condition of its own ignores the status slicer; only the number of all trucks, below
    the line of the utilization, obeys it.
    """
    rows = _belonging(between_dates(hauling, first, last), "truck_id", dim_truck, "truck_id", truck_name=truck_names)
    rows = _belonging(rows, "route", dim_route, "route_name", route_name=route_names)
    if shifts:
        rows = rows.where(shift_of("timestamp")[1].isin(list(shifts)))
    trip = equals_exact("status", "unloaded")
    trucks = rows.groupBy("truck_id").agg(
        F.sum(F.when(trip, F.col("payload_ton").cast("decimal(38,8)"))).alias("tons"), F.count_if(trip).alias("trips"),
        F.max(not_equal_exact("status", "idle")).alias("works"), F.max(_listed("status", statuses)).alias("listed"))
    known = F.col("truck_id").isNotNull()
    cards = trucks.agg(
        F.sum("tons").cast("double").alias("total_tonnage"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.count_if(known & F.col("works")).alias("working"), F.count_if(known & F.col("listed")).alias("all"))
    return cards.select(
        "total_tonnage", F.nullif("trips", F.lit(0)).alias("total_trips"),
        safe_divide("total_tonnage", "trips").alias("avg_payload_per_trip"), safe_divide("working", "all").alias("truck_utilization"))


def shipping_page(barge: DataFrame, dim_barge: DataFrame, dim_jetty: DataFrame, first: date | None = None,
                  last: date | None = None, barge_names: Sequence[str] = (), jetty_names: Sequence[str] = (),
                  jetty_locations: Sequence[str] = ("North Port",), statuses: Sequence[str] = ("loading",)) -> DataFrame:
    """Shipping cards under date, barge, jetty and status slicers.

    Shipped tons and completed barges have a status condition that replaces the status slicer; the loading
    rate and the waiting time obey the slicer besides their own condition.
    """
    rows = _belonging(between_dates(barge, first, last), "barge_id", dim_barge, "barge_id", barge_name=barge_names)
    rows = _belonging(rows, "jetty_id", dim_jetty, "jetty_id", jetty_name=jetty_names, location=jetty_locations)
    shipped, listed = in_exact("status", ("loaded", "departed")), _listed("status", statuses)
    hours = boundaries_crossed("hour", "timestamp", "eta_completion")
    return rows.agg(
        exact_sum(F.when(shipped, F.col("loaded_tonnage"))).alias("total_shipped"),
        F.nullif(F.count_distinct(F.when(shipped, F.col("barge_id"))), F.lit(0)).alias("barges_completed"),
        exact_avg(F.when(listed & equals_exact("status", "loading"), F.col("loading_rate_tph"))).alias("avg_loading_rate"),
        exact_avg(F.when(listed & equals_exact("status", "waiting"), hours)).alias("avg_barge_wait"))


def standstill_causes(hauling: DataFrame, dim_route: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Hours that trucks spend queuing and idle per destination, and each one's share of all of them.

    A reading lasts until the truck's next one, or 0 if that is more than ``max_gap_minutes`` away.  Trucks are
    cut into six-hour spans, each with a copy of the first readings after it, so that no task gets the whole
    history of a busy truck.
    """
    gap, span = max_gap_minutes * MICROS_PER_MINUTE, 6 * MICROS_PER_HOUR
    rest = [c for c in hauling.columns if c not in ("truck_id", "timestamp", "date_key")]
    readings = hauling.groupBy("truck_id", "timestamp").agg(F.max(F.struct(*rest)).alias("reading"))
    at = F.unix_micros("timestamp")
    spans = F.array_distinct(F.array(F.floor(at / span), F.floor((at - gap) / span)))
    spread = readings.select("truck_id", at.alias("at"), "reading.cycle_phase", "reading.route", F.explode(spans).alias("span"))
    after = F.lead("at").over(Window.partitionBy("truck_id", "span").orderBy("at")) - F.col("at")
    lasting = spread.withColumn("lasts", F.when(after <= gap, after).otherwise(0)).where(
        (F.floor(F.col("at") / span) == F.col("span")) & in_exact("cycle_phase", ("queuing", "idle")))
    by_route = lasting.groupBy("cycle_phase", "route").agg(F.count("*").alias("readings"), F.sum("lasts").alias("lasts"))
    places = dim_route.groupBy(F.col("route_name").alias("route")).agg(F.min_by("destination", "route_id").alias("destination"))
    causes = by_route.join(places, "route", "left").groupBy(F.col("cycle_phase").alias("cause"), "destination").agg(
        F.sum("readings").alias("readings"), (F.sum("lasts") / MICROS_PER_HOUR).alias("hours"))
    total = causes.agg(F.sum("hours").alias("total"))
    return causes.crossJoin(total).select("cause", "destination", "readings", "hours", F.when(F.col("total") != 0, F.col("hours") / F.col("total")).alias("share"))


def _shift_number(ts: str = "timestamp") -> Column:
    """Work shifts counted through: two for each day since 1970."""
    day, shift = shift_of(ts)
    return F.unix_date(day) * 2 + shift - 1


def _held_at_shift_ends(events: DataFrame, key: str, shifts: DataFrame) -> DataFrame:
    """For every shift in ``shifts``, each entity's latest row before its end, however old.

    The last row of each entity and shift comes first, which leaves little to carry into later shifts.  Rows are carried
    along the ``place`` of shifts that exist, so one reading with a wrong date adds one shift and not all up to it.
    """
    rest = [c for c in events.columns if c not in (key, "timestamp", "date_key")]
    last = events.groupBy(key, _shift_number().alias("number")).agg(F.max(F.struct("timestamp", *rest)).alias("row")).join(
        shifts, "number").select(key, "place", *(F.col(f"row.{c}").alias(c) for c in rest))
    until = F.lead("place").over(Window.partitionBy(key).orderBy("place"))
    end = shifts.agg((F.max("place") + 1).alias("end"))
    held = last.withColumn("until", until).crossJoin(end).select(
        *rest, F.explode(F.sequence("place", F.coalesce("until", "end") - 1)).alias("at_place"))
    return held.join(shifts.withColumnRenamed("place", "at_place"), "at_place")


def shift_summary(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame) -> DataFrame:
    """Production, fleet use and shipping in every work shift, and stock and barges at its end."""
    number = _shift_number().alias("number")
    shifts = hauling.select(number).distinct().union(stockpile.select(number).distinct()).union(barge.select(number).distinct()).distinct()
    # There are two shifts a day, so one task numbers them all.
    shifts = materialize(shifts.withColumn("place", F.row_number().over(Window.orderBy("number"))))
    trucks = hauling.groupBy(number, "truck_id").agg(
        F.sum(F.when(equals_exact("status", "unloaded"), F.col("payload_ton").cast("decimal(38,8)"))).alias("tons"),
        F.max(not_equal_exact("status", "idle")).alias("works"))
    known = F.col("truck_id").isNotNull()
    hauled = trucks.groupBy("number").agg(
        F.sum("tons").cast("double").alias("total_tonnage"), F.count_if(known & F.col("works")).alias("working"), F.count_if(known).alias("trucks"))
    shipped = barge.groupBy(number).agg(exact_sum(F.when(in_exact("status", ("loaded", "departed")), F.col("loaded_tonnage"))).alias("total_shipped"))
    stock = _held_at_shift_ends(stockpile, "stockpile_id", shifts).groupBy("number").agg(
        exact_sum("estimated_tonnage").alias("stock_on_hand"), F.count_if(F.col("level_percentage") < 30).alias("low_stockpiles"))
    barges = _held_at_shift_ends(barge, "barge_id", shifts).groupBy("number").agg(F.count_if(F.col("status") == "loading").alias("barges_loading"))
    joined = shifts.drop("place")
    for part in (hauled, shipped, stock, barges):
        joined = joined.join(part, "number", "left")
    return joined.select(
        F.date_from_unix_date(F.floor(F.col("number") / 2).cast("int")).alias("shift_date"), (F.pmod("number", F.lit(2)) + 1).cast("int").alias("shift"),
        "total_tonnage", (F.col("total_tonnage") / DAILY_TARGET_TON).alias("tonnage_vs_target"),
        F.coalesce(safe_divide("working", "trucks"), F.lit(0.0)).alias("truck_utilization"), "total_shipped", "stock_on_hand",
        F.coalesce("low_stockpiles", F.lit(0)).alias("low_stockpiles"), F.coalesce("barges_loading", F.lit(0)).alias("barges_loading"))
