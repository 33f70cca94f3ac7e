"""Data-quality checks against the data dictionary: status derivation, ETA recomputation, rule counts.

Text is compared exactly, so case, padding and dash variants count as breaking the dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coalflow.functions.columns import MICROS_PER_HOUR, in_exact
from coalflow.operators.joins import small
from coalflow.operators.parallel import by_whole_row

# Haul-cycle phases in physical order, and the status each phase implies.
PHASES = ("loading", "hauling", "queuing", "unloading", "unloaded", "returning", "idle")
PHASE_STATUS = {"loading": "loading", "hauling": "loaded", "queuing": "loaded", "unloading": "unloading",
                "unloaded": "unloaded", "returning": "empty", "idle": "idle"}
HAULING_STATUSES = ("loading", "loaded", "unloading", "unloaded", "empty", "idle")
BARGE_STATUSES = ("waiting", "loading", "loaded", "departed")
DEFAULT_RATE_TPH = 900.0


def derived_status(phase: str = "cycle_phase") -> Column:
    expr = None
    for p, s in PHASE_STATUS.items():
        cond = F.col(phase) == p
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr


def derive_status_from_phase(hauling: DataFrame) -> DataFrame:
    """Each reading with a known phase beside the status its phase implies, and whether they match."""
    rows = hauling.where(F.col("cycle_phase").isin(*PHASES))
    d = derived_status()
    return rows.select(
        "truck_id", "timestamp", "cycle_phase", "status", d.alias("derived_status"),
        F.coalesce(F.col("status") == d, F.lit(False)).alias("matches"),
    )


def recompute_eta(barge: DataFrame) -> DataFrame:
    """Each barge reading's expected completion recomputed from tonnage and rate, against the stored one.

    ETA = timestamp + max(0, target - loaded) / rate hours, using 900 t/h when the rate is not positive,
    truncated to the microsecond; null when the target or the loaded tonnage is null.
    """
    rate = F.when(F.col("loading_rate_tph") > 0, F.col("loading_rate_tph")).otherwise(F.lit(DEFAULT_RATE_TPH))
    missing = F.col("target_tonnage") - F.col("loaded_tonnage")
    remaining = F.when(missing.isNotNull(), F.greatest(F.lit(0.0), missing))  # greatest() would pass over a null
    # Microseconds to add, computed exactly in decimal: remaining * 3.6e9 / rate.
    offset = remaining.cast("decimal(20,6)") * F.lit(MICROS_PER_HOUR) / rate.cast("decimal(20,6)")
    eta = F.timestamp_micros(F.unix_micros("timestamp") + F.floor(offset).cast("long"))
    out = barge.select("barge_id", "timestamp", "eta_completion", eta.alias("derived_eta"))
    gap = (F.unix_micros("eta_completion") - F.unix_micros("derived_eta")).cast("double") / F.lit(1e6)
    return out.withColumn("eta_gap_seconds", gap)


def _count_failures(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, failing_rows)").select(
        F.lit(table).alias("table_name"), "check_name", "failing_rows")


def _repeated_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, by a count of each whole row."""
    groups = by_whole_row(df, df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("failing_rows")).select(
        F.lit(table).alias("table_name"), F.lit("repeated_rows").alias("check_name"), "failing_rows")


def _known(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    ids = small(dim.select(F.col(dim_key).alias("_known_id")).distinct())
    return df.join(ids, df[key] == ids["_known_id"], "left").withColumn(flag, F.col("_known_id").isNotNull()).drop(
        "_known_id")


def event_quality_report(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, dim_truck: DataFrame,
                         dim_route: DataFrame, dim_stockpile: DataFrame, dim_barge: DataFrame,
                         dim_jetty: DataFrame) -> DataFrame:
    """Rows breaking each dictionary rule, per table and check; every check is listed, zeros included."""
    h = _known(hauling, "truck_id", dim_truck, "truck_id", "_truck_ok")
    h = _known(h, "route", dim_route, "route_name", "_route_ok")
    lat, lon = F.col("latitude"), F.col("longitude")
    hauling_checks = _count_failures("hauling_events", h, {
        "unknown_truck": ~F.col("_truck_ok"),
        "unknown_route": F.col("route").isNotNull() & ~F.col("_route_ok"),
        "bad_status": F.col("status").isNotNull() & ~in_exact("status", HAULING_STATUSES),
        "bad_phase": F.col("cycle_phase").isNotNull() & ~in_exact("cycle_phase", PHASES),
        "bad_speed": (F.col("speed_kmh") < 0) | (F.col("speed_kmh") > 100),
        "bad_position": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
    })
    s = _known(stockpile, "stockpile_id", dim_stockpile, "stockpile_id", "_pile_ok")
    lv, tons, cap = F.col("level_percentage"), F.col("estimated_tonnage"), F.col("max_capacity_ton")
    stock_checks = _count_failures("stockpile_events", s, {
        "unknown_stockpile": ~F.col("_pile_ok"),
        "bad_level": lv.isNull() | (lv < 0) | (lv > 100),
        "bad_tonnage": tons.isNull() | lv.isNull() | cap.isNull() | (F.abs(tons - lv / 100 * cap) > 1),
    })
    b = _known(barge, "barge_id", dim_barge, "barge_id", "_barge_ok")
    b = _known(b, "jetty_id", dim_jetty, "jetty_id", "_jetty_ok")
    target = F.col("target_tonnage")
    barge_checks = _count_failures("barge_loading_events", b, {
        "unknown_barge": ~F.col("_barge_ok"),
        "unknown_jetty": F.col("jetty_id").isNull() | ~F.col("_jetty_ok"),
        "bad_status": ~in_exact("status", BARGE_STATUSES),
        "zero_target": target.isNull() | (target == 0),
    })
    return (
        hauling_checks.unionByName(_repeated_rows("hauling_events", hauling))
        .unionByName(stock_checks).unionByName(_repeated_rows("stockpile_events", stockpile))
        .unionByName(barge_checks).unionByName(_repeated_rows("barge_loading_events", barge))
    )
