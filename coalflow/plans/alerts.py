"""Alerts: threshold rules on readings, duration rules on runs, and a cross-entity starvation rule.

Every alert has the same columns: rule, entity_type, entity_id, timestamp, value, severity, message.
Comparisons are strict and a null value fires nothing.  Threshold rules are stateless filters, so they run
per row wherever the data is; duration rules use :func:`coalflow.operators.runs.state_runs`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coalflow.functions.clock import DAY, instant, lookback, upto
from coalflow.functions.columns import exact, hours_between
from coalflow.operators.latest import latest_per_key
from coalflow.operators.runs import open_runs, row_order, state_runs
from coalflow.operators.sequence import ordered_neighbors
from coalflow.operators.topk import ranked


@dataclass(frozen=True)
class Rule:
    """A threshold rule: when ``fires`` holds on a reading, one alert with this rule's fields.

    ``value``, ``severity`` and ``message`` are Column expressions over the reading; ``entity_id`` names the
    key column.  Rules are plain data, so operators can add, disable or change them without new code.
    """

    name: str
    entity_type: str
    entity_id: str
    fires: Column
    value: Column
    severity: Column
    message: Column
    enabled: bool = True


def evaluate_rules(readings: DataFrame, rules: list[Rule], timestamp: str = "timestamp") -> DataFrame:
    """One alert per reading and enabled rule that fires, in one pass over the readings.

    Every rule becomes a struct that is null unless it fires; the array of them is exploded, so a reading
    that matches two rules gives two alerts and one that matches none gives none.
    Columns: rule, entity_type, entity_id, timestamp, value, severity, message.
    """
    active = [r for r in rules if r.enabled]
    candidates = F.array(*[
        F.when(F.coalesce(r.fires, F.lit(False)), F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.entity_type).alias("entity_type"),
            F.col(r.entity_id).cast("string").alias("entity_id"), r.value.cast("double").alias("value"),
            r.severity.cast("string").alias("severity"), r.message.cast("string").alias("message"),
        )) for r in active
    ])
    fired = readings.select(F.col(timestamp).alias("_ts"),
                            F.explode(F.filter(candidates, lambda a: a.isNotNull())).alias("_a"))
    return fired.select("_a.rule", "_a.entity_type", "_a.entity_id", F.col("_ts").alias("timestamp"), "_a.value",
                        "_a.severity", "_a.message")


def low_level_rule() -> Rule:
    """Level below 50 %: CRITICAL below 30, else WARNING."""
    lv = F.col("level_percentage")
    return Rule("LOW_LEVEL", "stockpile", "stockpile_id", lv < 50, lv,
                F.when(lv < 30, "CRITICAL").otherwise("WARNING"),
                _text("Stockpile ", F.col("stockpile_id"), " level is ", lv, "%"))


def overfill_rule() -> Rule:
    """Level above 90 %: CRITICAL."""
    lv = F.col("level_percentage")
    return Rule("OVERFILL", "stockpile", "stockpile_id", lv > 90, lv, F.lit("CRITICAL"),
                _text("Stockpile ", F.col("stockpile_id"), " is overfilled at ", lv, "%"))


def temperature_rule() -> Rule:
    """Temperature above 50 °C: CRITICAL above 60, else WARNING."""
    t = F.col("temperature_celsius")
    return Rule("HIGH_TEMPERATURE", "stockpile", "stockpile_id", t > 50, t,
                F.when(t > 60, "CRITICAL").otherwise("WARNING"),
                _text("Stockpile ", F.col("stockpile_id"), " temperature is ", t, " C"))


def slow_loading_rule(limit: float = 700.0) -> Rule:
    """Loading readings below ``limit`` t/h; rows not loading have a zero rate by design and are excluded."""
    rate = F.col("loading_rate_tph")
    return Rule("SLOW_LOADING", "barge", "barge_id", (F.col("status") == "loading") & (rate < limit), rate,
                F.lit("WARNING"), _text("Barge ", F.col("barge_id"), " is loading at ", rate, " t/h"))


def stockpile_rules() -> list[Rule]:
    return [low_level_rule(), overfill_rule(), temperature_rule()]


def _text(*parts) -> Column:
    """A readable message: literal text and values, numbers written as plain decimal text."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _whole_minutes() -> Column:
    """Whole minutes of a run, for messages."""
    return F.floor((F.unix_micros("run_end") - F.unix_micros("run_start")) / F.lit(60_000_000)).cast("long")


def _alerts(df: DataFrame, rule: str, entity_type: str, entity_id: str, value: Column, severity: Column,
            message: Column, timestamp: str = "timestamp") -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(entity_type).alias("entity_type"),
        F.col(entity_id).alias("entity_id"),
        F.col(timestamp).alias("timestamp"),
        value.cast("double").alias("value"),
        severity.alias("severity"),
        message.alias("message"),
    )


def low_level_alerts(stockpile: DataFrame) -> DataFrame:
    return evaluate_rules(stockpile, [low_level_rule()])


def overfill_alerts(stockpile: DataFrame) -> DataFrame:
    return evaluate_rules(stockpile, [overfill_rule()])


def temperature_alerts(stockpile: DataFrame) -> DataFrame:
    return evaluate_rules(stockpile, [temperature_rule()])


def slow_loading_alerts(barge: DataFrame, limit: float = 700.0) -> DataFrame:
    return evaluate_rules(barge, [slow_loading_rule(limit)])


def alert_low_level(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    return low_level_alerts(upto(stockpile, as_of))


def alert_overfill(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    return overfill_alerts(upto(stockpile, as_of))


def alert_temperature(stockpile: DataFrame, as_of: datetime | str) -> DataFrame:
    return temperature_alerts(upto(stockpile, as_of))


def alert_slow_loading(barge: DataFrame, as_of: datetime | str) -> DataFrame:
    return slow_loading_alerts(upto(barge, as_of))


def alert_rate_drop(barge: DataFrame, as_of: datetime | str, drop: float = 0.4) -> DataFrame:
    """Loading rate falling by ``drop`` or more between consecutive loading readings of a barge."""
    rows = upto(barge, as_of)
    seq = ordered_neighbors(rows, ["barge_id"], row_order(rows, "barge_id"),
                            payload=["status", "loading_rate_tph"])
    prev_rate, rate = F.col("_prev.loading_rate_tph"), F.col("loading_rate_tph")
    eligible = (
        (F.col("status") == "loading") & (F.col("_prev.status") == "loading")
        & rate.isNotNull() & prev_rate.isNotNull() & (prev_rate > 0)
    )
    # Compared exactly: (prev - rate) >= drop * prev.
    fired = seq.where(eligible & ((exact(prev_rate) - exact(rate)) >= F.lit(drop).cast("decimal(10,4)") * exact(prev_rate)))
    fraction = (prev_rate - rate) / prev_rate
    msg = _text("Barge ", F.col("barge_id"), " loading rate fell from ", prev_rate, " to ", rate, " t/h")
    return _alerts(fired, "RATE_DROP", "barge", "barge_id", fraction, F.lit("WARNING"), msg)


def _duration_alerts(runs: DataFrame, key: str, rule: str, entity_type: str, value: Column, keep: Column,
                     open_only: bool, message: Column) -> DataFrame:
    fired = runs.where(keep)
    if open_only:
        fired = fired.where(F.col("is_open"))
    return _alerts(fired, rule, entity_type, key, value, F.lit("WARNING"), message, timestamp="run_start")


def alert_idle_truck(hauling: DataFrame, as_of: datetime | str, minutes: float = 30, open_only: bool = False
                     ) -> DataFrame:
    """Idle runs (status exactly 'idle') longer than ``minutes``; value is the run's minutes."""
    runs = (open_runs if open_only else state_runs)(hauling, "truck_id", "status", as_of)
    length = F.unix_micros("run_end") - F.unix_micros("run_start")
    keep = (F.col("status") == "idle") & (length > F.lit(int(minutes * 60_000_000)))
    msg = _text("Truck ", F.col("truck_id"), " idle for ", _whole_minutes(), " minutes")
    return _duration_alerts(runs, "truck_id", "IDLE_TRUCK", "truck", F.col("minutes"), keep, open_only, msg)


def alert_stuck_sensor(stockpile: DataFrame, as_of: datetime | str, hours: float = 6, open_only: bool = False
                       ) -> DataFrame:
    """Runs of an exactly unchanged, non-null level longer than ``hours``; value is the run's hours."""
    runs = (open_runs if open_only else state_runs)(stockpile, "stockpile_id", "level_percentage", as_of)
    length = F.unix_micros("run_end") - F.unix_micros("run_start")
    keep = F.col("level_percentage").isNotNull() & (length > F.lit(int(hours * 3_600_000_000)))
    h = hours_between("run_start", "run_end")
    msg = _text("Stockpile ", F.col("stockpile_id"), " level stuck at ", F.col("level_percentage"), "% for ",
                _whole_minutes(), " minutes")
    return _duration_alerts(runs, "stockpile_id", "STUCK_SENSOR", "stockpile", h, keep, open_only, msg)


def alert_barge_wait(barge: DataFrame, as_of: datetime | str, hours: float = 4, open_only: bool = False
                     ) -> DataFrame:
    """Waiting runs (status exactly 'waiting') longer than ``hours``; value is the run's hours."""
    runs = (open_runs if open_only else state_runs)(barge, "barge_id", "status", as_of)
    length = F.unix_micros("run_end") - F.unix_micros("run_start")
    keep = (F.col("status") == "waiting") & (length > F.lit(int(hours * 3_600_000_000)))
    h = hours_between("run_start", "run_end")
    msg = _text("Barge ", F.col("barge_id"), " waiting for ", _whole_minutes(), " minutes")
    return _duration_alerts(runs, "barge_id", "BARGE_WAIT", "barge", h, keep, open_only, msg)


def feeding_jetties(dim_stockpile: DataFrame, dim_jetty: DataFrame) -> DataFrame:
    """(stockpile_id, jetty_id) pairs: a stockpile feeds the jetties in its exact location."""
    return dim_stockpile.select("stockpile_id", "location").join(
        dim_jetty.select("jetty_id", "location"), on="location", how="inner"
    ).select("stockpile_id", "jetty_id")


def starved_barge_alerts(latest_stock: DataFrame, latest_barge: DataFrame, dim_stockpile: DataFrame,
                         dim_jetty: DataFrame) -> DataFrame:
    """A stockpile below 30 % while a barge waits at a jetty it feeds; one alert per (stockpile, barge).

    Works on current states (one row per entity), which stay small whatever the history length.
    """
    low = latest_stock.where(F.col("level_percentage") < 30).select("stockpile_id", "timestamp", "level_percentage")
    waiting = latest_barge.where(F.col("status") == "waiting").select("barge_id", "jetty_id")
    pairs = low.join(feeding_jetties(dim_stockpile, dim_jetty), on="stockpile_id", how="inner")
    fired = pairs.join(waiting, on="jetty_id", how="inner")
    msg = _text("Stockpile ", F.col("stockpile_id"), " at ", F.col("level_percentage"), "% while barge ",
                F.col("barge_id"), " waits at ", F.col("jetty_id"))
    return fired.select(
        F.lit("STARVED_BARGE").alias("rule"), F.lit("stockpile").alias("entity_type"),
        F.col("stockpile_id").alias("entity_id"), "barge_id", "timestamp",
        F.col("level_percentage").alias("value"), F.lit("WARNING").alias("severity"), msg.alias("message"),
    )


def alert_starved_barge(stockpile: DataFrame, barge: DataFrame, dim_stockpile: DataFrame, dim_jetty: DataFrame,
                        as_of: datetime | str) -> DataFrame:
    return starved_barge_alerts(latest_per_key(stockpile, "stockpile_id", as_of),
                                latest_per_key(barge, "barge_id", as_of), dim_stockpile, dim_jetty)


def tile_active_alerts(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, dim_stockpile: DataFrame,
                       dim_jetty: DataFrame, as_of: datetime | str) -> DataFrame:
    """Every alert that holds at ``as_of``: threshold rules on each entity's latest row, duration rules on
    runs still open, and the starvation rule.  Duplicates are kept; the row count is the alert count."""
    latest_s = latest_per_key(stockpile, "stockpile_id", as_of)
    latest_b = latest_per_key(barge, "barge_id", as_of)
    parts = [
        evaluate_rules(latest_s, stockpile_rules()),
        slow_loading_alerts(latest_b),
        alert_idle_truck(hauling, as_of, open_only=True),
        alert_stuck_sensor(stockpile, as_of, open_only=True),
        alert_barge_wait(barge, as_of, open_only=True),
        starved_barge_alerts(latest_s, latest_b, dim_stockpile, dim_jetty).drop("barge_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "entity_type", "entity_id", "timestamp", "value", "severity")


# Rules that come first after severity, in this order; the others follow alphabetically.
ISSUE_RULE_ORDER = ("HIGH_TEMPERATURE", "LOW_LEVEL", "IDLE_TRUCK")


def top_issues(active: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most pressing alerts: severity, then heat, low stock and idle trucks, then value."""
    sev = F.when(F.col("severity") == "CRITICAL", 0).when(F.col("severity") == "WARNING", 1).otherwise(2)
    rule_rank = F.when(F.col("rule") == ISSUE_RULE_ORDER[0], 0)
    for i, r in enumerate(ISSUE_RULE_ORDER[1:], start=1):
        rule_rank = rule_rank.when(F.col("rule") == r, i)
    rule_rank = rule_rank.otherwise(len(ISSUE_RULE_ORDER))
    keyed = active.withColumn("_sev", sev).withColumn("_rule", rule_rank)
    order = [F.col("_sev"), F.col("_rule"), F.col("rule"), F.col("value").desc_nulls_last(),
             F.col("entity_id").asc_nulls_last(), F.col("timestamp").asc_nulls_last()]
    top = ranked(keyed, order, k)
    return top.select(F.col("rank_no").cast("int"), "rule", "entity_type", "entity_id", "timestamp", "value",
                      "severity")


# Recommended operator action per alert kind: (rule, severity or None for any) -> (action, priority).
ACTIONS = (
    ("HIGH_TEMPERATURE", "CRITICAL", "TriggerSafetyProtocol", 1),
    ("STARVED_BARGE", None, "RedirectTrucks", 2),
    ("RATE_DROP", None, "CreateMaintenanceTicket", 3),
)


def recommend_actions(stockpile: DataFrame, barge: DataFrame, dim_stockpile: DataFrame, dim_jetty: DataFrame,
                      as_of: datetime | str, lookback_span: timedelta = DAY) -> DataFrame:
    """Recommended actions for the last day's heat and rate-drop alerts and the current starvation alerts,
    ordered by priority, then newest first."""
    recent_s = lookback(stockpile, as_of, lookback_span)
    heat = temperature_alerts(recent_s)
    drops = alert_rate_drop(barge, as_of)
    drops = drops.where(F.col("timestamp") > F.lit(instant(as_of) - lookback_span))
    starved = alert_starved_barge(stockpile, barge, dim_stockpile, dim_jetty, as_of).drop("barge_id")
    alerts = heat.unionByName(drops).unionByName(starved)
    action = priority = None
    for rule, severity, name, prio in ACTIONS:
        cond = F.col("rule") == rule
        if severity is not None:
            cond = cond & (F.col("severity") == severity)
        action = F.when(cond, F.lit(name)) if action is None else action.when(cond, F.lit(name))
        priority = F.when(cond, F.lit(prio)) if priority is None else priority.when(cond, F.lit(prio))
    out = alerts.select(action.alias("action"), priority.cast("int").alias("priority"), "rule", "entity_id",
                        "timestamp").where(F.col("action").isNotNull())
    return out.orderBy(F.col("priority"), F.col("timestamp").desc(), F.col("entity_id"))
