"""Readings summed up to episodes: alert incidents and haul cycles."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coalflow.functions.clock import instant, ts_lit, upto
from coalflow.functions.columns import MICROS_PER_MINUTE
from coalflow.operators.runs import row_order
from coalflow.operators.sequence import BUCKET, DEFAULT_BUCKET_SECONDS, local_segments, number_partials
from coalflow.plans.alerts import evaluate_rules, slow_loading_alerts, stockpile_rules
from coalflow.plans.conform import with_known
from coalflow.plans.quality import PHASES
from coalflow.session import materialize

# Rules whose worst value is the lowest; for the others it is the highest.
WORST_IS_LOWEST = ("LOW_LEVEL", "SLOW_LOADING")


def alert_incidents(stockpile: DataFrame, barge: DataFrame, as_of: datetime | str, quiet_minutes: int = 60) -> DataFrame:
    """Repeated threshold alerts of one rule and entity as incidents, which end when it is quiet for longer than
    ``quiet_minutes``.

    Columns: rule, entity_id, start_time, end_time, readings (distinct times), worst_value, severity, is_open.

    Alerts within one span of ``quiet_minutes`` always belong together, so they are summed up per span before
    anything is sorted; only these sums are put in order per entity.
    """
    quiet = quiet_minutes * MICROS_PER_MINUTE
    alerts = evaluate_rules(upto(stockpile, as_of), stockpile_rules()).unionByName(slow_loading_alerts(upto(barge, as_of)))
    worst = F.when(F.col("rule").isin(*WORST_IS_LOWEST), F.min("value")).otherwise(F.max("value")).alias("worst_value")
    # "CRITICAL" comes before "WARNING".
    severity = F.min("severity").alias("severity")
    at = F.unix_micros("timestamp")
    moments = alerts.groupBy("rule", "entity_id", at.alias("at"), F.floor(at / quiet).alias("span")).agg(worst, severity)
    spans = moments.groupBy("rule", "entity_id", "span").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("readings"), F.min("worst_value").alias("least"),
        F.max("worst_value").alias("most"), severity)
    in_order = Window.partitionBy("rule", "entity_id").orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > quiet, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("incident", F.sum("begins").over(in_order))
    incidents = numbered.groupBy("rule", "entity_id", "incident").agg(
        F.timestamp_micros(F.min("first")).alias("start_time"), F.timestamp_micros(F.max("last")).alias("end_time"), F.sum("readings").alias("readings"),
        F.when(F.col("rule").isin(*WORST_IS_LOWEST), F.min("least")).otherwise(F.max("most")).alias("worst_value"), severity)
    still = F.col("end_time") >= ts_lit(instant(as_of) - timedelta(minutes=quiet_minutes))
    return incidents.drop("incident").withColumn("is_open", still)


def haul_cycles(hauling: DataFrame, max_gap_minutes: int = 30, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per haul cycle of each truck: the minutes spent in every phase, and the load delivered.

    A cycle ends with the last of consecutive unloaded readings.  Phases are read in any spelling; readings without a known
    one don't count, and of a truck's readings at one time only the greatest does.  A reading lasts until the truck's
    next one, or no time if that is more than ``max_gap_minutes`` away.  Route and tons come from the first unloaded
    reading that has them.

    Readings are sorted within a truck's time buckets and summed up there to parts of cycles; what crosses a bucket's edge
    is settled among these parts.
    """
    order = row_order(hauling.drop("date_key"), "truck_id")[1:]
    readings = hauling.withColumn("_phase", with_known("cycle_phase", PHASES)).where(F.col("_phase").isNotNull())
    single = readings.groupBy("truck_id", "timestamp").agg(F.max(F.struct(*order, "_phase")).alias("_r")).select(
        "truck_id", "timestamp", F.col("_r._phase").alias("phase"), "_r.route", "_r.payload_ton")

    def new_cycle(before, now):
        return (before["phase"] == "unloaded") & (now["phase"] != "unloaded")

    rows = local_segments(single, ["truck_id"], ["timestamp"], ["phase"], new_cycle, bucket_seconds=bucket_seconds)
    at, limit = F.unix_micros("timestamp"), max_gap_minutes * MICROS_PER_MINUTE
    following = F.lead(at).over(Window.partitionBy("truck_id", BUCKET).orderBy("timestamp"))
    rows = rows.withColumn("_at", at).withColumn("_gap", following - F.col("_at"))
    lasts = F.when(F.col("_gap") <= limit, F.col("_gap")).otherwise(0)
    of_phase = {p: F.col("phase") == p for p in PHASES}
    unloaded = of_phase["unloaded"]
    parts = rows.groupBy("truck_id", BUCKET, "_lc").agg(
        F.min_by("_cur", "timestamp").alias("_first"), F.max_by("_cur", "timestamp").alias("_last"),
        F.min("_at").alias("_start"), F.max("_at").alias("_end"),
        F.min(F.when(unloaded & F.col("route").isNotNull(), F.struct("timestamp", "route"))).alias("_route"),
        F.min(F.when(unloaded & F.col("payload_ton").isNotNull(), F.struct("timestamp", "payload_ton"))).alias("_tons"),
        F.max(unloaded).alias("is_complete"), *[F.sum(F.when(held, lasts).otherwise(0)).alias(p) for p, held in of_phase.items()])
    parts = number_partials(materialize(parts), ["truck_id"], new_cycle)
    # The last reading of a bucket lasts until the first one of the truck's next bucket.
    in_order = Window.partitionBy("truck_id").orderBy("_start")
    over_edge = F.when(F.lead(BUCKET).over(in_order) != F.col(BUCKET), F.lead("_start").over(in_order) - F.col("_end"))
    parts = parts.withColumn("_edge", over_edge).withColumn("_edge", F.when(F.col("_edge") <= limit, F.col("_edge")).otherwise(0))
    minutes = {p: F.sum(F.col(p) + F.when(F.col("_last.phase") == p, F.col("_edge")).otherwise(0)) for p in PHASES}
    minutes["unloading"] = minutes["unloading"] + minutes.pop("unloaded")
    return parts.groupBy("truck_id", F.col("_seg").cast("int").alias("cycle_no")).agg(
        F.timestamp_micros(F.min("_start")).alias("start_time"), F.timestamp_micros(F.max("_end")).alias("end_time"),
        F.min("_route")["route"].alias("route"), F.min("_tons")["payload_ton"].alias("delivered_tons"),
        *[(total / MICROS_PER_MINUTE).alias(f"{p}_minutes") for p, total in minutes.items()], F.max("is_complete").alias("is_complete"))
