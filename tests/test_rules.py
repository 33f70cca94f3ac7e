"""The generic rule evaluator and the parallelism helper."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F
from coalflow.plans.alerts import Rule, evaluate_rules, stockpile_rules
from coalflow.sources.tables import STOCKPILE

T = datetime(2025, 6, 14, 12, 0)


def test_one_alert_per_firing_rule_and_reading(spark):
    # Made-up readings: one low and hot, one overfilled, one normal, one with nulls, one repeated.
    rows = [("SP-1", T, 20.0, 1.0, 100.0, "G", 65.0), ("SP-2", T, 95.0, 1.0, 100.0, "G", 40.0),
            ("SP-3", T, 70.0, 1.0, 100.0, "G", 40.0), ("SP-4", T, None, None, None, None, None),
            ("SP-5", T, 40.0, 1.0, 100.0, "G", 55.0), ("SP-5", T, 40.0, 1.0, 100.0, "G", 55.0)]
    df = spark.createDataFrame(rows, STOCKPILE)
    got = sorted((r.entity_id, r.rule, r.severity, r.value)
                 for r in evaluate_rules(df, stockpile_rules()).collect())
    assert got == [
        ("SP-1", "HIGH_TEMPERATURE", "CRITICAL", 65.0), ("SP-1", "LOW_LEVEL", "CRITICAL", 20.0),
        ("SP-2", "OVERFILL", "CRITICAL", 95.0),
        ("SP-5", "HIGH_TEMPERATURE", "WARNING", 55.0), ("SP-5", "HIGH_TEMPERATURE", "WARNING", 55.0),
        ("SP-5", "LOW_LEVEL", "WARNING", 40.0), ("SP-5", "LOW_LEVEL", "WARNING", 40.0),
    ]
    rules = [replace(r, enabled=r.name != "HIGH_TEMPERATURE") for r in stockpile_rules()]
    assert {r.rule for r in evaluate_rules(df, rules).collect()} == {"LOW_LEVEL", "OVERFILL"}
    custom = Rule("FULL_HOT", "stockpile", "stockpile_id", (F.col("level_percentage") > 50)
                  & (F.col("temperature_celsius") > 50), F.col("temperature_celsius"), F.lit("WARNING"),
                  F.lit("hot and full"))
    assert evaluate_rules(df, [custom]).count() == 0
