"""coalflow: Spark-native analytics for coal-haulage telemetry.

Haul trucks carry coal from pits to stockpiles, stockpiles feed barges at jetties, and every asset streams
readings.  This package turns those readings into typed event tables, current state per asset, a star schema
with reusable measures, dashboard and report datasets, threshold and duration alerts, and supply-chain
analyses.  Everything is expressed with Spark DataFrames so that Catalyst plans it and the work spreads over a
cluster: no step collects facts to the driver.

Layout
------
``sources``    table schemas, readers, JSON ingestion and export, lake writes and retention
``functions``  column expressions: exact rounding, safe division, UTC calendar and time arithmetic
``operators``  reusable relational operators: latest row per key, ordered sequences, runs, as-of lookups
``plans``      the queries themselves: tiles, explorations, star schema, measures, reports, alerts, analyses
``streaming``  Structured Streaming jobs: ingestion, current state, lake mirror, live trend and alerts
``jobs``       one function per named query taking ``(spark, root)``, where ``root`` holds the tables
"""

__version__ = "0.1.0"
