"""The supply-chain graph: entity vertices with their latest state, edges, and co-occurring pairs.

Trucks fill stockpiles (at their route's destination) and stockpiles load barges (at jetties in their
location).  Vertices and edges are plain DataFrames; edges come from distinct pairs pre-aggregated on the
event tables before the small master-data joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.operators.joins import small
from coalflow.operators.latest import latest_per_key


def entity_edges(hauling: DataFrame, barge: DataFrame, dim_route: DataFrame, dim_stockpile: DataFrame,
                 dim_jetty: DataFrame) -> DataFrame:
    """'fills' edges (truck -> stockpile) and 'loads' edges (stockpile -> barge), distinct, ids as stored."""
    piles = dim_stockpile.select("stockpile_id", "location")
    truck_routes = hauling.select("truck_id", "route").distinct()
    fills = (
        truck_routes.join(small(dim_route.select(F.col("route_name").alias("route"), "destination")), on="route")
        .join(small(piles.withColumnRenamed("location", "destination")), on="destination")
        .select(F.lit("fills").alias("edge_type"), F.col("truck_id").alias("src_id"),
                F.col("stockpile_id").alias("dst_id"))
    )
    barge_jetties = barge.select("barge_id", "jetty_id").distinct()
    loads = (
        barge_jetties.join(small(dim_jetty.select("jetty_id", "location")), on="jetty_id")
        .join(small(piles), on="location")
        .select(F.lit("loads").alias("edge_type"), F.col("stockpile_id").alias("src_id"),
                F.col("barge_id").alias("dst_id"))
    )
    return fills.unionByName(loads).distinct()


def entity_states(hauling: DataFrame, stockpile: DataFrame, barge: DataFrame, as_of: datetime | str) -> DataFrame:
    """One vertex per truck, stockpile and barge with its latest properties; absent properties are null."""
    trucks = latest_per_key(hauling, "truck_id", as_of).select(
        F.lit("truck").alias("entity_type"), F.col("truck_id").alias("entity_id"), "timestamp", "status",
        "payload_ton")
    piles = latest_per_key(stockpile, "stockpile_id", as_of).select(
        F.lit("stockpile").alias("entity_type"), F.col("stockpile_id").alias("entity_id"), "timestamp",
        "level_percentage", "temperature_celsius")
    barges = latest_per_key(barge, "barge_id", as_of).select(
        F.lit("barge").alias("entity_type"), F.col("barge_id").alias("entity_id"), "timestamp", "status",
        "loaded_tonnage", "jetty_id")
    out = trucks.unionByName(piles, allowMissingColumns=True).unionByName(barges, allowMissingColumns=True)
    return out.select("entity_type", "entity_id", "timestamp", "status", "payload_ton", "level_percentage",
                      "temperature_celsius", "loaded_tonnage", "jetty_id")


def related_entities(hauling: DataFrame, barge: DataFrame) -> DataFrame:
    """Truck-route and barge-jetty pairs seen together, with how many readings carry each pair."""
    trucks = hauling.where(F.col("route").isNotNull()).groupBy("truck_id", "route").agg(
        F.count(F.lit(1)).alias("readings")).select(
        F.lit("truck_route").alias("pair_type"), F.col("truck_id").alias("left_id"),
        F.col("route").alias("right_id"), "readings")
    barges = barge.where(F.col("jetty_id").isNotNull()).groupBy("barge_id", "jetty_id").agg(
        F.count(F.lit(1)).alias("readings")).select(
        F.lit("barge_jetty").alias("pair_type"), F.col("barge_id").alias("left_id"),
        F.col("jetty_id").alias("right_id"), "readings")
    return trucks.unionByName(barges)
