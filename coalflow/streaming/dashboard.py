"""Dashboard refresh: recompute every live tile over the landed events at the time of the refresh.

The tiles are batch queries over the landed tables (rolling 24-hour windows and latest states are not
streaming aggregates).  A Spark trigger drives the refresh: a rate source ticks every interval, and each
micro-batch recomputes all tiles at its own time and replaces the published tile tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coalflow.functions.clock import instant
from coalflow.plans import alerts, dashboard, star
from coalflow.sources.tables import Lake

REFRESH_INTERVAL = "30 seconds"


def dashboard_tiles(lake: Lake, as_of: datetime | str) -> dict[str, DataFrame]:
    """Every live tile at ``as_of``, by name."""
    h, s, b = lake.hauling, lake.stockpile, lake.barge
    return {
        "total_tonnage": dashboard.tile_total_tonnage(h, as_of),
        "active_trucks": dashboard.tile_active_trucks(h, as_of),
        "loaded_speed": dashboard.tile_loaded_speed(h, as_of),
        "truck_map": dashboard.tile_truck_map(h, as_of),
        "hauling_trend": dashboard.tile_hauling_trend(h, as_of),
        "stockpile_levels": dashboard.tile_stockpile_levels(s, as_of),
        "barge_status": dashboard.tile_barge_status(b, as_of),
        "top_trucks": dashboard.tile_top_trucks(h, as_of),
        "temperature": dashboard.tile_temperature(s, as_of),
        "event_feed": dashboard.tile_event_feed(h, s, b, as_of),
        "cycle_time": dashboard.tile_cycle_time(star.unloaded_with_cycles(h), as_of),
        "loading_progress": dashboard.tile_loading_progress(b, as_of),
        "gross_payload": dashboard.tile_gross_payload(h, as_of),
        "barge_queue": dashboard.tile_barge_queue(b, as_of),
        "active_alerts": alerts.tile_active_alerts(h, s, b, lake.dim_stockpile, lake.dim_jetty, as_of),
    }


def refresh_dashboard(lake: Lake, as_of: datetime | str) -> DataFrame:
    """One row per tile at ``as_of``: tile, refreshed_at, rows, and the tile's rows as JSON.

    Every tile is small by construction (one row, or one row per asset, minute, hour or alert), so packing
    a tile into one JSON array is bounded.
    """
    at = instant(as_of)
    parts = []
    for name, tile in dashboard_tiles(lake, at).items():
        packed = tile.select(F.to_json(F.struct(*[F.col(c) for c in tile.columns])).alias("_j")).agg(
            F.count(F.lit(1)).alias("rows"), F.to_json(F.sort_array(F.collect_list("_j"))).alias("content"))
        parts.append(packed.select(F.lit(name).alias("tile"), F.lit(at).alias("refreshed_at"), "rows", "content"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_refresh(lake: Lake, out_root: str, checkpoint: str, interval: str = REFRESH_INTERVAL,
                  clock: Callable[[], datetime] | None = None) -> StreamingQuery:
    """Recompute all tiles every ``interval`` and replace the tile tables under ``out_root``."""
    now = clock or (lambda: datetime.now(timezone.utc))
    ticks = lake.spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def publish(_batch: DataFrame, _batch_id: int) -> None:
        at = now()
        for name, tile in dashboard_tiles(lake, at).items():
            tile.withColumn("refreshed_at", F.lit(at)).write.mode("overwrite").parquet(f"{out_root}/{name}")

    return (ticks.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
