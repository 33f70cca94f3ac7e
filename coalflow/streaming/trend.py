"""Live per-minute hauling trend from the hauling stream, with a watermark for late rows.

Rows more than the watermark delay older than the newest event seen may be dropped; every other row lands
in its one-minute window.  A window is settled once the watermark passes its end: it is then sent, once, and
its state is dropped.  Each micro-batch writes into a folder named by its batch id (replaced on replay).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coalflow.functions.clock import ts_lit
from coalflow.functions.columns import MICROS_PER_MINUTE, exact

WATERMARK = "10 minutes"


def minute_trend(hauling: DataFrame, as_of: datetime | str, watermark: str = WATERMARK) -> DataFrame:
    """Per one-minute window: tons (whole, half away from zero) and rows with a payload, up to ``as_of``."""
    rows = hauling.where((F.col("timestamp") <= ts_lit(as_of)) & (F.col("payload_ton") > 0))
    if hauling.isStreaming:
        rows = rows.withWatermark("timestamp", watermark)
    agg = rows.groupBy(F.window("timestamp", "1 minute")).agg(
        F.round(F.sum(exact("payload_ton")), 0).cast("double").alias("tons"),
        F.count(F.lit(1)).alias("rows_counted"),
    )
    return agg.select(F.col("window.start").alias("minute"), "tons", "rows_counted")


def start_trend(hauling: DataFrame, as_of: datetime | str, out_root: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    trend = minute_trend(hauling, as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    return (trend.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def published_trend(spark: SparkSession, out_root: str) -> DataFrame:
    """Every settled window."""
    return spark.read.schema("minute timestamp, tons double, rows_counted long").parquet(f"{out_root}/batch_id=*")


def trend_so_far(hauling: DataFrame, as_of: datetime | str, out_root: str) -> DataFrame:
    """Settled windows, and those still open as the table ``hauling`` has them now."""
    settled = published_trend(hauling.sparkSession, out_root)
    last = settled.agg(F.unix_micros(F.max("minute"))).first()[0]
    if last is not None:
        hauling = hauling.where(F.col("timestamp") >= F.timestamp_micros(F.lit(last + MICROS_PER_MINUTE)))
    return settled.unionByName(minute_trend(hauling, as_of))
