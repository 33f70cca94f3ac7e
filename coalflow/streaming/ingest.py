"""Continuous ingestion: raw telemetry messages to the typed event tables, exactly once.

Parsing is stateless (see :mod:`coalflow.sources.telemetry`), so each micro-batch is validated on its own.
Every batch writes its good rows, its quarantined messages and a manifest of landed message ids into
folders named by the batch id, replacing whatever a failed attempt of the same batch left there.  Spark
replays a batch with the same id after a failure or restart, so a message is landed once however the stream
is cut; the checkpoint records which batches are done, so a restart neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coalflow.sources.telemetry import landed_rows, parse_messages, quarantined
from coalflow.sources.tables import STREAM_TABLE

MANIFEST = "landed_messages"


def land_batch(parsed: DataFrame, batch_id: int, out_root: str) -> None:
    """Write one parsed micro-batch into the event tables, the quarantine and the manifest, idempotently."""
    kept = parsed.persist()
    try:
        part = f"batch_id={batch_id}"
        for stream, table in STREAM_TABLE.items():
            landed_rows(kept, stream).write.mode("overwrite").parquet(f"{out_root}/{table}/{part}")
        quarantined(kept).write.mode("overwrite").parquet(f"{out_root}/quarantine/{part}")
        manifest = kept.where(F.col("is_valid")).select("message_id", "stream", "entity_id", "event_time")
        manifest.write.mode("overwrite").parquet(f"{out_root}/{MANIFEST}/{part}")
    finally:
        kept.unpersist()


def start_ingest(messages: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start landing a stream of raw messages under ``out_root``.

    ``messages`` is any streaming DataFrame with the raw message columns.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``).
    """
    parsed = parse_messages(messages)
    writer = parsed.writeStream.foreachBatch(lambda df, batch_id: land_batch(df, batch_id, out_root))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def landed_messages(spark, out_root: str) -> DataFrame:
    """The manifest of landed messages: message_id, stream, entity_id, event_time."""
    return spark.read.parquet(f"{out_root}/{MANIFEST}").select("message_id", "stream", "entity_id", "event_time")
