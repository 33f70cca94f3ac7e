"""Declared schemas of the event, message and master tables, and a reader over a folder of tables.

Schemas are fixed and declared rather than inferred.  Event tables have no event id and no declared key; a
reading is a full snapshot of one asset at one time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, I, L = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HAULING = _schema(
    ("truck_id", S), ("timestamp", TS), ("latitude", D), ("longitude", D), ("speed_kmh", D),
    ("payload_ton", D), ("status", S), ("route", S), ("cycle_phase", S),
)
STOCKPILE = _schema(
    ("stockpile_id", S), ("timestamp", TS), ("level_percentage", D), ("estimated_tonnage", D),
    ("max_capacity_ton", D), ("coal_quality", S), ("temperature_celsius", D),
)
BARGE = _schema(
    ("barge_id", S), ("timestamp", TS), ("jetty_id", S), ("loading_rate_tph", D), ("loaded_tonnage", D),
    ("target_tonnage", D), ("status", S), ("eta_completion", TS),
)
MESSAGES = _schema(
    ("message_id", L), ("stream", S), ("partition_id", I), ("enqueued_at", TS), ("body", S),
)
DIM_TRUCK = _schema(
    ("truck_id", S), ("truck_name", S), ("truck_type", S), ("max_payload_ton", D), ("operator_name", S),
    ("commissioning_date", S),
)
DIM_ROUTE = _schema(
    ("route_id", I), ("route_name", S), ("origin", S), ("destination", S), ("distance_km", D),
    ("route_category", S),
)
DIM_STOCKPILE = _schema(
    ("stockpile_id", S), ("stockpile_name", S), ("location", S), ("max_capacity_ton", D), ("coal_quality_spec", S),
)
DIM_BARGE = _schema(
    ("barge_id", S), ("barge_name", S), ("owner", S), ("max_capacity_ton", D), ("vessel_type", S),
)
DIM_JETTY = _schema(
    ("jetty_id", S), ("jetty_name", S), ("location", S), ("conveyor_count", I), ("max_loading_rate_tph", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "hauling_events": HAULING,
    "stockpile_events": STOCKPILE,
    "barge_loading_events": BARGE,
    "telemetry_messages": MESSAGES,
    "dim_truck": DIM_TRUCK,
    "dim_route": DIM_ROUTE,
    "dim_stockpile": DIM_STOCKPILE,
    "dim_barge": DIM_BARGE,
    "dim_jetty": DIM_JETTY,
}

EVENT_TABLES = ("hauling_events", "stockpile_events", "barge_loading_events")

# Entity id column of each event table and the entity type it names.
ENTITY_KEY = {"hauling_events": "truck_id", "stockpile_events": "stockpile_id", "barge_loading_events": "barge_id"}
ENTITY_TYPE = {"hauling_events": "truck", "stockpile_events": "stockpile", "barge_loading_events": "barge"}

# Stream name carried by each raw message, and the event table it lands in.
STREAM_TABLE = {"hauling": "hauling_events", "stockpile": "stockpile_events", "barge": "barge_loading_events"}


class Lake:
    """Reads the named tables of one folder, each stored as ``<root>/<name><suffix>`` in Parquet.

    A table may be one file or a folder of files partitioned by ``date_key``; Spark reads both alike, and
    filters on ``date_key`` then prune whole partitions.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def _is_folder(self, name: str) -> bool:
        jvm, path = self.spark._jvm, self.path(name)
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a streaming DataFrame: files added to it later arrive as new micro-batches.

        A table stored as a folder of files is watched itself, day partitions included; one stored as a single
        file is watched through the folder around it, with a filter on the file's name.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if not self._is_folder(name):
            return reader.option("pathGlobFilter", f"{name}{self.suffix}").parquet(self.root)
        return reader.parquet(self.path(name))

    @property
    def hauling(self) -> DataFrame:
        return self.table("hauling_events")

    @property
    def stockpile(self) -> DataFrame:
        return self.table("stockpile_events")

    @property
    def barge(self) -> DataFrame:
        return self.table("barge_loading_events")

    @property
    def messages(self) -> DataFrame:
        return self.table("telemetry_messages")

    @property
    def dim_truck(self) -> DataFrame:
        return self.table("dim_truck")

    @property
    def dim_route(self) -> DataFrame:
        return self.table("dim_route")

    @property
    def dim_stockpile(self) -> DataFrame:
        return self.table("dim_stockpile")

    @property
    def dim_barge(self) -> DataFrame:
        return self.table("dim_barge")

    @property
    def dim_jetty(self) -> DataFrame:
        return self.table("dim_jetty")
