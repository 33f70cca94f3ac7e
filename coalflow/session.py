"""Session helpers: a configured local session for tests and tools, and the shared work folder.

Jobs that write tables or stream checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage, so the library never invents a
machine-local folder there; only a local-mode session without the setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Scratch folder per local application that was started without the setting.
_LOCAL_SCRATCH: dict[str, str] = {}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "coalflow") -> SparkSession:
    """A local session with UTC time, adaptive execution and the web UI switched off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("COALFLOW_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Events are UTC; calendar parts and hour buckets are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from ``spark.checkpoint.dir``.

    The setting is read from the session; it cannot be changed once the session runs.  When it is absent
    and the session runs in local mode, a new scratch folder is taken for the application, as a test
    session would do.  On a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
        app = spark.sparkContext.applicationId
        configured = _LOCAL_SCRATCH.setdefault(app, tempfile.mkdtemp(prefix="coalflow-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/rdd")
    return configured.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used for intermediate results that several branches of a plan read (Spark would otherwise recompute
    them per branch); it also cuts the lineage, so a lost executor does not send recovery back to the scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of a job over one source uses, under the shared folder: a later run replaces
    the tables there, or resumes the streams from their checkpoints."""
    return f"{shared_dir(spark)}/{job}-{zlib.crc32(source.rstrip('/').encode()):08x}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
