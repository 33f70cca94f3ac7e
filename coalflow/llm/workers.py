"""Make this package importable in Python workers that were started without it."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors through Spark, once per application.

    Functions that run in Python workers are pickled by reference, so workers import them.  The archive is
    served by Spark's driver like any ``--py-files`` entry; nothing reads it from a path on another machine.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    archive = Path(tempfile.mkdtemp(prefix="coalflow-py-")) / f"{PACKAGE.name}-sources.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def give_back_memory() -> None:
    """Return freed memory to the system.  Spark reuses a worker from stage to stage, and its allocators would keep
    the most that any stage needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
