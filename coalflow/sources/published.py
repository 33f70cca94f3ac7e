"""Tables that are changed part by part while every reader sees one consistent state.

The tables of a set share a folder.  A writer only ever adds files; what makes up the tables is a list of the
folders of each part (a day, or a hash bucket), and publishing a new list is one rename.  A reader takes the newest
list when it starts, so it sees all of a change or nothing of it, also when the writer breaks off halfway.  Files
that no list names any more stay for readers of older lists; remove them by age with the storage's own rules.

One job at a time may write to a set.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coalflow.sources.lake import MAX_RECORDS_PER_FILE

# Folders or files by part, for one table.
Parts = dict[str, list[str]]
WHOLE = "whole"
# The last batch of each stream, kept in the list like a table.
BATCHES = "_batches"
MB = 1_000_000


class PublishedTables:
    """The set of tables under ``folder``, which is on storage that all machines share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [status.getPath().getName() for status in self._files.listStatus(path)] if self._files.exists(path) else []

    def version(self) -> int:
        """Number of the newest list; 0 before the first."""
        return max((int(name[:-5]) for name in self._names(f"{self.folder}/_published") if name.endswith(".json")), default=0)

    def tables(self) -> dict[str, Parts]:
        """Folders of every part of every table, by the newest list."""
        version = self.version()
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self.folder}/_published/{version:010d}.json", wholetext=True).first().value)

    def read(self, parts: Parts, schema: T.StructType | str) -> DataFrame:
        """The rows of some parts of one table."""
        folders = [folder for held in parts.values() for folder in held]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def files(self, parts: Parts) -> dict[str, dict[str, int]]:
        """The data files of each part and their sizes in bytes."""
        held: dict[str, dict[str, int]] = {}
        for part, places in parts.items():
            listed = [status for place in places for status in self._files.listStatus(self._path(place))]
            held[part] = {status.getPath().toString(): status.getLen() for status in listed if not status.getPath().getName().startswith(("_", "."))}
        return held

    def write(self, rows: DataFrame, part: str | None = None) -> Parts:
        """Store rows, by the values of the column ``part`` if given, without publishing them."""
        target = f"{self.folder}/data/{uuid.uuid4().hex}"
        if part is None:
            rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{target}/{WHOLE}")
            return {WHOLE: [f"{target}/{WHOLE}"]}
        # The column stays in the files too, so that a part can be read on its own.
        keyed = rows.withColumn("_part", F.col(part)).hint("rebalance", "_part")
        keyed.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("_part").parquet(target)
        return self._written(target)

    def _written(self, target: str) -> Parts:
        return {name.removeprefix("_part="): [f"{target}/{name}"] for name in self._names(target) if name.startswith("_part=")}

    def merge_small_files(self, table: str, schema: T.StructType | str, part: str, least: int = 200 * MB, best: int = 228 * MB) -> None:
        """Merge the files of ``table`` that are smaller than ``least`` bytes, within each part.

        They become one file, or files of about ``best`` bytes.  Files of the right size are left alone, as are parts in
        which merging would not save a file, so a second run changes nothing.  ``part`` is the column that parts go by.
        """
        files, small, counts = self.files(self.tables()[table]), {}, {}
        for name, sizes in files.items():
            found = [place for place, size in sizes.items() if size < least]
            count = max(1, round(sum(sizes[place] for place in found) / best))
            if count < len(found):
                small[name], counts[name] = found, count
        if not small:
            return
        target = f"{self.folder}/data/{uuid.uuid4().hex}"
        # Every new file has a task of its own.  Rows are dealt by what they hold, so a repeated task deals them alike.
        firsts = dict(zip(counts, accumulate(counts.values(), initial=0)))
        first, pieces = (F.create_map(*[F.lit(value) for pair in held.items() for value in pair])[F.col("_part")] for held in (firsts, counts))
        rows = self.read(small, schema).withColumn("_part", F.col(part).cast("string"))
        dealt = rows.withColumn("_file", (first + F.pmod(F.xxhash64(*rows.columns), pieces)).cast("int"))
        dealt.repartitionById(sum(counts.values()), "_file").drop("_file").write.partitionBy("_part").parquet(target)
        merged = self._written(target)
        for name, places in merged.items():
            places += [place for place in files[name] if place not in small[name]]
        self.publish(replaced={table: merged})

    def publish(self, replaced: dict[str, Parts] | None = None, added: dict[str, Parts] | None = None,
                batch: tuple[str, int] | None = None) -> None:
        """Make a new state visible: ``replaced`` parts are exchanged, ``added`` folders join their parts.

        ``batch`` names a stream and its batch; one that was published before changes nothing.
        """
        version, tables = self.version(), self.tables()
        if batch:
            done = tables.setdefault(BATCHES, {})
            if batch[1] <= int(done.get(batch[0], ["-1"])[0]):
                return
            done[batch[0]] = [str(batch[1])]
        for table, parts in (replaced or {}).items():
            tables.setdefault(table, {}).update(parts)
        for table, parts in (added or {}).items():
            held = tables.setdefault(table, {})
            for part, folders in parts.items():
                held[part] = held.get(part, []) + folders
        draft = self._path(f"{self.folder}/_published/.{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        final = self._path(f"{self.folder}/_published/{version + 1:010d}.json")
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job has published to {self.folder}")
