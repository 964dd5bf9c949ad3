"""Stored tables that outlive a run and change together, by one atomic commit for each change.

Layout under a folder of a file system on which renaming is atomic (HDFS or a local disk)::

    data/<id>/part-*.parquet    rows of one write, never changed
    versions/<number>.json      the files of every table at that version

A change writes new files first, which nobody sees. Its commit then creates the
next version, which names the files that make up each table. Whoever created
that version first wins; another change that began at the same version fails and
leaves everything as it was. A stop at any point leaves the last version in force.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ConflictError(RuntimeError):
    """Another change was committed first."""


@dataclass(frozen=True)
class Snapshot:
    """The files of each table at one version; version 0 has no tables."""

    version: int
    files: Mapping[str, Sequence[str]]


class LastingTables:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._hadoop_path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _hadoop_path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def current(self) -> Snapshot:
        """The newest version."""
        folder = self._hadoop_path("versions")
        if not self._fs.exists(folder):
            return Snapshot(0, {})
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        version = max((int(name[:-5]) for name in names if name[:-5].isdigit() and name.endswith(".json")), default=0)
        if not version:
            return Snapshot(0, {})
        stream = self._fs.open(self._hadoop_path(f"versions/{version}.json"))
        try:
            return Snapshot(version, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def write(self, df: DataFrame) -> list[str]:
        """Writes rows into new files, which belong to no table until a commit names them."""
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/data/{folder}")
        return [f"{folder}/{name.rsplit('/', 1)[-1]}" for name in self.spark.read.schema(df.schema).parquet(f"{self.path}/data/{folder}").inputFiles()]

    def open(self, files: Sequence[str], schema: T.StructType) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/data/{name}" for name in files])

    def read(self, snapshot: Snapshot, table: str, schema: T.StructType) -> DataFrame:
        """A table at one version; one that doesn't exist yet is empty."""
        return self.open(snapshot.files.get(table, []), schema)

    def commit(self, seen: Snapshot, files: Mapping[str, Sequence[str]]) -> Snapshot:
        """Gives the tables in ``files`` these files and leaves the others, if ``seen`` is still the newest version."""
        after = Snapshot(seen.version + 1, {**seen.files, **{table: list(names) for table, names in files.items()}})
        draft, final = self._hadoop_path(f"versions/{uuid.uuid4().hex}.draft"), self._hadoop_path(f"versions/{after.version}.json")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(after.files), "utf-8"))
        stream.close()
        if self._fs.getUri().getScheme() == "file":
            # Renaming replaces an existing local file, linking doesn't.
            try:
                os.link(draft.toUri().getPath(), final.toUri().getPath())
                created = True
            except FileExistsError:
                created = False
            self._fs.delete(draft, False)
        else:
            created = self._fs.rename(draft, final)
        if not created:
            raise ConflictError(f"{self.path}: another change made version {after.version} first")
        return after
