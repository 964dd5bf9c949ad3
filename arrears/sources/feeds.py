"""Reading the seven raw feeds.

Each feed is a Parquet table ``<feed_dir>/<name>.parquet``.  Columns are bound by
name and cast to the declared type, so a feed may carry its columns in any
order and extra columns that the load ignores.  Reads stay lazy: Catalyst prunes
the columns a query does not use and pushes filters into the scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.schemas import FEEDS, UNNEEDED


def bind_by_name(df: DataFrame, schema: T.StructType, may_lack: Collection[str] = ()) -> DataFrame:
    """Selects the declared columns by name and casts them to their types; those in ``may_lack`` are NULL where missing."""
    there = {c.lower() for c in df.columns}
    absent = {c for c in may_lack if c.lower() not in there}
    return df.select([(F.lit(None) if f.name in absent else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return bind_by_name(spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet"), FEEDS[name], UNNEEDED.get(name, ()))


@dataclass
class Feeds:
    """The seven raw feeds of one delivery, read lazily on first use."""

    spark: SparkSession
    feed_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.feed_dir, name)
        return self._cache[name]

    certificates = property(lambda self: self["certificate_feed"])
    scores = property(lambda self: self["score_feed"])
    links = property(lambda self: self["debtor_link_feed"])
    individuals = property(lambda self: self["individual_feed"])
    companies = property(lambda self: self["company_feed"])
    debt_types = property(lambda self: self["debt_type_feed"])
    statuses = property(lambda self: self["status_feed"])

    def paths(self) -> dict[str, str]:
        return {name: f"{self.feed_dir.rstrip('/')}/{name}.parquet" for name in FEEDS}

    def fingerprint(self) -> str:
        """Digest of the feed files' names, sizes and modification times (metadata only).

        A stored load records it, so later jobs can tell whether the stored
        tables still describe these feeds.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        entries = []
        for name, path in sorted(self.paths().items()):
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            fs = hpath.getFileSystem(conf)
            if not fs.exists(hpath):
                entries.append(f"{name}:missing")
                continue
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                st = files.next()
                entries.append(f"{name}:{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Feeds":
        """Feeds given as DataFrames (a stream batch, a test, another source)."""
        feeds = cls(spark, "")
        for name, df in frames.items():
            feeds._cache[name] = bind_by_name(df, FEEDS[name], UNNEEDED.get(name, ()))
        return feeds
