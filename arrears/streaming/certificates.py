"""Streaming keep-first staging of certificates, and the reports built on it.

The stream is staged row by row (date parsing, cents, canonical debt type via
a stream-static join) and then reduced per certificate number by a stateful
aggregation that keeps the row with the smallest ``line_no`` seen so far.  In
update mode each micro-batch emits only the numbers whose chosen row changed;
``foreachBatch`` appends those rows, tagged with the batch id, to a change log.

The staged table is the change log reduced again to the smallest ``line_no``
per number.  Because the reduction is a minimum, replaying a micro-batch after
a failure (which may append its rows twice) or re-delivering a row changes
nothing: the job is idempotent end to end.  A late row with a smaller
``line_no`` simply wins.  No watermark is set: no row may be dropped as late,
and the keep-first state is needed for every number anyway.  The state lies on
disk, in RocksDB.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.parsing import floor_timestamp, parse_registration_date, round_balance
from arrears.operators.dedup import keep_first
from arrears.schemas import FEEDS, STAGING
from arrears.session import broadcast_if_small, path_exists, state_on_disk

STAGED_COLUMNS = [f.name for f in STAGING["cda"].fields]


def feed_stream(spark: SparkSession, source: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file of one feed under ``source`` (``<feed>*.parquet``), as a stream."""
    reader = spark.readStream.schema(FEEDS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source.rstrip('/')}/{feed}*.parquet")


def stage_rows(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Row-level staging (stateless): parsed date, cents, canonical debt type."""
    joined = rows.join(broadcast_if_small(crosswalk), rows.idNaturezaDivida == crosswalk.old_id, "left")
    return joined.select(
        "line_no", "numCDA", "anoInscricao",
        floor_timestamp(parse_registration_date("datCadastramento")).alias("datCadastramento"),
        F.col("new_id").cast("int").alias("idNaturezaDivida"),
        "codSituacaoCDA", "DatSituacao", "codFaseCobranca",
        round_balance("ValSaldo").alias("ValSaldo"),
    )


@dataclass
class StagedCertificateStream:
    """Locations of one streaming staging job."""

    target: str

    @property
    def checkpoint(self) -> str:
        return f"{self.target}/checkpoint"

    @property
    def changelog(self) -> str:
        return f"{self.target}/changelog"


def start_staging(
    spark: SparkSession,
    source: str,
    crosswalk: DataFrame,
    target: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the streaming staging query; returns the StreamingQuery."""
    job = StagedCertificateStream(target)
    staged = stage_rows(feed_stream(spark, source, "certificate_feed", max_files_per_trigger), crosswalk)
    payload = [c for c in ["line_no", *STAGED_COLUMNS] if c != "numCDA"]
    first = staged.groupBy("numCDA").agg(F.min(F.struct(*payload)).alias("first"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("numCDA", "first.*").withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("append").parquet(job.changelog)

    writer = (first.writeStream.outputMode("update")
              .option("checkpointLocation", job.checkpoint)
              .foreachBatch(append_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def staged_certificates(spark: SparkSession, target: str) -> DataFrame:
    """The current staged certificates: the change log reduced to the first row per number."""
    path = StagedCertificateStream(target).changelog
    if not path_exists(spark, path):
        return spark.createDataFrame([], STAGING["cda"])
    log = spark.read.parquet(path)
    return keep_first(log, ["numCDA"], ["line_no"]).select(*STAGED_COLUMNS)
