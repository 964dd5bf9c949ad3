"""Streaming maintenance of the certificate-debtor bridge.

Links, individuals and companies each land through their own streaming query
into an exactly-once Parquet file sink (the sink's commit log and the
checkpoint make restarts safe).  Certificates go through the keep-first
staging stream.  The bridge is then the join of what has landed: distinct
link pairs whose certificate's first row is non-negative and whose debtor id
is known.  A pair that arrives before its certificate or debtor simply waits
in the landed links, and a pair leaves the bridge as soon as a late, smaller
line of its certificate turns out negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import path_exists
from arrears.streaming.certificates import feed_stream, staged_certificates, start_staging

LANDED = {
    "debtor_link_feed": ["numCDA", "idPessoa"],
    "individual_feed": ["idpessoa"],
    "company_feed": ["idpessoa"],
}


def start_landing(spark: SparkSession, source: str, feed: str, target: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Lands the key columns of one feed into ``<target>/landed/<feed>`` exactly once."""
    stream = feed_stream(spark, source, feed, max_files_per_trigger).select(*LANDED[feed])
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", f"{target}/checkpoints/{feed}")
              .option("path", f"{target}/landed/{feed}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_bridge_streams(spark: SparkSession, source: str, crosswalk: DataFrame, target: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> list:
    queries = [start_staging(spark, source, crosswalk, f"{target}/certificates", max_files_per_trigger, available_now)]
    queries += [start_landing(spark, source, feed, target, max_files_per_trigger, available_now) for feed in LANDED]
    return queries


def _landed(spark: SparkSession, target: str, feed: str, schema: str) -> DataFrame:
    path = f"{target}/landed/{feed}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_bridge(spark: SparkSession, target: str) -> DataFrame:
    """(fk_cda, fk_devedor) pairs valid given everything landed so far."""
    pairs = _landed(spark, target, "debtor_link_feed", "numCDA bigint, idPessoa bigint").select(
        F.col("numCDA").alias("fk_cda"), F.col("idPessoa").alias("fk_devedor")
    ).distinct()
    facts = staged_certificates(spark, f"{target}/certificates").where(F.col("ValSaldo") >= F.lit(0)).select(
        F.col("numCDA").alias("fk_cda")
    )
    debtors = _landed(spark, target, "individual_feed", "idpessoa bigint").unionByName(
        _landed(spark, target, "company_feed", "idpessoa bigint")
    ).select(F.col("idpessoa").alias("fk_devedor"))
    return pairs.join(facts, "fk_cda", "left_semi").join(debtors, "fk_devedor", "left_semi").select(
        "fk_cda", "fk_devedor"
    )
