"""Incrementally maintained certificate aggregates with retractions.

Reports over "the first row of every certificate" cannot simply add up rows as
they stream in: a late row with a smaller ``line_no`` replaces the row chosen so
far. A built-in streaming aggregate keeps the chosen row of every number, and each
micro-batch gives the numbers it touched. Their new rows are stored, the rows they
had before are looked up in what earlier batches stored, and the difference is
added to a small aggregate keyed by (debt type, status, month of the status date).

Everything is written to folders ``v=<batch id>/attempt=<uuid>``. A replayed batch
computes the same rows from the same restored state and reads only versions before
its own, so any complete attempt will do. Every COMPACT_EVERY batches the stored
choices are reduced to one row per number, which bounds what a lookup reads.
Balances travel as exact integer cents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import broadcast_if_small, state_on_disk
from arrears.streaming.certificates import feed_stream, stage_rows

AGG_KEYS = ["fk_natureza", "fk_situacao", "month"]
DELTA_SCHEMA = "fk_natureza int, fk_situacao bigint, month date, cents long, certificates long"
CHOICE_SCHEMA = "numCDA long, line_no long, fk_natureza int, fk_situacao bigint, month date, cents long"
COMPACT_EVERY = 20


def chosen_rows(spark: SparkSession, source: str, crosswalk: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The first row of every certificate number, as a stream of changes."""
    staged = stage_rows(feed_stream(spark, source, "certificate_feed", max_files_per_trigger), crosswalk)
    row = F.struct(
        "line_no",
        F.col("idNaturezaDivida").alias("fk_natureza"),
        F.col("codSituacaoCDA").alias("fk_situacao"),
        F.trunc(F.col("DatSituacao").cast("date"), "month").alias("month"),
        (F.col("ValSaldo") * F.lit(100)).cast("long").alias("cents"),
    )
    return staged.groupBy("numCDA").agg(F.min(row).alias("first")).select("numCDA", "first.*")


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Complete versions of a table: batch id -> folder of one complete attempt."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for version in fs.listStatus(path):
        name = version.getPath().getName()
        if not name.startswith("v="):
            continue
        for attempt in fs.listStatus(version.getPath()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                found[int(name[2:])] = attempt.getPath().toString()
                break
    return found


def _write_version(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    path = f"{root}/v={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_aggregate(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest complete aggregate version (optionally the newest before a batch id)."""
    versions = {k: v for k, v in _versions(spark, root).items() if before is None or k < before}
    if not versions:
        return spark.createDataFrame([], DELTA_SCHEMA)
    return spark.read.schema(DELTA_SCHEMA).parquet(versions[max(versions)])


def _choices_before(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """Rows chosen in earlier batches: the last compacted table and what came after it."""
    compacted = {k: v for k, v in _versions(spark, f"{target}/compacted").items() if k < batch_id}
    since = max(compacted, default=-1)
    paths = [v for k, v in _versions(spark, f"{target}/choices").items() if since < k < batch_id]
    paths += [compacted[since]] if compacted else []
    return spark.read.schema(CHOICE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CHOICE_SCHEMA)


def _first_choice(rows: DataFrame) -> DataFrame:
    payload = [c for c in rows.columns if c != "numCDA"]
    return rows.groupBy("numCDA").agg(F.min(F.struct(*payload)).alias("first")).select("numCDA", "first.*")


def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    """What chosen rows add to the aggregate; one without a balance, or with a negative one, adds nothing."""
    counted = rows.where("cents >= 0")
    return counted.select(*AGG_KEYS, (F.col("cents") * sign).alias("cents"), F.lit(sign).cast("long").alias("certificates"))


def _sums(parts: DataFrame) -> DataFrame:
    """The aggregate as one small partition; many tasks add up, which coalescing would leave to one."""
    sums = parts.groupBy(*AGG_KEYS).agg(F.sum("cents").alias("cents"), F.sum("certificates").alias("certificates"))
    return sums.where(F.col("certificates") != 0).repartition(1)


def start_aggregate(spark: SparkSession, source: str, crosswalk: DataFrame, target: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    root = f"{target}/aggregate"

    def fold_batch(changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        now = _write_version(changes, f"{target}/choices", batch_id)
        earlier = _choices_before(session, target, batch_id)
        replaced = _first_choice(earlier.join(broadcast_if_small(now.select("numCDA")), "numCDA", "left_semi"))
        parts = (
            current_aggregate(session, root, before=batch_id)
            .unionByName(_contribution(now, 1))
            .unionByName(_contribution(replaced, -1))
        )
        _write_version(_sums(parts), root, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            _write_version(_first_choice(earlier.unionByName(now)), f"{target}/compacted", batch_id)

    writer = (chosen_rows(spark, source, crosswalk, max_files_per_trigger).writeStream
              .outputMode("update").option("checkpointLocation", f"{target}/checkpoint").foreachBatch(fold_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def aggregate_as_fact(agg: DataFrame) -> DataFrame:
    """The aggregate shaped like fact rows for the report functions (one row per cell)."""
    return agg.select(
        "fk_natureza", "fk_situacao", F.col("month").cast("timestamp_ntz").alias("data_situacao"),
        (F.col("cents").cast("decimal(25,0)") / F.lit(100)).cast("decimal(25,2)").alias("valor_saldo"),
        "certificates",
    )
