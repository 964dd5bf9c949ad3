"""Exact deduplication by a stream with keyed state on disk.

Every document is stamped with a digest of its normalised text. The stamps are
read as a stream, and the state keeps, for each digest it has ever seen, the
identifier of the document that stays, the file where its content lies and the
number of documents. The state never expires and lives in RocksDB, so it isn't
bound by memory. Where a digest was hit more than once, whole texts are
compared; texts that only share the digest are told apart.

Of equal texts the largest id stays. NULL and empty texts are equal. Rows that
repeat both id and text share their fate. A NULL id loses against any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.store import only_ids, row_key, without_rows
from arrears.session import SMALL_BATCHES, new_folder, settings, state_on_disk, stored


def stamp(docs: DataFrame, id_col: str, text_col: str, origin: Column, digest_bytes: int) -> DataFrame:
    """Per document: id, file of origin, SHA-256 of the text with A-Z in lower case."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = [hashlib.sha256(text.as_buffer().to_pybytes().lower() if text.is_valid else b"") for text in batch.column("text")]
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "origin": batch.column("origin"),
                    "digest": pa.array([h.digest()[:digest_bytes] for h in hashed], pa.binary()),
                    "sha256": pa.array([h.hexdigest() for h in hashed], pa.string()),
                }
            )

    rows = docs.select(
        F.col(id_col).alias("id"), origin.alias("origin"), F.col(text_col).cast("binary").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digests, f"id {kind}, origin string, digest binary, sha256 string")


def _keep_in_state(stamps: DataFrame, folder: str) -> DataFrame:
    """Streams the stamps stored in ``folder`` through the state: digest, keeper (id, origin), group_size."""
    spark = stamps.sparkSession
    updates = new_folder(spark, "digest-state")
    with state_on_disk(spark):
        stream = spark.readStream.schema(stamps.schema).parquet(folder)
        query = (
            stream.groupBy("digest")
            .agg(F.max(F.struct("id", "origin")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{updates}/progress")
            .foreachBatch(lambda df, number: df.write.mode("overwrite").parquet(f"{updates}/states/batch={number}"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    states = spark.read.parquet(f"{updates}/states")
    return states.groupBy("digest").agg(F.max_by(F.struct("keeper", "group_size"), "batch").alias("s")).select("digest", "s.*")


def _normalised(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def _row_groups(docs: DataFrame, id_col: str, text_col: str, origin: Column, digest_bytes: int) -> DataFrame:
    """Per row of ``docs``: row (its key), keeper (key and origin of the row that stays), group_size, sha256."""
    folder = new_folder(docs.sparkSession, "digests")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), origin.alias("origin"))
    with settings(docs.sparkSession, SMALL_BATCHES):
        stamp(rows, "key", "text", F.col("origin"), digest_bytes).write.parquet(folder)
    stamps = docs.sparkSession.read.parquet(folder)
    groups = stored(_keep_in_state(stamps, folder), "digest-groups")

    # Whole texts are compared wherever the state was hit.
    repeated = groups.where("group_size > 1").select("digest", "keeper")
    hits = stored(stamps.join(repeated, "digest").select("id", "digest", F.col("keeper.id").alias("keep_id")), "hits")
    texts = rows.select(F.col("key").alias("id"), _normalised(F.col("text")).alias("text"))
    hit_texts = stored(only_ids(texts, hits, "id").join(hits.dropDuplicates(["id"]), "id"), "hit-texts")
    keepers = hit_texts.where("id = keep_id").dropDuplicates(["digest"]).select("digest", F.col("text").alias("keep_text"))
    differing = hit_texts.join(stored(keepers, "keepers"), "digest").where("text <> keep_text").select("digest")
    differing = stored(differing, "differing")
    result = stamps.join(groups, "digest")
    if differing.take(1):
        exact = hit_texts.join(differing, "digest", "left_semi").select("id", F.sha2("text", 256).alias("sha256"), "text")
        exact = stored(exact.groupBy("text").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("sha256").alias("sha256")), "told-apart")
        apart = exact.select("sha256", F.struct("id", F.lit("").alias("origin")).alias("own_keeper"), F.col("n").alias("own_size"))
        result = result.join(apart, "sha256", "left").withColumns(
            {"keeper": F.coalesce("own_keeper", "keeper"), "group_size": F.coalesce("own_size", "group_size")}
        )
    return result.select(F.col("id").alias("row"), "keeper", "group_size", "sha256")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", origin: Column | None = None, digest_bytes: int = 32
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256, keep_origin.

    ``origin`` says where a document's content lies, such as ``input_file_name()`` for a table read from files.
    ``digest_bytes`` is the length of the digest that the state is keyed by.
    """
    if not docs.take(1):
        none = docs.select(F.col(id_col), F.col(id_col).alias("keep_id"))
        return none.selectExpr("*", "0L AS group_size", "true AS kept", "'' AS text_sha256", "'' AS keep_origin").limit(0)
    return _row_groups(docs, id_col, text_col, F.lit("") if origin is None else origin, digest_bytes).select(
        F.col("row.id").alias(id_col),
        F.col("keeper.id.id").alias("keep_id"),
        "group_size",
        F.expr("row.id <=> keeper.id.id").alias("kept"),
        F.col("sha256").alias("text_sha256"),
        F.col("keeper.origin").alias("keep_origin"),
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns. Of equal texts one row stays, also if ids repeat or are missing."""
    if not docs.take(1):
        return docs
    rows = stored(_row_groups(docs, id_col, text_col, F.lit(""), 32).select("row", F.expr("row = keeper.id").alias("kept")), "rows")
    left = without_rows(docs, stored(rows.where("not kept").select("row").distinct(), "dropped"), id_col, text_col)
    again = stored(rows.where("kept").groupBy("row").count().where("count > 1").select("row"), "repeated-rows")
    if not again.take(1):
        return left
    # Rows that repeat both id and text.
    key = row_key(id_col, text_col)
    copies = left.join(again, key == again["row"], "left_semi").select(key.alias("key"), F.struct(*docs.columns).alias("whole"))
    return without_rows(left, again, id_col, text_col).unionByName(copies.dropDuplicates(["key"]).select("whole.*"))
