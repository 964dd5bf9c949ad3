"""Selection of rows by stored lists of ids, and keys for tables whose ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.ranking import global_row_number
from arrears.session import broadcast_if_small, stored

#: Stands for a missing id: earlier than all others.
NO_ID = -(1 << 63)


def only_ids(df: DataFrame, ids: DataFrame, id_col: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose id is (``left_semi``) or isn't (``left_anti``) in the stored table ``ids``.

    ``ids`` travels to every executor while it has at most a million rows, so
    the texts stay where they are; a larger one makes both sides shuffle.
    """
    return df.join(broadcast_if_small(ids.select(F.col(id_col))), id_col, how)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id, or have none, by their texts. Keys are equal where both ids are NULL."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def without_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` isn't in the only column of the stored table ``keys``."""
    gone = broadcast_if_small(keys.toDF("row_key"))
    return docs.join(gone, row_key(id_col, text_col) == gone["row_key"], "left_anti")


def with_number(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``docs`` as (id, text, number), and the bytes of all texts.

    Rows have the same number if they share id and text, and numbers are in the order of ids. That is the id itself
    wherever it stands for one text only; else all different rows are numbered anew.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("number", F.coalesce(F.col("id").cast("bigint"), F.lit(NO_ID)))
    digest = F.xxhash64("text")
    texts = rows.groupBy("number").agg(F.sum(F.octet_length("text")).alias("size"), F.min(digest).alias("low"), F.max(digest).alias("high"))
    size, mixed = texts.agg(F.sum("size"), F.max(F.col("low") < F.col("high"))).first()
    if mixed:
        different = stored(rows.select("number", digest.alias("digest")).distinct(), "different-rows")
        numbers = stored(global_row_number(different, ["number", "digest"], "place"), "row-numbers")
        rows = rows.withColumn("digest", digest).join(numbers, ["number", "digest"]).select("id", "text", F.col("place").alias("number"))
    return rows, size or 0
