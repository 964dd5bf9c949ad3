"""Constraint checks re-expressed as data-quality operators.

Parquet tables do not enforce keys, NOT NULL or widths, so each check returns a
DataFrame of its violations (empty when the data is clean).  A loader counts
them and refuses to write when any is non-zero; only counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part are ignored."""
    non_null = df
    for c in cols:
        non_null = non_null.where(F.col(c).isNotNull())
    dup = non_null.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return dup.select(
        F.lit(table).alias("table_name"),
        F.lit("unique:" + ",".join(cols)).alias("rule"),
        F.concat_ws(":", *[F.col(c).cast("string") for c in cols]).alias("value"),
        F.col("rows"),
    )


def check_not_null(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """One row per required column that holds NULLs, with the count (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in cols])).alias("s")
    )
    return stacked.where(F.col("s.n") > 0).select(
        F.lit(table).alias("table_name"),
        F.concat(F.lit("not_null:"), F.col("s.c")).alias("rule"),
        F.lit(None).cast("string").alias("value"),
        F.col("s.n").alias("rows"),
    )


def check_foreign_key(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str = ""
) -> DataFrame:
    """Child rows whose key is NULL or has no parent row, counted per key value."""
    orphans = child.join(parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")
    return orphans.groupBy(fk).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"),
        F.lit(f"foreign_key:{fk}").alias("rule"),
        F.col(fk).cast("string").alias("value"),
        F.col("rows"),
    )


def check_width(df: DataFrame, widths: dict[str, int], table: str = "") -> DataFrame:
    """Text values longer than their declared width, in characters."""
    parts = [
        df.where(F.char_length(F.col(c)) > w).groupBy().agg(
            F.count(F.lit(1)).alias("rows"), F.min(F.col(c)).alias("value")
        ).where(F.col("rows") > 0).select(
            F.lit(table).alias("table_name"), F.lit(f"width:{c}<={w}").alias("rule"), "value", "rows"
        )
        for c, w in widths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_result_contract(df: DataFrame, required: Sequence[str], name: str = "") -> DataFrame:
    """NULL counts for every column of a query result, flagged when the column is required."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("query"),
                    F.lit(c).alias("field"),
                    F.lit(c in required).alias("required"),
                    F.col(c).cast("long").alias("null_rows"),
                )
                for c in df.columns
            ])
        ).alias("s")
    ).select("s.*")
