"""Keep-first deduplication and related cleansing operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order``.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it: each map
    task forwards at most one row per key, so a key repeated many times does not
    pile up in one reducer.  ``order`` must break ties deterministically.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def blank_repeated(
    df: DataFrame,
    value: str,
    order: str,
    normalize: Callable[[Column], Column] = lambda c: c,
) -> DataFrame:
    """Sets ``value`` to NULL on every row but the first (by ``order``) that holds it.

    Values compare after ``normalize``; NULLs never repeat.  The first holder of
    each value comes from an aggregate with map-side combine.  It is joined back
    on ``order``, which must be unique among the rows, so the rows that share one
    value never meet in one task.
    """
    keyed = df.select(normalize(F.col(value)).alias("_vkey"), F.col(order).alias("_holder"))
    holders = keyed.where(F.col("_vkey").isNotNull()).groupBy("_vkey").agg(F.min("_holder").alias("_holder"))
    kept = df.join(holders.select("_holder"), F.col(order) == F.col("_holder"), "left")
    return kept.withColumn(value, F.when(F.col("_holder").isNotNull(), F.col(value))).select(df.columns)


def union_with_precedence(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """UNION ALL by column name, then one row per key: the earliest frame wins.

    Within one frame the keys must already be unique.
    """
    tagged = [df.withColumn("_src", F.lit(i)) for i, df in enumerate(frames)]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    return keep_first(union, keys, ["_src"]).drop("_src")
