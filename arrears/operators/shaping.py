"""Reshaping and windowed arithmetic used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conditional_share(df: DataFrame, keys: Sequence[str], conditions: dict[str, Column], scale: int = 5) -> DataFrame:
    """Per group, 100 * (rows meeting each condition) / (all rows), rounded half up.

    All shares come from one aggregation (map-side combined).
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(c).alias(name) for name, c in conditions.items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[percent(F.col(name), F.col("_n"), scale).alias(name) for name in conditions])


def percent(part: Column, whole: Column, scale: int = 5) -> Column:
    """100 * part / whole, rounded half up to ``scale`` decimals once, as double.

    Both are amounts or counts of at least 0, whole more than 0. In hundredths
    they are whole numbers, so that the rounding is an exact integer division.
    """
    cents = [(c.cast("decimal(25,2)") * F.lit(100)).cast("decimal(27,0)") for c in (part, whole)]
    doubled = (cents[1] * F.lit(2)).cast("decimal(38,0)")
    steps = (cents[0] * F.lit(2 * 10 ** (scale + 2)) + cents[1]).cast("decimal(38,0)")
    return ((steps - steps % doubled) / doubled).cast("bigint") / F.lit(10.0**scale)


def running_sum(c: Column | str, partition: Sequence[str], order: Sequence[str]) -> Column:
    """Cumulative sum within each partition, in order (rows frame)."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(c).over(w)


def percent_of_total(part: Column, base: Column | str, partition: Sequence[str]) -> Column:
    """100 * part / (sum of base over the partition); NULL when that sum is zero."""
    total = F.sum(base).over(Window.partitionBy(*partition))
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def pivot_wide(df: DataFrame, index: str, column: str, value: str, labels: Sequence[str]) -> DataFrame:
    """Long to wide with a fixed list of labels (one value per cell)."""
    return df.groupBy(index).pivot(column, list(labels)).agg(F.first(value))


def fill_missing(df: DataFrame, cols: Sequence[str], value=0.0) -> DataFrame:
    """Adds absent columns and fills NULL cells with ``value``."""
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(value))
    return df.na.fill(value, list(cols))
