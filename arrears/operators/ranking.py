"""Ranking over a total order without funnelling rows through one task.

A window with no ``PARTITION BY`` (or with a handful of huge partitions, such as
five tax families) runs in a single task.  These operators instead

1. range-partition the rows on (group, order) with ``repartitionByRange``, so
   every task holds a contiguous slice of the order and a large group is split
   across many tasks;
2. sort within each partition and number rows locally with
   ``monotonically_increasing_id`` (partition index in the upper bits, position
   in the lower 33 bits);
3. checkpoint that numbered data, so every later use sees the same
   partitioning;
4. count rows per (group, partition) - at most partitions + groups rows - and
   turn the counts into per-partition offsets with a small window;
5. join the offsets back, broadcast behind a row-count check.

The rank of a row is its group's offset in its partition plus its local
position.  The order must be a total order (end it with a unique column).

When the largest group is known to be small (one cheap aggregate decides), a
plain window partitioned by the group is used instead: one task per group is
then harmless and saves the extra passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.session import broadcast_if_small, cut_lineage

_LOW_BITS = (1 << 33) - 1
# Groups up to this many rows are ranked by a plain window (one task per group).
SINGLE_TASK_MAX_ROWS = 2_000_000


def _target_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _numbered_by_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows dealt out and sorted by ranges of ``order``, with their partition and place in it; checkpointed."""
    return cut_lineage(
        df.repartitionByRange(_target_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )


def running_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: str,
    rank_col: str,
    sum_col: str,
    partitions: int | None = None,
    single_task_max_rows: int | None = None,
) -> DataFrame:
    """Adds each row's number 1..n within its group in ``order``, and the sum of ``value`` up to and including it.

    ``order`` must be total within a group. Large groups are split by ranges as
    in ``rank_within_groups``; what stands before a range is added to its rows.
    """
    limit = SINGLE_TASK_MAX_ROWS if single_task_max_rows is None else single_task_max_rows
    so_far = (Window.unboundedPreceding, Window.currentRow)
    if (df.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0) <= limit:
        w = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumns({rank_col: F.row_number().over(w).cast("long"), sum_col: F.sum(value).over(w.rowsBetween(*so_far))})
    numbered = _numbered_by_ranges(df, [F.col(c) for c in (*groups, *order)], partitions)
    parts = numbered.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("_rows", "_sum")}
    offsets = broadcast_if_small(parts.withColumns(before).drop("_rows", "_sum"))
    w = Window.partitionBy(*groups, "_pid").orderBy("_pos")
    here = numbered.withColumns({rank_col: F.row_number().over(w).cast("long"), sum_col: F.sum(value).over(w.rowsBetween(*so_far))})
    added = {rank_col: F.col(rank_col) + F.col("_rows_before"), sum_col: F.col(sum_col) + F.col("_sum_before")}
    return here.join(offsets, [*groups, "_pid"]).withColumns(added).drop("_pid", "_pos", "_rows_before", "_sum_before")


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    size_col: str | None = "group_rows",
    partitions: int | None = None,
    single_task_max_rows: int | None = None,
    upper_bound_rows: int | None = None,
) -> DataFrame:
    """Adds ``rank_col`` = 1..n within each group in ``order``, and the group size n.

    With ``groups`` empty this is a global row number.
    """
    if single_task_max_rows is None:
        single_task_max_rows = SINGLE_TASK_MAX_ROWS
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    group_cols = [F.col(g) for g in groups]
    if upper_bound_rows is not None and (upper_bound_rows <= single_task_max_rows or not groups):
        largest = upper_bound_rows
    else:
        largest = df.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    if largest <= single_task_max_rows:
        w = Window.partitionBy(*group_cols).orderBy(*order_cols)
        ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
        if size_col:
            ranked = ranked.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*group_cols)))
        return ranked
    numbered = _numbered_by_ranges(df, group_cols + order_cols, partitions)

    counts = numbered.groupBy(*groups, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_start")
    )
    by_partition = Window.partitionBy(*groups).orderBy("_pid")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(by_partition.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*groups)))
    offsets = offsets.drop("_cnt")
    ranked = numbered.join(broadcast_if_small(offsets), [*groups, "_pid"], "inner").withColumn(
        rank_col, F.col("_offset") + F.col("_pos") - F.col("_start") + F.lit(1)
    )
    return ranked.drop("_pid", "_pos", "_start", "_offset")


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    col: str = "row_no",
    partitions: int | None = None,
    single_task_max_rows: int | None = None,
    upper_bound_rows: int | None = None,
) -> DataFrame:
    """Numbers all rows 1..N without gaps in ``order``.

    ``upper_bound_rows`` (a known bound on the row count) skips the size check.
    """
    return rank_within_groups(df, [], order, rank_col=col, size_col=None, partitions=partitions,
                              single_task_max_rows=single_task_max_rows, upper_bound_rows=upper_bound_rows)


def equal_count_bucket(rank: Column, n: Column, buckets: int = 100) -> Column:
    """NTILE-style bucket of the row with 1-based ``rank`` among ``n`` rows.

    With q = n div buckets and m = n mod buckets, the first m buckets hold q + 1
    rows and the rest q; a group with fewer than ``buckets`` rows uses buckets 1..n.
    """
    q = F.floor(n / F.lit(buckets))
    m = n - q * F.lit(buckets)
    big = m * (q + F.lit(1))
    return F.when(rank <= big, F.floor((rank - F.lit(1)) / (q + F.lit(1))) + F.lit(1)).otherwise(
        m + F.floor(F.try_divide(rank - big - F.lit(1), q)) + F.lit(1)
    ).cast("int")
