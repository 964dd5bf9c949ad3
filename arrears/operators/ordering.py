"""Sorting and paging of query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.ranking import global_row_number

# Case- and accent-insensitive collation for report order by name.
NAME_COLLATION = "UNICODE_CI_AI"
# Rows that a top-k gathers in one task at most; larger pages are cut from numbered rows.
TOP_ROWS = 100_000


def sort_by_choice(df: DataFrame, choices: dict[str, str], key: str, direction: str, tie_breaker: str) -> DataFrame:
    """Sorts on an allow-listed column, ascending or descending, ties broken by a unique column."""
    if key not in choices:
        raise ValueError(f"sort key must be one of {sorted(choices)}")
    if direction not in ("asc", "desc"):
        raise ValueError("sort direction must be 'asc' or 'desc'")
    col = F.col(choices[key])
    return df.orderBy(col.asc() if direction == "asc" else col.desc(), F.col(tie_breaker).asc())


def by_label(name: Column | str) -> Column:
    """Sort key for report labels: case and accents ignored."""
    return F.collate(F.col(name) if isinstance(name, str) else name, NAME_COLLATION)


def paginate(df: DataFrame, order: Sequence[Column | str], skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows skip + 1 to skip + limit in ``order``, which must be total.

    Pages near the start are planned as a top-k. Others come from a numbering of
    all rows by ranges, so that no page has to fit in one task.
    """
    if skip < 0:
        raise ValueError("skip must be >= 0")
    if limit <= 0:
        raise ValueError("limit must be > 0")
    if skip + limit <= TOP_ROWS:
        return df.orderBy(*order).offset(skip).limit(limit)
    row = F.col("_row")
    numbered = global_row_number(df, order, "_row")
    return numbered.where((row > skip) & (row <= skip + limit)).orderBy(row).drop("_row")


def sorted_small(df: DataFrame, *cols) -> DataFrame:
    """Sorted output for a result with a bounded number of rows (a report).

    One partition sorted locally: no range-partitioning pass, which a global
    ``orderBy`` would spend on sampling a result this small.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)
