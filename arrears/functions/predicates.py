"""Optional filters as Column predicates.

Each builder returns a Column (or None when the filter is not given), and
``all_of`` ANDs the given ones; with none, every row is kept.  Predicates on
stored columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.functions.text import fold, fold_text, like_contains


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(c: Column | str, value=None) -> Column | None:
    """``c = value`` when a value is given."""
    return None if value is None else _col(c) == F.lit(value)


def in_range(c: Column | str, lo=None, hi=None, name: str = "value") -> Column | None:
    """Inclusive bounds, each optional; ``lo > hi`` is an error."""
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"minimum {name} must not exceed maximum {name}")
    preds = []
    if lo is not None:
        preds.append(_col(c) >= F.lit(lo))
    if hi is not None:
        preds.append(_col(c) <= F.lit(hi))
    return all_of(preds) if preds else None


def contains_folded(c: Column | str, text: str = "") -> Column | None:
    """LIKE '%text%' ignoring case and accents; an empty text disables the filter."""
    return like_contains(c, text) if text else None


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the folded value starts with any of the folded prefixes."""
    folded = fold(c)
    preds = [folded.startswith(fold_text(p)) for p in prefixes]
    return all_of(preds, any_=True)


def one_of(c: Column | str, values: Iterable, folded: bool = False) -> Column:
    """Membership in a literal list; texts compare folded when asked."""
    values = list(values)
    if folded:
        return fold(c).isin([fold_text(v) for v in values])
    return _col(c).isin(values)


def all_of(preds: Iterable[Column | None], any_: bool = False) -> Column:
    """AND (or OR) of the predicates that were given; TRUE when none (FALSE for OR)."""
    given = [p for p in preds if p is not None]
    if not given:
        return F.lit(not any_)
    out = given[0]
    for p in given[1:]:
        out = (out | p) if any_ else (out & p)
    return out
