"""Text folding and the name-based classification rules.

``fold`` makes comparisons ignore case and accents: the text is taken in Unicode
canonical decomposition, combining marks are dropped and the rest is
lower-cased.  Nothing is trimmed, so a leading space still counts.

Spark has no Unicode-normalisation function, so the decomposition is done with
``translate``: the mapping from each precomposed letter to its base letter is
derived at import time from the Unicode database (``unicodedata``), for every
character whose canonical decomposition is one base character, followed by
combining marks or by nothing.  Marks that arrive already
decomposed are removed with a ``\\p{M}`` regular expression.  All of it stays
inside Spark's generated code; no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def decomposition_table() -> tuple[str, str]:
    """Accented letters and, at the same places, their base letters."""
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base, marks = nfd[0], nfd[1:]
        if unicodedata.combining(base) or not all(unicodedata.category(m).startswith("M") for m in marks):
            continue
        source.append(ch)
        target.append(base)
    return "".join(source), "".join(target)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Case- and accent-insensitive form of a text column (NULL stays NULL)."""
    source, target = decomposition_table()
    decomposed = F.translate(_col(c), source, target)
    return F.lower(F.regexp_replace(decomposed, r"\p{M}", ""))


def fold_text(text: str) -> str:
    """The same folding for a Python string (used for parameters and tests)."""
    nfd = unicodedata.normalize("NFD", text)
    unmarked = "".join(ch for ch in nfd if not unicodedata.category(ch).startswith("M"))
    # Hangul syllables fall into letters, not marks; ``fold`` leaves them whole.
    return unicodedata.normalize("NFC", unmarked).lower()


def like_contains(c: Column | str, text: str) -> Column:
    """True when the folded column contains the folded text.

    ``%`` and ``_`` in the text keep their LIKE meaning (any run of characters,
    exactly one character); a backslash is taken literally.
    """
    needle = fold_text(text).replace("\\", "\\\\")
    return F.like(fold(c), F.lit("%" + needle + "%"))


# Name prefixes of the tax families, tried in this order on the folded name.
FAMILY_PREFIXES = [("iptu", "IPTU"), ("iss", "ISS"), ("taxa", "Taxas"), ("multa", "Multas"), ("itbi", "ITBI")]


def tax_family(name: Column | str) -> Column:
    """Tax family of a debt-type name by its folded prefix, or NULL."""
    folded = fold(name)
    expr = None
    for prefix, family in FAMILY_PREFIXES:
        cond = folded.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(None).cast("string"))


# Status-group rules on the folded status name: (group, prefixes, whole names).
STATUS_GROUP_RULES = [
    ("Em cobranca", ["cobranca"], ["parcelada", "leilao", "arrematacao", "negociada", "parcelamento irregular"]),
    ("Cancelada", ["cancelada"], ["migracao cancelamento"]),
    ("Quitada", ["paga"], ["migracao pagos"]),
]
STATUS_GROUPS = [group for group, _, _ in STATUS_GROUP_RULES]


def status_group(name: Column | str) -> Column:
    """Status group of a status name (in collection, cancelled, paid) or NULL."""
    folded = fold(name)
    expr = None
    for group, prefixes, names in STATUS_GROUP_RULES:
        cond = folded.isin(names)
        for prefix in prefixes:
            cond = cond | folded.startswith(prefix)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(None).cast("string"))


def strip_leading_zeros(c: Column | str) -> Column:
    """Tax-id text with leading zeros removed, for repeat detection."""
    return F.regexp_replace(_col(c), r"^0+", "")
