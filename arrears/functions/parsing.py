"""Parsing of the raw feed texts: registration dates and balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.schemas import MONEY

# Accepted registration-date layout: YYYY-MM-DD, optionally a space or T and
# HH:MM:SS with optional fractional seconds.
REGISTRATION_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# A decimal numeral: optional minus sign, digits, optional point and digits.
DECIMAL_NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Registration dates before this instant are replaced by it.
DATE_FLOOR = "1980-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_registration_date_text(c: Column | str) -> Column:
    return _col(c).rlike(REGISTRATION_DATE_PATTERN)


def parse_registration_date(c: Column | str) -> Column:
    """Text to timestamp_ntz; any other layout or an impossible date gives NULL."""
    text = _col(c)
    as_cast = F.translate(text, "T", " ").try_cast("timestamp_ntz")
    return F.when(is_registration_date_text(text), as_cast).otherwise(F.lit(None).cast("timestamp_ntz"))


def floor_timestamp(c: Column | str, floor: str = DATE_FLOOR) -> Column:
    """Replaces values before ``floor`` with ``floor``; NULL stays NULL."""
    ts = _col(c)
    floor_value = F.lit(floor).cast("timestamp_ntz")
    return F.when(ts < floor_value, floor_value).otherwise(ts)


def is_decimal_numeral(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_NUMERAL_PATTERN)


def round_balance(c: Column | str) -> Column:
    """Decimal text rounded half away from zero to cents, as decimal(15,2).

    Text that is not a decimal numeral, or that needs more than 13 integer
    digits once rounded, gives NULL.
    """
    text = _col(c)
    return F.when(is_decimal_numeral(text), text.try_cast(MONEY)).otherwise(F.lit(None).cast(MONEY))
