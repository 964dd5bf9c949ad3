"""Column expressions: text folding, classification rules and value parsing."""

from arrears.functions.parsing import (
    floor_timestamp,
    is_decimal_numeral,
    is_registration_date_text,
    parse_registration_date,
    round_balance,
)
from arrears.functions.text import (
    fold,
    like_contains,
    status_group,
    strip_leading_zeros,
    tax_family,
)

__all__ = [
    "fold", "like_contains", "status_group", "strip_leading_zeros", "tax_family",
    "floor_timestamp", "is_decimal_numeral", "is_registration_date_text",
    "parse_registration_date", "round_balance",
]
