"""Column expressions built only from Spark's native functions (they stay in codegen)."""

from tessera.functions.dates import utc_date, utc_month, utc_year
from tessera.functions.text import (
    ASCII_WHITESPACE,
    collapse_whitespace,
    normalize_text,
    phone_std,
    tokens,
    trim_spaces,
    year_in_parens,
)

__all__ = [
    "ASCII_WHITESPACE",
    "collapse_whitespace",
    "normalize_text",
    "phone_std",
    "tokens",
    "trim_spaces",
    "utc_date",
    "utc_month",
    "utc_year",
    "year_in_parens",
]
