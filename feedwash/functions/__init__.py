"""Column-level repairs and parsers, each a composition of built-in expressions."""
from feedwash.functions.parse import money_text, parse_date, parse_money
from feedwash.functions.text import (
    ASCII_ALNUM_SPACE,
    UNICODE_ALNUM_SPACE,
    collapse_whitespace,
    digits_only,
    empty_to_null,
    fold_store_id,
    repair_location,
    strip_junk,
    trim_spaces,
)

__all__ = [
    "ASCII_ALNUM_SPACE",
    "UNICODE_ALNUM_SPACE",
    "collapse_whitespace",
    "digits_only",
    "empty_to_null",
    "fold_store_id",
    "money_text",
    "parse_date",
    "parse_money",
    "repair_location",
    "strip_junk",
    "trim_spaces",
]
