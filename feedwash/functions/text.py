"""Text repairs for raw feed fields.

Every function takes and returns a ``Column`` and maps NULL to NULL. They are
plain compositions of built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the default location repair: ASCII letters, ASCII digits
# and the space (U+0020).
ASCII_ALNUM_SPACE = "A-Za-z0-9 "

# Characters kept by the Unicode-aware location repair: letters and decimal
# digits of any script, and the space.
UNICODE_ALNUM_SPACE = r"\p{L}\p{Nd} "

# Whitespace as Java regular expressions define ``\s``: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE_RUN = r"\s+"

# Characters removed when folding a store id for near-duplicate search: space,
# tab, line feed, carriage return, form feed, vertical tab and no-break space.
FOLD_REMOVED = "[ \\t\\n\\r\\f\\x0B\\u00A0]"


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col)


def strip_junk(col: Column, allowed: str = ASCII_ALNUM_SPACE) -> Column:
    """Delete every character outside the ``allowed`` character-class body, then trim.

    ``allowed`` is the inside of a regular-expression character class, such as
    the default ``"A-Za-z0-9 "``. Junk is deleted, not replaced, so
    ``"Lake-Town"`` becomes ``"LakeTown"`` and ``"#!"`` becomes ``""``.
    """
    return F.trim(F.regexp_replace(col, f"[^{allowed}]+", ""))


def collapse_whitespace(col: Column) -> Column:
    """Turn each maximal run of whitespace into a single space."""
    return F.regexp_replace(col, WHITESPACE_RUN, " ")


def digits_only(col: Column) -> Column:
    """Keep only ASCII digits, anywhere in the value; the result stays text."""
    return F.regexp_replace(col, "[^0-9]+", "")


def empty_to_null(col: Column) -> Column:
    """Turn the empty string into NULL; every other value, even ``" "``, stays."""
    return F.nullif(col, F.lit(""))


def repair_location(col: Column, allowed: str = ASCII_ALNUM_SPACE) -> Column:
    """Location repair: trim, delete junk, trim again, collapse whitespace runs."""
    return collapse_whitespace(strip_junk(trim_spaces(col), allowed))


def fold_store_id(col: Column) -> Column:
    """Fold a store id for near-duplicate search: drop blanks, upper-case ASCII.

    ``F.upper`` would also change non-ASCII letters, so only ``a-z`` is mapped.
    """
    no_blanks = F.regexp_replace(col, FOLD_REMOVED, "")
    return F.translate(no_blanks, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
