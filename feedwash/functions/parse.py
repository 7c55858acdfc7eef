"""Parsing of money amounts and sale dates from dirty text.

Spark 4 runs with ANSI mode on, where a plain ``cast`` or ``to_date`` aborts the
whole job on one bad value. These parsers first check the text's shape with a
regular expression and then use the ``try_`` forms, so bad input gives NULL and
the result does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept from a money field before it is read as a number.
MONEY_KEEP = r"[^0-9.\-]+"

# Shape of a readable amount once stripped: an optional leading minus, then
# digits with at most one decimal point and at least one digit. Over text made
# only of digits, '.' and '-', Spark's ``try_cast`` to a number accepts exactly
# this shape, so the parser relies on it instead of a second regular
# expression (a property test holds the two together).
MONEY_SHAPE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Shape of a sale date: four digits, dash, two digits, dash, two digits.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def money_text(col: Column) -> Column:
    """Delete every character except ASCII digits, ``.`` and ``-``."""
    return F.regexp_replace(col, MONEY_KEEP, "")


def parse_money(col: Column, dtype: str = "double") -> Column:
    """Read a money field as ``dtype`` after dropping currency signs and separators.

    Locale is ignored: ``"12,50"`` reads as 1250 and ``"($5.00)"`` as 5. Text
    whose remainder is not a plain number, such as ``"$"``, ``"-"`` or
    ``"$1.2.3"``, gives NULL. With a decimal ``dtype`` such as
    ``"decimal(12,2)"`` the value is rounded half up to the type's scale and is
    NULL when it does not fit. ``-0`` reads as ``0``, so both are one amount.
    """
    amount = money_text(col).try_cast(dtype)
    return amount + F.lit(0.0).cast(dtype) if dtype in ("double", "float") else amount


def parse_date(col: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Read text as a date, strictly and without trimming.

    With the default format the whole text must be ``yyyy-MM-dd`` naming a real
    calendar date; padded text, ``2021-3-4``, a time of day or ``2022-02-30``
    give NULL, never an error.
    """
    if fmt == "yyyy-MM-dd":
        # Once the shape is fixed, the built-in cast only has to reject
        # impossible days and months, and is much cheaper than a pattern parse.
        return F.when(col.rlike(ISO_DATE_SHAPE), col.try_cast("date"))
    return F.try_to_date(col, fmt)
