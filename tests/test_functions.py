"""Edge values of the column repairs and parsers, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwash.functions import (
    UNICODE_ALNUM_SPACE,
    collapse_whitespace,
    digits_only,
    empty_to_null,
    fold_store_id,
    parse_date,
    parse_money,
    repair_location,
    strip_junk,
    trim_spaces,
)

CASES = [
    (trim_spaces, " ab ", "ab"),
    (trim_spaces, "\tab\t", "\tab\t"),
    (trim_spaces, " ab", " ab"),
    (trim_spaces, "   ", ""),
    (strip_junk, "Lake-Town *", "LakeTown"),
    (strip_junk, "Lake\tTown", "LakeTown"),
    (strip_junk, "Lake - Town", "Lake  Town"),
    (strip_junk, "São Tomé", "So Tom"),
    (strip_junk, "#!", ""),
    (collapse_whitespace, "Lake \t Town", "Lake Town"),
    (collapse_whitespace, " Lake\n\r\x0b\fTown ", " Lake Town "),
    (collapse_whitespace, "Lake  Town", "Lake  Town"),
    (repair_location, " Old - Zandra-on-Sea *", "Old ZandraonSea"),
    (digits_only, "00-41x05^", "004105"),
    (digits_only, "none", ""),
    (empty_to_null, "", None),
    (empty_to_null, " ", " "),
    (empty_to_null, "NULL", "NULL"),
    (fold_store_id, " ab 1\t2x ", "AB12X"),
    (fold_store_id, "é", "é"),
]

MONEY = [
    ("$1,250.75", 1250.75),
    ("-$1.25", -1.25),
    ("$.5", 0.5),
    ("($5.00)", 5.0),
    ("12,50", 1250.0),
    ("1.234,56", 1.23456),
    ("1e3", 13.0),
    ("Rs. 40", 0.4),
    ("40.00 USD", 40.0),
    ("$40", 40.0),
    ("7.", 7.0),
    ("$", None),
    ("-", None),
    ("n/a", None),
    ("$1.2.3", None),
    ("10-20", None),
    ("NaN", None),
    ("", None),
    (None, None),
]

DATES = [
    ("2020-02-29", dt.date(2020, 2, 29)),
    ("2021-02-29", None),
    ("2021-02-30", None),
    ("2021-13-01", None),
    ("04/03/2021", None),
    ("2021/03/04", None),
    ("", None),
    ("2021-3-4", None),
    (" 2021-03-04", None),
    ("2021-03-04 ", None),
    ("2021-03-04 10:00:00", None),
    ("12021-03-04", None),
    (None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_text_repairs(spark, ansi):
    for fn, value, expected in CASES:
        assert _apply(spark, fn, [value, None]) == [expected, None], (fn.__name__, value)


def test_unicode_location_keeps_letters(spark, ansi):
    got = _apply(spark, lambda c: strip_junk(c, UNICODE_ALNUM_SPACE), ["Sorbeç)", "São Tomé #2", "Ὀδυσσεύς!"])
    assert got == ["Sorbeç", "São Tomé 2", "Ὀδυσσεύς"]


def test_parse_money(spark, ansi):
    got = _apply(spark, parse_money, [v for v, _ in MONEY])
    for (value, expected), g in zip(MONEY, got):
        assert g == expected, value


def test_parse_money_decimal(spark, ansi):
    values = ["$40.001", "$40.005", "-$0.125", "$12345678901", "$9999999999.99", "$"]
    got = _apply(spark, lambda c: parse_money(c, "decimal(12,2)"), values)
    assert [None if g is None else str(g) for g in got] == ["40.00", "40.01", "-0.13", None, "9999999999.99", None]


def test_parse_date(spark, ansi):
    got = _apply(spark, parse_date, [v for v, _ in DATES])
    for (value, expected), g in zip(DATES, got):
        assert g == expected, value
