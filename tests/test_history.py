"""History, completeness, price periods, partial copies and split records on hand-written rows, all made up."""

from __future__ import annotations

import datetime as dt

import pytest

from feedwash.operators.history import price_periods, table_history, week_completeness
from feedwash.operators.partial_copies import drop_partial_copies
from feedwash.plans.spec import RAW_COLUMNS
from feedwash.sources.split_records import recover_split_records

FEED = ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + ", source_file string, loaded_at timestamp_ntz"
CLEAN = "store_id string, store_location string, product_category string, product_id string, mrp double, cp double, discount double, sp double, date date"


def landed(product, file, day, date="2022-01-05", store="S1"):
    return (store, "Town", "Toys", product, "1", None, "0", "2", date, file, dt.datetime(2022, 1, day))


def test_history_merges_touching_periods_and_keeps_returns_apart(spark):
    feed = [
        landed("1", "a", 1), landed("1", "a", 1), landed("2", "a", 2), landed("1", "a", 4),  # gone on the 2nd, back on the 4th
        landed("2", "b", 3), landed("9", "b", 5, store=None),  # held through b from the 3rd to the 5th
    ]
    got = table_history(spark.createDataFrame(feed, FEED)).collect()
    periods = sorted((r["product_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got)
    assert periods == [("1", 1, 2), ("1", 4, None), ("2", 2, 5)]


def test_week_completeness_counts_a_row_when_it_first_landed(spark):
    feed = [landed("1", "a", 9), landed("1", "b", 20), landed("2", "b", 20), landed("3", "c", 1), landed("4", "c", 1, date="x")]
    got = sorted(map(tuple, week_completeness(spark.createDataFrame(feed, FEED)).collect()))
    monday = dt.date(2022, 1, 3)
    assert got == [(monday, -1, 1, 1, 2.0, 1 / 3), (monday, 0, 1, 2, 4.0, 2 / 3), (monday, 2, 1, 3, 6.0, 1.0)]


def test_price_periods_with_ties_gaps_and_returns(spark):
    sales = [(1, 5.0), (1, 4.0), (3, 4.0), (4, 6.0), (4, 6.0), (4, 4.0), (9, 4.0), (10, None)]
    rows = [("S", str(i), None, "1", None, None, None, sp, dt.date(2022, 1, day)) for i, (day, sp) in enumerate(sales)]
    got = sorted((r[1].day, r[2].day, *r[3:]) for r in price_periods(spark.createDataFrame(rows, CLEAN)).collect())
    assert got == [(1, 3, 4.0, 2, None), (4, 4, 6.0, 1, 4.0), (9, 9, 4.0, 1, 6.0)]


def test_partial_copies_go_and_rows_that_complete_each_other_stay(spark):
    def row(place=None, mrp=None, sp=None, product="1"):
        return ("S", place, None, product, mrp, None, None, sp, None)

    stay = [row("Town", 1.0), row("Town", None, 2.0), row("town"), row(product="2")]
    df = spark.createDataFrame([*stay, row(), row("Town"), row(None, 1.0)], CLEAN)
    kept = drop_partial_copies(df)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(stay, key=str)
    assert drop_partial_copies(kept).count() == len(stay)


@pytest.mark.parametrize("block_lines", [1, 2, 3, 100])
def test_split_records_are_put_together_whatever_the_block(spark, block_lines):
    lines = {
        "a": ['"header', 'S1,"one\r', "", 'two ""x"" ",c\r', 'S2,b"c,"d"', 'S3,"p', 'q","r', 's",t', "S4,,", 'S5,"open'],
        "b": ["header", 'S6,"to', 'the, "" end'],
        "c": ["header", "S7,x"],
    }
    rows = [(f, i, x) for f, texts in lines.items() for i, x in enumerate(texts, 1)]
    df = spark.createDataFrame([*rows, rows[1]], "source_file string, line_no long, line string")
    got = sorted(tuple(r)[:7] for r in recover_split_records(df, block_lines=block_lines).collect())
    assert got == [
        ("a", 2, 4, "S1", 'one\n\ntwo "x" ', "c", None),
        ("a", 6, 8, "S3", "p\nq", "r\ns", "t"),
        ("b", 2, 3, "S6", 'to\nthe, " end', None, None),
    ]
