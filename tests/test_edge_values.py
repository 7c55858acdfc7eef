"""Hand-written rows and expected results for edge values. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from feedwash.functions.parse import parse_date
from feedwash.operators.columns import dedupe_rows
from feedwash.plans.full_load import ParquetSink, RunLock, run_full_load
from feedwash.plans.spec import RAW_COLUMNS, clean_table
from feedwash.sources.parquet import overlaps
from feedwash.streaming.feed_streams import (
    StreamPaths,
    daily_sales_view,
    read_landings,
    run_metrics_view,
    stream_daily_sales,
    stream_dedupe_within_window,
    stream_run_metrics,
    stream_session,
)

RAW = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def raw_row(store="S1", product="1", sp="1", date="2022-01-01"):
    return (store, "Town", "Toys", product, "1", "1", "0", sp, date)


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="edge-values-")


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n", " "])
def test_date_followed_by_anything_is_null(spark, ending):
    df = spark.createDataFrame([("2021-03-04",), ("2021-03-04" + ending,)], "d string")
    assert [r[0] for r in df.select(parse_date(F.col("d"))).collect()] == [dt.date(2021, 3, 4), None]


def test_minus_zero_and_zero_are_one_amount(spark):
    rows = clean_table(spark.createDataFrame([raw_row(sp="-0"), raw_row(sp="0"), raw_row(sp="-$0.00")], RAW)).collect()
    assert [str(r["sp"]) for r in rows] == ["0.0"]


@pytest.mark.parametrize("rows", [[], [raw_row(store="  ")], [raw_row(store=None), raw_row(product=None)]])
def test_full_load_of_nothing_clean_empties_the_target(spark, rows):
    target, rejected = os.path.join(new_dir(), "clean"), os.path.join(new_dir(), "rejected")
    run_full_load(spark, spark.createDataFrame([raw_row()], RAW), ParquetSink(target))
    assert spark.read.parquet(target).count() == 1
    counts = run_full_load(spark, spark.createDataFrame(rows, RAW), ParquetSink(target), quarantine=ParquetSink(rejected))
    assert tuple(counts.first()) == (len(rows), 0, len(rows))
    assert spark.read.parquet(target).count() == 0
    assert spark.read.parquet(rejected).count() == len(rows)


@pytest.mark.parametrize(
    ("target", "source", "expected"),
    [
        ("file:/data/x/out", "/data/x", True),
        ("/data/y/../x", "/data/x", True),
        ("/data/x/part.csv", "/data/x/*.csv", True),
        ("/data/x", "/data/*/feed", True),
        ("s3a://a/x", "s3a://b/x", False),
        ("/data/xy", "/data/x", False),
    ],
)
def test_overlapping_targets(target, source, expected):
    assert overlaps(target, [source]) is expected


def test_lock_of_a_killed_run_is_taken_over_and_a_live_one_is_not(spark):
    lock = os.path.join(new_dir(), "lock")
    with open(lock, "w"):
        pass
    os.utime(lock, (time.time() - 3600,) * 2)
    with RunLock(spark, lock, expires_seconds=60), pytest.raises(RuntimeError), RunLock(spark, lock, expires_seconds=60):
        pass
    assert not os.path.exists(lock)


def test_dedupe_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "x string, y int")
    assert sorted(map(tuple, dedupe_rows(df).collect()), key=str) == [("a", None), ("b", 1)]


def land(spark, folder, number, rows, loaded_at):
    """One landed file; file times follow ``number`` so that the stream reads them in order."""
    df = spark.createDataFrame([(*r, "feed.csv", loaded_at) for r in rows], RAW + ", source_file string, loaded_at timestamp_ntz")
    path = os.path.join(folder, f"file={number}")
    df.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000 + number,) * 2)


def finish(*queries):
    for q in queries:
        q.awaitTermination()


def test_streams_keep_late_parts_and_count_copies_once(spark):
    landing, streams = os.path.join(new_dir(), "landing"), stream_session(spark, 2)
    first, later = dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 27)
    for i in range(4):
        land(spark, landing, i, [raw_row(product=str(i), date="2022-01-04")], first)
    land(spark, landing, 4, [raw_row(product="9", date="2022-02-20")], first)  # dated ahead of its arrival
    land(spark, landing, 5, [raw_row(product="9", date="2022-02-20")], later)
    land(spark, landing, 6, [raw_row(product="7", date="2022-01-04")], first)  # a late part of the first landing

    def paths():
        return StreamPaths(os.path.join(new_dir(), "out"), os.path.join(new_dir(), "checkpoint"))

    raw_counts, clean_rows, daily, kept = paths(), paths(), paths(), paths()
    for _ in range(2):  # the second run starts again from the checkpoint and finds nothing new
        finish(*stream_run_metrics(read_landings(streams, landing), raw_counts, clean_rows, available_now=True))
        finish(stream_daily_sales(read_landings(streams, landing), daily, available_now=True))
    metrics = {r["loaded_at"]: (r["raw_rows"], r["clean_rows"]) for r in run_metrics_view(spark, raw_counts.output, clean_rows.output).collect()}
    assert metrics == {first: (6, 6), later: (1, 1)}
    sales = {str(r["date"]): r["n_rows"] for r in daily_sales_view(spark, daily.output).collect()}
    assert sales == {"2022-01-04": 5, "2022-02-20": 1}

    finish(stream_dedupe_within_window(read_landings(streams, landing), kept, available_now=True))
    products = [r["product_id"] for r in spark.read.parquet(kept.output).where(F.col("loaded_at") == F.lit(first)).collect()]
    assert sorted(products)[:4] == ["0", "1", "2", "3"]
