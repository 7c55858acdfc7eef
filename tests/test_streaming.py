"""Streaming jobs on small made-up landings, with a stop and restart half way."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from feedwash.plans.spec import RAW_COLUMNS, clean_table
from feedwash.streaming.feed_streams import (
    StreamPaths,
    daily_sales_view,
    landing_schema,
    read_landings,
    run_metrics_view,
    stream_clean,
    stream_daily_sales,
    stream_dedupe_within_window,
    stream_land_raw,
    stream_run_metrics,
    stream_session,
)

from .conftest import canon

T0 = dt.datetime(2022, 5, 10, 8, 0, 0)


def _rec(store, loc, pid, sp, date, file, hours):
    return (store, loc, "Toys", pid, f"${sp}", "$1", "$0", f"${sp}", date, file, T0 + dt.timedelta(hours=hours))


# Made-up landings, in arrival order: copies across landings, a late sale, a
# row without keys, a copy 49 hours after the first and one 47 hours after.
LANDINGS = [
    [
        _rec("S1", "Lake(", "0001", 5, "2022-05-09", "a.csv", 0),
        _rec("S1", "Lake(", "0001", 5, "2022-05-09", "a.csv", 0),
        _rec("S2", "Hill", "0002x", 7, "2022-04-01", "a.csv", 0),
        _rec("  ", "Hill", "0003", 7, "2022-05-09", "a.csv", 0),
    ],
    [
        _rec("S1", "Lake", "0001", 5.00, "2022-05-09", "b.csv", 47),
        _rec("S3", "Port", "0004", 9, "2022-05-11", "b.csv", 47),
    ],
    [
        _rec("S1", "Lake", "0001", 5, "2022-05-09", "c.csv", 96),
        _rec("S3", "Port", "0004", 9, "2022-05-11", "c.csv", 96),
        _rec("S4", "Elm", None, 1, "2022-05-12", "c.csv", 96),
    ],
    [
        _rec("S1", "Lake", "0001", 5, "2022-05-09", "d.csv", 97),
        _rec("S5", "Bay", "0005", 3, "2022-05-14", "d.csv", 97),
    ],
]


def _stage(spark, folder, landings, offset):
    for i, rows in enumerate(landings):
        path = os.path.join(folder, f"landing-{offset + i:03d}")
        spark.createDataFrame(rows, landing_schema()).coalesce(1).write.parquet(path)
        stamp = time.time() - 100 + offset + i
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (stamp, stamp))


def _run_in_two_parts(spark, start):
    folder = tempfile.mkdtemp(prefix="landing-")
    for part, chunk in enumerate((LANDINGS[:2], LANDINGS[2:])):
        _stage(spark, folder, chunk, part * 2)
        for q in start(read_landings(spark, folder, files_per_batch=1)):
            q.awaitTermination()
            assert q.exception() is None


def _paths(name):
    base = tempfile.mkdtemp(prefix=name + "-")
    return StreamPaths(os.path.join(base, "out"), os.path.join(base, "checkpoint"))


def _all_rows(spark):
    rows = [r for landing in LANDINGS for r in landing]
    return spark.createDataFrame(rows, landing_schema())


def test_stream_clean_is_distinct_across_restarts(spark):
    clean, quarantine = _paths("clean"), _paths("quarantine")
    _run_in_two_parts(spark, lambda raw: stream_clean(raw, clean, quarantine, available_now=True))
    expected = clean_table(_all_rows(spark).select(*RAW_COLUMNS))
    assert canon(spark.read.parquet(clean.output).collect()) == canon(expected.collect())
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine.output).collect())
    assert reasons == ["no_product_id", "no_store_id"]


def test_stream_clean_keeps_its_state_on_disk(spark):
    clean, quarantine = _paths("clean"), _paths("quarantine")
    folder = tempfile.mkdtemp(prefix="landing-")
    _stage(spark, folder, LANDINGS, 0)
    queries = stream_clean(read_landings(stream_session(spark, 2), folder, files_per_batch=9), clean, quarantine, available_now=True)
    for q in queries:
        q.awaitTermination()
    state = queries[0].lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == clean_table(_all_rows(spark).select(*RAW_COLUMNS)).count()
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])


def test_stream_land_raw_exactly_once(spark):
    bronze = _paths("bronze")
    _run_in_two_parts(spark, lambda raw: (stream_land_raw(raw, bronze, available_now=True),))
    assert canon(spark.read.parquet(bronze.output).collect()) == canon(_all_rows(spark).collect())


def test_stream_run_metrics(spark):
    raw_counts, clean_counts = _paths("raw-counts"), _paths("clean-counts")
    _run_in_two_parts(spark, lambda raw: stream_run_metrics(raw, raw_counts, clean_counts, available_now=True))
    got = {r["source_file"]: (r["raw_rows"], r["clean_rows"], r["removed_rows"]) for r in run_metrics_view(spark, raw_counts.output, clean_counts.output).collect()}
    assert got == {"a.csv": (4, 2, 2), "b.csv": (2, 2, 0), "c.csv": (3, 2, 1), "d.csv": (2, 2, 0)}
    assert set(spark.read.parquet(clean_counts.output).columns) == {"source_file", "loaded_at", "row_digest", "batch_id"}


def test_stream_daily_sales_ignores_late_rows(spark):
    out = _paths("daily")
    _run_in_two_parts(spark, lambda raw: (stream_daily_sales(raw, out, available_now=True),))
    got = {(r["store_id"], str(r["date"])): (r["n_rows"], r["total_sp"]) for r in daily_sales_view(spark, out.output).collect()}
    assert got == {("S1", "2022-05-09"): (1, 5.0), ("S3", "2022-05-11"): (1, 9.0), ("S5", "2022-05-14"): (1, 3.0)}
    assert set(spark.read.parquet(out.output).columns) == {"store_id", "date", "sp", "discount", "row_digest", "batch_id"}


def _brute_dedupe(rows, hours=48):
    last, kept = {}, []
    for r in sorted(rows, key=lambda r: r[-1]):
        key, t = r[:-1], r[-1]
        if key not in last or t > last[key] + dt.timedelta(hours=hours):
            last[key] = t
            kept.append(r)
    return kept


def test_stream_dedupe_within_window(spark):
    out = _paths("dedupe")
    _run_in_two_parts(spark, lambda raw: (stream_dedupe_within_window(raw, out, available_now=True),))
    from feedwash.plans.spec import keys_present, repair_rows

    keyed = repair_rows(_all_rows(spark), keep=("loaded_at",)).where(keys_present())
    expected = _brute_dedupe([tuple(r) for r in keyed.collect()])
    got = spark.read.parquet(out.output).collect()
    assert canon(got) == canon(expected)
    s1 = sorted(r["loaded_at"] for r in got if r["store_id"] == "S1")
    assert s1 == [T0, T0 + dt.timedelta(hours=96)]


def test_stream_dedupe_remembers_no_texts(spark):
    out, folder, letters = _paths("dedupe"), tempfile.mkdtemp(prefix="landing-"), 100_000
    rows = [_rec(f"S{i}", "x" * letters, "0001", 5, "2022-05-09", "a.csv", 0) for i in range(20)]
    _stage(spark, folder, [rows], 0)
    query = stream_dedupe_within_window(read_landings(spark, folder), out, available_now=True)
    query.awaitTermination()
    assert spark.read.parquet(out.output).count() == len(rows)
    assert 0 < max(p["stateOperators"][0]["memoryUsedBytes"] for p in query.recentProgress) < len(rows) * letters / 2


def test_stream_session_leaves_caller_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    derived = stream_session(spark, 3)
    assert derived.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert derived.sparkContext is spark.sparkContext
