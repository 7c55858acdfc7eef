"""Full loads, merges into targets, JDBC round trips, run exclusion and retries."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedwash import jobs
from feedwash.jobs_sql import APPEND_NEW_CLEAN_ROWS_SQL, OVERWRITE_DATES_FROM_FEED_SQL, UPSERT_BY_SALE_KEY_SQL
from feedwash.operators import merge
from feedwash.plans.full_load import ParquetSink, RunLock, run_full_load, run_with_retry
from feedwash.plans.merge_jobs import (
    CLEAN_COLUMNS,
    append_into_parquet,
    overwrite_dates_in_parquet,
    read_monthly,
    read_target,
    upsert_into_parquet,
    write_monthly,
)
from feedwash.plans.spec import RAW_COLUMNS
from feedwash.sources.parquet import overlaps

from .conftest import assert_matches_sql, canon

SCHEMA = (
    "store_id string, store_location string, product_category string, product_id string, "
    "mrp double, cp double, discount double, sp double, date date"
)


def _new_dir(prefix: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=prefix), "t")


def _rows(spark, rows):
    import datetime as dt

    fixed = [tuple(dt.date.fromisoformat(v) if i == 8 and v else v for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(fixed, SCHEMA)


# Made-up loaded rows and batch rows; NULL dates and NULL locations included.
LOADED = [
    ("S1", "Town", "Toys", "001", 1.0, 0.5, 0.0, 1.0, "2022-01-01"),
    ("S1", "Town", "Toys", "002", 2.0, 1.0, 0.0, 2.0, "2022-01-02"),
    ("S2", None, "Books", "003", 3.0, 1.5, 0.0, 3.0, None),
]
BATCH = [
    ("S1", "Town", "Toys", "001", 1.0, 0.5, 0.0, 1.0, "2022-01-01"),
    ("S1", "Town", "Toys", "002", 2.5, 1.0, 0.0, 2.5, "2022-01-02"),
    ("S2", None, "Books", "004", 4.0, 2.0, 0.0, 4.0, None),
]


def test_merge_semantics(spark):
    loaded, batch = _rows(spark, LOADED), _rows(spark, BATCH)
    appended = canon(merge.append_new_rows(loaded, batch).collect())
    assert len(appended) == 5
    by_date = canon(merge.overwrite_dates(loaded, batch).collect())
    assert by_date == canon(batch.collect())
    upserted = canon(merge.upsert_by_key(loaded, batch).collect())
    assert len(upserted) == 4 and ("S2", None, "Books", "003", 3.0, 1.5, 0.0, 3.0, None) in upserted
    changes = {(r["product_id"], r["change"]) for r in merge.change_set(batch, loaded).collect()}
    assert changes == {("002", "insert"), ("004", "insert"), ("002", "delete"), ("003", "delete")}


def _staged(spark, sf_dir, partitioned):
    uri = _new_dir("target-")
    loaded = jobs.table(spark, sf_dir, "loaded_txns").select(*CLEAN_COLUMNS)
    if partitioned:
        write_monthly(loaded, uri)
    else:
        loaded.write.parquet(uri)
    return uri


def test_append_into_parquet_is_idempotent(spark, sf_tiny):
    uri = _staged(spark, sf_tiny, partitioned=False)
    batch = jobs.clean(spark, sf_tiny)
    append_into_parquet(spark, batch, uri)
    first = canon(read_target(spark, uri).collect())
    append_into_parquet(spark, batch, uri)
    assert canon(read_target(spark, uri).collect()) == first
    assert_matches_sql(read_target(spark, uri), sf_tiny, APPEND_NEW_CLEAN_ROWS_SQL)


def test_overwrite_dates_and_upsert_in_parquet(spark, sf_tiny):
    batch = jobs.clean(spark, sf_tiny)
    uri = _staged(spark, sf_tiny, partitioned=True)
    overwrite_dates_in_parquet(spark, batch, uri, _new_dir("stage-"))
    overwrite_dates_in_parquet(spark, batch, uri, _new_dir("stage-"))
    assert_matches_sql(read_monthly(spark, uri).select(*CLEAN_COLUMNS), sf_tiny, OVERWRITE_DATES_FROM_FEED_SQL)
    uri = _staged(spark, sf_tiny, partitioned=True)
    upsert_into_parquet(spark, batch, uri, _new_dir("stage-"))
    upsert_into_parquet(spark, batch, uri, _new_dir("stage-"))
    assert_matches_sql(read_monthly(spark, uri).select(*CLEAN_COLUMNS), sf_tiny, UPSERT_BY_SALE_KEY_SQL)


def test_full_load_parquet_replaces_and_keeps_target_on_failure(spark, sf_tiny):
    target = _new_dir("snap-")
    raw = jobs.feed(spark, sf_tiny).select(*RAW_COLUMNS)
    counts = run_full_load(spark, raw, ParquetSink(target, (sf_tiny,)), preview_rows=0).collect()[0]
    expected = jobs.clean(spark, sf_tiny)
    assert counts["raw_rows"] == raw.count() and counts["clean_rows"] == expected.count()
    assert counts["removed_rows"] == counts["raw_rows"] - counts["clean_rows"]
    before = canon(spark.read.parquet(target).collect())
    assert before == canon(expected.collect())

    def veto(_):
        raise RuntimeError("made-up failure before the write")

    smaller = raw.limit(10)
    with pytest.raises(RuntimeError):
        run_full_load(spark, smaller, ParquetSink(target), preview_rows=0, before_write=veto)
    assert canon(spark.read.parquet(target).collect()) == before
    run_full_load(spark, smaller, ParquetSink(target), preview_rows=0)
    assert spark.read.parquet(target).count() <= 10


def test_refuses_target_overlapping_source(spark, sf_tiny):
    assert overlaps(sf_tiny + "/out", [sf_tiny])
    assert overlaps(sf_tiny, [sf_tiny + "/txn_feed.parquet"])
    assert not overlaps("/data/out", ["/data/output2"])
    with pytest.raises(ValueError):
        ParquetSink(sf_tiny + "/snapshot", (sf_tiny,)).write(jobs.clean(spark, sf_tiny))


def test_run_lock_and_retry(spark):
    lock = os.path.join(tempfile.mkdtemp(prefix="lock-"), "run.lock")
    with RunLock(spark, lock):
        with pytest.raises(RuntimeError):
            with RunLock(spark, lock):
                pass
    with RunLock(spark, lock):
        pass
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("made-up first failure")
        return "done"

    assert run_with_retry(flaky, retries=1) == "done" and len(calls) == 2
    calls.clear()
    with pytest.raises(ZeroDivisionError):
        run_with_retry(lambda: (calls.append(1), 1 / 0), retries=1)
    assert len(calls) == 2


def test_incremental_load_records_attempts_and_reruns_harmlessly(spark, sf_tiny):
    from feedwash.jobs_sql import INCREMENTAL_LOAD_PENDING_SQL
    from feedwash.plans.incremental import incremental_load, read_run_log

    target = _staged(spark, sf_tiny, partitioned=False)
    log = _new_dir("run-log-")
    args = (jobs.feed(spark, sf_tiny), jobs.table(spark, sf_tiny, "landed_files"), jobs.table(spark, sf_tiny, "load_runs"))
    processed = incremental_load(spark, *args, target, log)
    assert processed > 0
    attempts = read_run_log(spark, log).collect()
    assert len(attempts) == processed
    assert {a["status"] for a in attempts} == {"success"} and all(a["finished_at"] >= a["started_at"] for a in attempts)
    first = canon(read_target(spark, target).collect())
    assert incremental_load(spark, *args, target, log) == 0
    assert canon(read_target(spark, target).collect()) == first
    assert_matches_sql(read_target(spark, target), sf_tiny, INCREMENTAL_LOAD_PENDING_SQL)
