"""Loads that stay whole when tasks run twice, runs are killed or a stalled run comes back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest

from feedwash.plans.full_load import  RunLock
from feedwash.sources import parquet

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def folder() -> str:
    return tempfile.mkdtemp(prefix="safe-loads-")


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_a_killed_snapshot_leaves_the_old_or_the_new_table(spark, monkeypatch):
    target = os.path.join(folder(), "table")
    tables = [spark.range(n) for n in (3, 5, 7)]
    parquet.write_parquet_snapshot(tables[0], target)

    def killed(*_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):  # killed while it writes or before the switch
        parquet.write_parquet_snapshot(tables[1], target, before_switch=killed)
    assert parquet.read_snapshot(spark, target).count() == 3

    rename, calls = parquet._rename, []

    def killed_between_renames(*paths):
        calls.append(paths)
        if len(calls) == 2:
            raise KeyboardInterrupt
        rename(*paths)

    monkeypatch.setattr(parquet, "_rename", killed_between_renames)
    with pytest.raises(KeyboardInterrupt):
        parquet.write_parquet_snapshot(tables[1], target)
    monkeypatch.setattr(parquet, "_rename", rename)
    assert not os.path.exists(target) and parquet.read_snapshot(spark, target).count() == 5
    parquet.write_parquet_snapshot(tables[2], target)
    assert spark.read.parquet(target).count() == 7


def test_a_live_run_keeps_its_lock(spark):
    path = os.path.join(folder(), "lock")
    with RunLock(spark, path, expires_seconds=1):
        time.sleep(2.5)
        with pytest.raises(RuntimeError), RunLock(spark, path, expires_seconds=1):
            pass
