"""The daily full load: read raw, clean, count, preview, replace the target.

The run reads the source once. Repaired rows are grouped with their number of copies
and persisted; both counts come from these groups, and only then is the target
replaced, from the same persisted rows. So every kept row is
computed before the first byte of the target is touched: a run that fails
before the write leaves the previous target as it was, and the source is not
scanned a second time for the preview or the write.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwash.operators.audit import quarantine_rejected_rows
from feedwash.operators.counts import clean_groups, show_preview
from feedwash.plans.run_lock import LostLock, RunLock
from feedwash.plans.spec import RETAIL_SPEC, CleanSpec
from feedwash.sources.jdbc import JdbcTable, read_jdbc_table, write_jdbc_full_load
from feedwash.sources.parquet import write_parquet_snapshot

COUNTS_SCHEMA = "raw_rows bigint, clean_rows bigint, removed_rows bigint"


class Sink(Protocol):
    def write(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class ParquetSink:
    """Replace a Parquet folder; refuses a folder overlapping any source path.

    With a ``lock``, the run must still hold it when the new table takes the old one's place.
    """

    uri: str
    sources: tuple[str, ...] = ()
    lock: RunLock | None = None

    def write(self, df: DataFrame) -> None:
        write_parquet_snapshot(df, self.uri, self.sources, before_switch=self.lock and self.lock.check)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.uri)


@dataclass(frozen=True)
class JdbcSink:
    """Replace the content of a database table, in one transaction.

    With a ``lock``, the run must still hold it when the new rows take the old ones' place.
    """

    table: JdbcTable
    lock: RunLock | None = None

    def write(self, df: DataFrame) -> None:
        write_jdbc_full_load(df, self.table, before_switch=self.lock and self.lock.check)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_jdbc_table(spark, self.table)


def run_full_load(
    spark: SparkSession,
    raw: DataFrame,
    sink: Sink,
    spec: CleanSpec = RETAIL_SPEC,
    preview_rows: int = 10,
    before_write: Callable[[DataFrame], None] | None = None,
    quarantine: Sink | None = None,
) -> DataFrame:
    """Clean ``raw`` into ``sink`` as a full load; returns raw, clean and removed counts.

    ``before_write`` is called with the counted clean table just before the target is
    replaced, for checks that may veto the write by raising. ``quarantine`` receives the
    rows that cleaning drops for a missing key. A feed of which nothing survives empties
    the target.
    """
    groups = clean_groups(raw, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = groups.agg(F.sum("n"), F.count(F.when(F.col("keyed"), 1))).first()
        raw_rows, clean_rows = int(totals[0] or 0), int(totals[1])
        clean = groups.where("keyed").select(*spec.targets)
        if preview_rows:
            show_preview(clean, preview_rows, order_by=list(spec.targets))
        if before_write is not None:
            before_write(clean)
        sink.write(clean)
        if quarantine is not None:
            quarantine.write(quarantine_rejected_rows(raw, spec))
    finally:
        groups.unpersist()
    return spark.createDataFrame([(raw_rows, clean_rows, raw_rows - clean_rows)], COUNTS_SCHEMA)


def run_with_retry(job: Callable[[], DataFrame], retries: int = 1, wait_seconds: float = 0.0) -> DataFrame:
    """Run ``job``; after a failure run it again, up to ``retries`` more times."""
    attempt = 0
    while True:
        try:
            return job()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            if wait_seconds:
                time.sleep(wait_seconds)


__all__ = ["JdbcSink", "LostLock", "ParquetSink", "RunLock", "Sink", "run_full_load", "run_with_retry"]
