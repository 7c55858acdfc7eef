"""Command line for the daily run and for its two steps, landing raw files and the full load.

    python -m feedwash daily --from '/inbox/*.csv' --to /landing/raw --parquet-target /warehouse/clean
    python -m feedwash land --from '/inbox/*.csv' --endpoint http://store:9000 --bucket bronze --key raw/feed
    python -m feedwash full-load --source /landing/feed.csv --parquet-target /warehouse/clean
    spark-submit --py-files feedwash.zip feedwash/__main__.py full-load --bucket bronze \\
        --key raw/feed.csv --endpoint http://store:9000 \\
        --jdbc-url jdbc:postgresql://db:5432/sales --jdbc-table public.clean_txns

Store credentials come from ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY``
and database credentials from ``JDBC_USER`` and ``JDBC_PASSWORD``; none has a
default. A local ``--source`` takes precedence over the bucket and key.
``--lock`` names a marker file on shared storage that keeps a second run from
starting while one is active, and ``--retries`` re-runs a failed attempt.
"""

from __future__ import annotations

import argparse
import contextlib
import os
import sys

from pyspark.sql import functions as F

from feedwash.plans.daily_run import run_daily
from feedwash.plans.full_load import JdbcSink, ParquetSink, RunLock, run_full_load, run_with_retry
from feedwash.session import build_session
from feedwash.sources.csv import land_raw, read_raw_csv
from feedwash.sources.jdbc import JdbcTable
from feedwash.sources.object_store import FeedSource, ObjectStore, read_source
from feedwash.sources.parquet import overlaps


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feedwash")
    sub = p.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="copy raw CSV files into the bronze zone, replacing an earlier copy")
    load = sub.add_parser("full-load", help="clean the raw feed and replace the target")
    daily = sub.add_parser("daily", help="land raw CSV files, replace the target from the landed copy and show what was loaded")
    for job in (land, daily):
        job.add_argument("--from", dest="inbox", required=True, help="path, folder or glob of raw CSV files")
        job.add_argument("--to", dest="source", help="local folder that stands in for the store")
    load.add_argument("--source", help="local path, folder or glob of raw CSV files")
    for job in (land, load, daily):
        job.add_argument("--bucket")
        job.add_argument("--key", help="folder in the bucket; full-load also takes an object key or glob")
        job.add_argument("--endpoint", help="S3-compatible endpoint URL")
        job.add_argument("--master")
    for job, retries in ((load, 0), (daily, 1)):
        job.add_argument("--parquet-target", help="folder to replace with the clean table")
        job.add_argument("--jdbc-url")
        job.add_argument("--jdbc-table")
        job.add_argument("--jdbc-driver")
        job.add_argument("--truncate", action="store_true", help="empty and refill the table instead of recreating it")
        job.add_argument("--lock", help="marker file on shared storage allowing one active run")
        job.add_argument("--retries", type=int, default=retries)
        job.add_argument("--retry-wait", type=float, default=120.0, help="seconds before a failed load is run again")
        job.add_argument("--quarantine-target", help="folder to replace with the rows that lack a store or product id")
    return p


def _source(args) -> FeedSource:
    if args.source:
        return FeedSource(local_path=args.source)
    store = ObjectStore(args.endpoint or "", os.environ.get("AWS_ACCESS_KEY_ID", ""), os.environ.get("AWS_SECRET_ACCESS_KEY", ""))
    return FeedSource(store=store, bucket=args.bucket, key=args.key)


def _sink(args, sources: tuple[str, ...], lock: RunLock | None) -> ParquetSink | JdbcSink:
    if args.parquet_target:
        return ParquetSink(args.parquet_target, sources, lock)
    if args.jdbc_url and args.jdbc_table:
        table = JdbcTable(
            url=args.jdbc_url,
            table=args.jdbc_table,
            user=os.environ.get("JDBC_USER"),
            password=os.environ.get("JDBC_PASSWORD"),
            driver=args.jdbc_driver,
            truncate=args.truncate,
        )
        return JdbcSink(table, lock)
    raise SystemExit("give --parquet-target or both --jdbc-url and --jdbc-table")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"feedwash-{args.command}", args.master)
    source = _source(args)
    inbox = () if args.command == "full-load" else (args.inbox,)
    if overlaps(source.uri(), inbox):
        raise SystemExit("the bronze copy would overwrite the files it is made from")
    if args.command == "land":
        land_raw(read_raw_csv(spark, args.inbox), source.uri(), options=source.options())
        return 0
    lock = RunLock(spark, args.lock) if args.lock else None
    sources = (source.uri(), *inbox)
    sink = _sink(args, sources, lock)
    quarantine = ParquetSink(args.quarantine_target, sources, lock) if args.quarantine_target else None
    if args.command == "daily":
        file_name = F.element_at(F.split("source_file", "/"), -1)
        records = read_raw_csv(spark, args.inbox, with_source_file=True).withColumn("source_file", file_name)
        with lock or contextlib.nullcontext():
            run_daily(spark, records, source, sink, lambda: sink.read(spark), args.retries, args.retry_wait, quarantine)
        return 0

    def attempt():
        with lock or contextlib.nullcontext():
            return run_full_load(spark, read_source(spark, source), sink, quarantine=quarantine)

    counts = run_with_retry(attempt, retries=args.retries, wait_seconds=args.retry_wait).collect()[0]
    print(f"raw_rows={counts['raw_rows']} clean_rows={counts['clean_rows']} removed_rows={counts['removed_rows']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
