"""Restart job: load only what is still pending and merge it into the target.

After stopped or failed attempts, the pending landings are the latest landing
of each file without a successful attempt. Their feed rows are cleaned on their
own and only rows the target does not already hold are appended. Every
processed landing gets one attempt row in the job's own run log, with status
and times. The append happens before the success is recorded, so a crash
between the two re-runs harmlessly: the rows are already in the target and the
anti-join adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwash.operators.landings import landing_rows, pending_landings
from feedwash.operators.merge import new_rows
from feedwash.plans.spec import CLEAN_COLUMNS, RETAIL_SPEC, CleanSpec, clean_table
from feedwash.sources.parquet import path_exists

RUN_LOG_COLUMNS = ("run_id", "file_id", "source_file", "attempt", "started_at", "finished_at", "status", "error")
RUN_LOG_SCHEMA = (
    "run_id bigint, file_id bigint, source_file string, attempt int, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, status string, error string"
)


def read_run_log(spark: SparkSession, uri: str) -> DataFrame:
    """The job's own attempt rows; empty when the log does not exist yet."""
    if path_exists(spark, uri):
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(uri)
    return spark.createDataFrame([], RUN_LOG_SCHEMA)


def _attempt_rows(pending: DataFrame, all_runs: DataFrame, started: dt.datetime, status: str, error: str | None) -> DataFrame:
    base = all_runs.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("__base"))
    order = Window.orderBy("file_id")
    numbered = pending.join(base, how="left").withColumn("__k", F.row_number().over(order))
    return numbered.select(
        (F.col("__base") + F.col("__k")).cast("bigint").alias("run_id"),
        F.col("file_id").cast("bigint"),
        "source_file",
        (F.col("attempts") + 1).cast("int").alias("attempt"),
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("finished_at"),
        F.lit(status).alias("status"),
        F.lit(error).cast("string").alias("error"),
    )


def incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    landed: DataFrame,
    runs: DataFrame,
    target_uri: str,
    run_log_uri: str,
    spec: CleanSpec = RETAIL_SPEC,
) -> int:
    """Clean the pending landings' rows and append what the Parquet target lacks.

    Returns the number of pending landings processed. ``runs`` is the upstream
    attempt history; this job's attempts go to ``run_log_uri`` and count as
    attempts on the next run.
    """
    started = dt.datetime.now()
    all_runs = runs.select(*RUN_LOG_COLUMNS).unionByName(read_run_log(spark, run_log_uri))
    pending = pending_landings(landed, all_runs).cache()
    try:
        n_pending = pending.count()
        if n_pending == 0:
            return 0
        batch = clean_table(landing_rows(feed, pending), spec)
        target = spark.read.parquet(target_uri)
        try:
            new_rows(batch, target, CLEAN_COLUMNS).write.mode("append").parquet(target_uri)
        except Exception as exc:
            _attempt_rows(pending, all_runs, started, "failed", str(exc)).write.mode("append").parquet(run_log_uri)
            raise
        _attempt_rows(pending, all_runs, started, "success", None).write.mode("append").parquet(run_log_uri)
        return n_pending
    finally:
        pending.unpersist()
