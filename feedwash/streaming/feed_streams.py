"""Structured Streaming versions of the cleaning job.

Landings arrive as files in a landing folder; ``read_landings`` turns the folder
into a stream of raw records carrying ``source_file`` and ``loaded_at``. Every
writer is exactly-once across restarts from its checkpoint:

* file sinks (``parquet``) commit each micro-batch through their metadata log,
  so a replayed batch is never written twice;
* ``foreachBatch`` writers overwrite a sub-folder named by the batch id, so a
  replayed batch rewrites the same rows.

State is kept bounded where the job allows: run metrics and daily sales log a digest
of each row and merge copies when read, so their batches shuffle nothing, and the 48-hour
dedupe drops its state when its window ends.
Only the whole-feed dedupe remembers every distinct clean row, because its rule
has no time bound. It keeps a digest of each row, and ``stream_session`` keeps state in
RocksDB, on the executors' disks instead of in their heaps; Spark spreads it over the
shuffle partitions and checkpoints it with the query.
"""

from __future__ import annotations

import datetime as dt
import warnings
import zoneinfo
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from feedwash.operators.audit import quarantine_rejected_rows
from feedwash.plans.distinct_store import DIGEST, row_digest
from feedwash.plans.spec import CLEAN_COLUMNS, RETAIL_SPEC, CleanSpec, keys_present, repair_rows
from feedwash.sources.csv import raw_schema

LANDING = ("source_file", "loaded_at")

# Event-time column for watermarks: loaded_at as an instant in the session time
# zone (watermarks need TIMESTAMP, while landing times are TIMESTAMP_NTZ).
ARRIVAL = "__arrival"


def with_arrival(df: DataFrame) -> DataFrame:
    return df.withColumn(ARRIVAL, F.col("loaded_at").cast("timestamp"))


def landing_schema(spec: CleanSpec = RETAIL_SPEC) -> StructType:
    """Raw fields plus source_file and loaded_at."""
    return raw_schema(spec.sources).add("source_file", "string").add("loaded_at", "timestamp_ntz")


STATE_STORE = "spark.sql.streaming.stateStore"


def stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A session sharing ``spark``'s context, for streams with ``state_partitions`` state partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` on its first run and keeps it for the life
    of its checkpoint. Choosing it here, on a derived session, leaves the
    caller's session settings untouched. State lies in RocksDB, so that it may outgrow the
    executors' memory, and each batch checkpoints only what it changed.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    session.conf.set(f"{STATE_STORE}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set(f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true")
    return session


def read_landings(
    spark: SparkSession, landing_dir: str, spec: CleanSpec = RETAIL_SPEC, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """A stream of raw records from files landing under ``landing_dir``, oldest file first."""
    return (
        spark.readStream.format(fmt)
        .schema(landing_schema(spec))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
    )


@dataclass(frozen=True)
class StreamPaths:
    """Output folder and checkpoint folder of one streaming query."""

    output: str
    checkpoint: str


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_clean(
    raw: DataFrame, clean: StreamPaths, quarantine: StreamPaths, spec: CleanSpec = RETAIL_SPEC, available_now: bool = False
) -> tuple[StreamingQuery, StreamingQuery]:
    """Clean a raw stream into a distinct clean sink and a quarantine sink.

    The clean sink never receives a row equal to one it already holds, across
    all batches; rows missing a key go to the quarantine sink with the reason.
    """
    keyed = repair_rows(raw, spec).where(keys_present(spec))
    repaired = keyed.withColumn(DIGEST, row_digest(spec)).dropDuplicates([DIGEST]).drop(DIGEST)
    q1 = _run(
        repaired.writeStream.format("parquet").option("checkpointLocation", clean.checkpoint).option("path", clean.output),
        available_now,
    )
    rejected = quarantine_rejected_rows(raw, spec)
    q2 = _run(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", quarantine.checkpoint)
        .option("path", quarantine.output),
        available_now,
    )
    return q1, q2


def stream_land_raw(raw: DataFrame, bronze: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Land every raw record, unchanged, into the bronze folder exactly once."""
    return _run(
        raw.writeStream.format("parquet").option("checkpointLocation", bronze.checkpoint).option("path", bronze.output),
        available_now,
    )


def _batch_log_writer(out_dir: str, transform):
    """A foreachBatch function writing ``transform(batch)`` to ``out_dir/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def stream_run_metrics(
    raw: DataFrame,
    raw_counts: StreamPaths,
    clean_rows: StreamPaths,
    spec: CleanSpec = RETAIL_SPEC,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Per-landing raw counts and digests of the clean rows, logged batch by batch.

    No streaming state is needed: each batch logs its counts and the digests of its clean
    rows, and ``run_metrics_view`` merges the logs. A part of a landing therefore counts
    however late it comes. A log made before rows were logged as digests needs a new start.
    """
    q1 = _run(
        raw.writeStream.option("checkpointLocation", raw_counts.checkpoint).foreachBatch(
            _batch_log_writer(raw_counts.output, lambda b: b.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("n")))
        ),
        available_now,
    )
    keyed = repair_rows(raw, spec, keep=LANDING).where(keys_present(spec))
    q2 = _run(
        keyed.writeStream.option("checkpointLocation", clean_rows.checkpoint).foreachBatch(
            _batch_log_writer(clean_rows.output, lambda b: b.select(*LANDING, row_digest(spec).alias(DIGEST)))
        ),
        available_now,
    )
    return q1, q2


def run_metrics_view(spark: SparkSession, raw_counts_dir: str, clean_rows_dir: str) -> DataFrame:
    """Current per-landing raw_rows, clean_rows and removed_rows from the logs."""
    schema = "source_file string, loaded_at timestamp_ntz, n bigint, batch_id bigint"
    raw = spark.read.schema(schema).parquet(raw_counts_dir).groupBy(*LANDING).agg(F.sum("n").alias("raw_rows"))
    rows = spark.read.parquet(clean_rows_dir).select(*LANDING, DIGEST).distinct()
    clean = rows.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("clean_rows"))
    out = raw.join(clean, list(LANDING), "left").select(
        *LANDING,
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
    )
    return out.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


# What daily sales need of a clean row, beside its digest.
DAILY_SALES = ("store_id", "date", "sp", "discount")


def stream_daily_sales(
    raw: DataFrame,
    out: StreamPaths,
    spec: CleanSpec = RETAIL_SPEC,
    late_after_days: int = 7,
    available_now: bool = False,
) -> StreamingQuery:
    """Running daily sales per store, ignoring sales that arrive too late.

    A clean row counts at its first arrival; it is ignored when its date is NULL or more
    than ``late_after_days`` days before the arrival's calendar date. Later copies are
    later still, so a row counts exactly if any copy of it is on time. Each batch logs the
    summed columns and the digest of its on-time rows, and ``daily_sales_view`` merges the
    copies of all batches, however far apart they arrive. A log made before rows were logged
    with digests needs a new start.
    """
    keyed = repair_rows(raw, spec, keep=("loaded_at",)).where(keys_present(spec))
    on_time = keyed.where(
        F.col("date").isNotNull() & (F.datediff(F.to_date("loaded_at"), F.col("date")) <= late_after_days)
    )
    log = _batch_log_writer(out.output, lambda batch: batch.select(*DAILY_SALES, row_digest(spec).alias(DIGEST)))
    return _run(on_time.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(log), available_now)


def daily_sales_view(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current daily sales per store from the log of on-time rows."""
    rows = spark.read.parquet(log_dir).select(*DAILY_SALES, DIGEST).distinct()
    return rows.groupBy("store_id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.sum("sp").alias("total_sp"), F.sum("discount").alias("total_discount")
    )


DEDUPE_STATE = "entries map<binary,bigint>"
BUCKET = "__bucket"


def _dedupe_bucket(window_seconds: int, columns: list[str], time_zone: str):
    window = window_seconds * 1_000_000
    zone = zoneinfo.ZoneInfo(time_zone)
    epoch = dt.datetime(1970, 1, 1)

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Per-group warnings from pandas concatenation inside the worker would
        # otherwise be printed once per call.
        warnings.simplefilter("ignore", FutureWarning)
        if state.hasTimedOut:
            state.remove()
            return
        # Copies of a row differ only in arrival time: each chunk is reduced to
        # its distinct (row, time) pairs as it streams past, so memory is bounded
        # by distinct rows and landings, however many copies a row has.
        parts = [b.drop_duplicates(subset=[DIGEST, "loaded_at"]) for b in batches if len(b)]
        if not parts:
            return
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        rows = rows.drop_duplicates(subset=[DIGEST, "loaded_at"])
        micros = rows["loaded_at"].values.astype("datetime64[us]").astype("int64")
        order = micros.argsort(kind="stable")
        entries = dict(state.get[0]) if state.exists else {}
        row_keys = rows[DIGEST].tolist()
        kept = []
        for i in order.tolist():
            k, t = row_keys[i], int(micros[i])
            last = entries.get(k)
            if last is None or t > last + window:
                kept.append(i)
                entries[k] = t
        # Arrivals are in order, so a row last kept more than a window before
        # the newest arrival can no longer drop a later copy: forget it.
        newest = int(micros.max())
        entries = {k: v for k, v in entries.items() if v + window >= newest}
        if entries:
            state.update((entries,))
            expiry = epoch + dt.timedelta(microseconds=max(entries.values()) + window)
            ends = int(expiry.replace(tzinfo=zone).timestamp() * 1000)
            state.setTimeoutTimestamp(max(ends, state.getCurrentWatermarkMs()) + 1)
        else:
            state.remove()
        if kept:
            yield rows.iloc[kept][columns]

    return fn


def stream_dedupe_within_window(
    raw: DataFrame,
    out: StreamPaths,
    spec: CleanSpec = RETAIL_SPEC,
    window_hours: int = 48,
    buckets: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Drop clean copies that arrive within ``window_hours`` of the latest kept copy.

    Among rows equal in all clean columns, taken in ``loaded_at`` order, the
    first is kept, and each later one is kept only when it arrives more than
    the window after the latest kept copy; equal rows arriving together are
    kept once. Rows are grouped into ``buckets`` by a hash of their values
    (default: 64 per state partition), so one Python call serves many rows;
    a bucket's state maps the digest of each row kept within the last window to its arrival
    time, and is dropped when the watermark passes the end of its last window. A checkpoint
    made before the state held digests needs a new start.
    Arrivals must come in ``loaded_at`` order, as landings do; the watermark waits for the
    length of the window, so a landing may be spread over many files and batches.
    """
    keyed = repair_rows(raw, spec, keep=("loaded_at",)).where(keys_present(spec))
    schema = StructType([*keyed.schema.fields])
    session = raw.sparkSession
    time_zone = session.conf.get("spark.sql.session.timeZone")
    n_buckets = buckets or 64 * int(session.conf.get("spark.sql.shuffle.partitions"))
    tagged = keyed.withColumn(DIGEST, row_digest(spec)).withColumn(BUCKET, F.pmod(F.xxhash64(DIGEST), F.lit(n_buckets)))
    grouped = with_arrival(tagged).withWatermark(ARRIVAL, f"{window_hours} hours").groupBy(BUCKET)
    kept = grouped.applyInPandasWithState(
        _dedupe_bucket(window_hours * 3600, keyed.columns, time_zone),
        schema,
        DEDUPE_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return _run(
        kept.writeStream.format("parquet").option("checkpointLocation", out.checkpoint).option("path", out.output),
        available_now,
    )


__all__ = [
    "CLEAN_COLUMNS",
    "StreamPaths",
    "daily_sales_view",
    "landing_schema",
    "read_landings",
    "stream_session",
    "run_metrics_view",
    "stream_clean",
    "stream_daily_sales",
    "stream_dedupe_within_window",
    "stream_land_raw",
    "stream_run_metrics",
]
