"""Landings, load attempts and per-landing reconciliation.

A landing is one arrival of an object in the bronze zone: a distinct
(source_file, loaded_at) in the feed, or one row of the landing manifest.
Manifest and attempt tables hold a few rows per file; the feed holds the bulk.
Per-landing results group the feed once. Where a feed
needs a per-file answer, the answer (one row per file) is joined
back, by broadcast unless there are very many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwash.functions.parse import parse_date
from feedwash.operators.counts import clean_groups
from feedwash.plans.spec import RAW_COLUMNS, RETAIL_SPEC, CleanSpec

LANDING = ("source_file", "loaded_at")

# Lists of up to this many landings are sent to every task of a join with the feed.
SHORT_LIST = 200_000


def _short_list(landings: DataFrame) -> DataFrame:
    """``landings`` marked for broadcast when they are few, so that joining them moves no feed rows.

    Spark guesses the length of such a list from the size of the feed it comes from, and would
    shuffle a large feed to meet a list of a few hundred files. Counting it reads only the landing columns.
    """
    return F.broadcast(landings) if landings.count() <= SHORT_LIST else landings


def latest_landing_rows(feed: DataFrame) -> DataFrame:
    """Feed rows of the latest landing of each file; rows of replaced landings go."""
    latest = feed.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return feed.join(_short_list(latest), on=["source_file", "loaded_at"], how="left_semi").select(*feed.columns)


def per_file_reconcile(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Per landing: raw_rows, clean_rows (copies merge only within it) and removed_rows.

    Few rows of a landing are copies, so merging them before the shuffle would only fill
    each reading task's memory with nearly all its rows. They are dealt out first.
    """
    groups = clean_groups(feed, spec, by=LANDING, dealt=True)
    out = groups.groupBy(*LANDING).agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count(F.when(F.col("keyed"), 1)).cast("bigint").alias("clean_rows"),
    )
    return out.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


def relanded_file_changes(feed: DataFrame) -> DataFrame:
    """For re-landed files, raw rows each landing added or dropped against the one before.

    Both landings are compared as multisets of the nine raw fields, NULL equal
    to NULL; ``n`` is the excess count. The landing list (a few rows per file)
    marks each landing with the next landing of its file and whether it has a
    previous one; joining it to the feed keeps only files landed more than once
    (a small share; a short list is broadcast). Each landing's row counts then
    serve twice: added to its own comparison and subtracted from the next
    landing's, emitted as two rows by one ``explode``. One grouping sums them,
    so the feed is read once and no null-safe join is needed.
    """
    landings = feed.select(*LANDING).distinct()
    order = Window.partitionBy("source_file").orderBy("loaded_at")
    marked = landings.select(
        *LANDING,
        F.lead("loaded_at").over(order).alias("__next"),
        F.lag("loaded_at").over(order).isNotNull().alias("__has_previous"),
    ).where(F.col("__next").isNotNull() | F.col("__has_previous"))
    rows = feed.join(_short_list(marked), list(LANDING))
    counts = rows.groupBy(*LANDING, "__next", "__has_previous", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    roles = F.filter(
        F.array(
            F.when(F.col("__has_previous"), F.struct(F.col("loaded_at").alias("t"), F.col("__n").alias("d"))),
            F.when(F.col("__next").isNotNull(), F.struct(F.col("__next").alias("t"), (-F.col("__n")).alias("d"))),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = counts.select("source_file", *RAW_COLUMNS, F.explode(roles).alias("__role"))
    diff = exploded.groupBy("source_file", F.col("__role.t").alias("loaded_at"), *RAW_COLUMNS).agg(
        F.sum("__role.d").alias("d")
    )
    diff = diff.where(F.col("d") != 0)
    return diff.select(
        "source_file",
        "loaded_at",
        F.when(F.col("d") > 0, F.lit("added")).otherwise(F.lit("dropped")).alias("change"),
        *RAW_COLUMNS,
        F.abs(F.col("d")).cast("bigint").alias("n"),
    )


def late_arrivals_by_file(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landing with a parseable sale date: parsed rows, late rows and the largest lag."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("__date"))
    parsed = feed.select(*LANDING, parse_date(F.col("Date")).alias("__date")).where(F.col("__date").isNotNull())
    return parsed.groupBy(*LANDING).agg(
        F.count(F.lit(1)).cast("bigint").alias("parsed_rows"),
        F.count(F.when(lag > late_after_days, 1)).cast("bigint").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def date_coverage_by_landing(feed: DataFrame) -> DataFrame:
    """Per landing with a parseable sale date: date range, distinct dates, unparsed rows.

    Distinct dates are counted by grouping (landing, date) first, which a
    calendar bounds, so the second grouping is tiny.
    """
    dated = feed.select(*LANDING, parse_date(F.col("Date")).alias("__date"))
    per_day = dated.groupBy(*LANDING, "__date").agg(F.count(F.lit(1)).alias("__n"))
    out = per_day.groupBy(*LANDING).agg(
        F.min("__date").alias("first_date"),
        F.max("__date").alias("last_date"),
        F.count("__date").cast("bigint").alias("n_dates"),
        F.coalesce(F.sum(F.when(F.col("__date").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("unparsed_rows"),
    )
    return out.where(F.col("first_date").isNotNull())


def _last_attempt(runs: DataFrame, by: str) -> DataFrame:
    """Per ``by`` value: status of its attempt with the greatest started_at, then run_id."""
    best = runs.groupBy(by).agg(F.max(F.struct("started_at", "run_id", "status")).alias("__last"))
    return best.select(by, F.col("__last.status").alias("last_status"))


def pending_landings(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """The latest landing of each file that has no successful attempt yet.

    Latest means greatest landed_at, ties to the greatest file_id. Each row
    carries its attempt count and the status of its last attempt.
    """
    latest = landed.groupBy("source_file").agg(F.max(F.struct("landed_at", "file_id")).alias("__l")).select(
        "source_file", F.col("__l.landed_at").alias("landed_at"), F.col("__l.file_id").alias("file_id")
    )
    done = runs.where(F.col("status") == "success").select("file_id").distinct()
    pending = latest.join(done, "file_id", "left_anti")
    tries = runs.groupBy("file_id").agg(F.count(F.lit(1)).alias("attempts"))
    out = pending.join(tries, "file_id", "left").join(_last_attempt(runs, "file_id"), "file_id", "left")
    return out.select(
        "file_id",
        "source_file",
        "landed_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


def stalled_runs(runs: DataFrame) -> DataFrame:
    """Attempts stopped mid-run (no finished_at) with no later attempt on the same landing."""
    latest_start = runs.groupBy("file_id").agg(F.max("started_at").alias("__latest"))
    last = runs.join(latest_start, "file_id").where(F.col("started_at") == F.col("__latest"))
    return last.where(F.col("finished_at").isNull()).select("run_id", "file_id", "source_file", "attempt", "started_at")


def run_history_by_file(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source file: landings, attempts, failures, last status and last success time."""
    landings = landed.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("landings"))
    file_of = landed.select("file_id", F.col("source_file").alias("__file"))
    tried = runs.join(file_of, "file_id").drop("source_file").withColumnRenamed("__file", "source_file")
    stats = tried.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count(F.when(F.col("status") == "failed", 1)).cast("bigint").alias("failures"),
        F.max(F.struct("started_at", "run_id", "status")).getField("status").alias("last_status"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
    )
    out = landings.join(stats, "source_file", "left")
    return out.select(
        "source_file",
        "landings",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        "last_status",
        "last_success_at",
    )


def load_attempt_durations(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source file: finished attempts' mean and longest run time, failure rate, time to success.

    Run time is finished_at minus started_at in seconds over attempts that
    finished. hours_to_success is the time from the file's first landing to its
    first successful finish, NULL when it never succeeded.
    """
    file_of = landed.select("file_id", F.col("source_file").alias("__file"))
    tried = runs.join(file_of, "file_id").drop("source_file").withColumnRenamed("__file", "source_file")
    seconds = F.expr("timestampdiff(MICROSECOND, started_at, finished_at)") / 1e6
    stats = tried.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
        (F.count(F.when(F.col("status") == "failed", 1)) / F.count(F.lit(1))).alias("failure_rate"),
        F.min(F.when(F.col("status") == "success", F.col("finished_at"))).alias("__first_success"),
    )
    first_landing = landed.groupBy("source_file").agg(F.min("landed_at").alias("__first_landing"))
    out = first_landing.join(stats, "source_file")
    to_success = F.expr("timestampdiff(MICROSECOND, __first_landing, __first_success)") / 3.6e9
    return out.select(
        "source_file", "attempts", "mean_seconds", "max_seconds", "failure_rate", to_success.alias("hours_to_success")
    )


def manifest_feed_mismatch(landed: DataFrame, feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest rows no feed landing or line file matches, and feed landings the manifest lacks."""
    feed_landings = feed.groupBy(*LANDING).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    line_files = lines.select("source_file").distinct()
    m = landed.select("source_file", "landed_at")
    by_feed = m.join(
        feed_landings.select("source_file", F.col("loaded_at").alias("landed_at")), ["source_file", "landed_at"], "left_anti"
    )
    no_rows = by_feed.join(line_files, "source_file", "left_anti").select(
        F.lit("no_rows").alias("kind"), "source_file", "landed_at", F.lit(0).cast("bigint").alias("n_rows")
    )
    no_manifest = feed_landings.join(
        m.withColumnRenamed("landed_at", "loaded_at"), ["source_file", "loaded_at"], "left_anti"
    ).select(F.lit("no_manifest").alias("kind"), "source_file", F.col("loaded_at").alias("landed_at"), "n_rows")
    return no_rows.unionByName(no_manifest)


def landing_rows(feed: DataFrame, landings: DataFrame) -> DataFrame:
    """Feed rows whose (source_file, loaded_at) equals a landing's (source_file, landed_at)."""
    keys = landings.select("source_file", F.col("landed_at").alias("loaded_at")).distinct()
    return feed.join(_short_list(keys), on=list(LANDING), how="left_semi")


__all__ = [
    "date_coverage_by_landing",
    "landing_rows",
    "late_arrivals_by_file",
    "load_attempt_durations",
    "latest_landing_rows",
    "manifest_feed_mismatch",
    "pending_landings",
    "per_file_reconcile",
    "relanded_file_changes",
    "run_history_by_file",
    "stalled_runs",
]
