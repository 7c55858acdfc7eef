"""Estimates of how many clean rows there are, from small sketches instead of a full dedupe.

A sketch of distinct rows takes 64 KB at most, whatever the number of rows, and sketches merge without
counting a row twice. Stored once for each landing, they answer for any set of landings
without reading the feed again. The standard error is 0.4%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwash.plans.spec import RETAIL_SPEC, CleanSpec, keys_present, repair_rows

LANDING = ("source_file", "loaded_at")
SKETCH_BITS = 16


def row_sketch(spec: CleanSpec = RETAIL_SPEC) -> Column:
    """The sketch of a group's distinct clean rows; ``spec``'s columns must be repaired."""
    nulls = sum(F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(spec.targets))
    return F.hll_sketch_agg(F.when(keys_present(spec), F.xxhash64(*spec.targets, nulls)), F.lit(SKETCH_BITS))


def estimate_clean_rows(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """One row: ``raw_rows``, exact, and ``clean_rows_est``. One scan; each task hands on one sketch."""
    counts = repair_rows(feed, spec).agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"), row_sketch(spec).alias("sketch"))
    return counts.select("raw_rows", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("clean_rows_est"))


def landing_sketches(feed: DataFrame, stored: DataFrame | None = None, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """``source_file``, ``loaded_at``, ``raw_rows`` and ``sketch`` of each landing that ``stored`` does not hold yet."""
    new = feed if stored is None else feed.join(stored.select(*LANDING), list(LANDING), "left_anti")
    return repair_rows(new, spec, keep=LANDING).groupBy(*LANDING).agg(F.count(F.lit(1)).alias("raw_rows"), row_sketch(spec).alias("sketch"))


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """The same two numbers as ``estimate_clean_rows``, for the landings whose ``sketches`` are given."""
    merged = sketches.agg(F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"), F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("raw_rows", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("clean_rows_est"))


def growth_by_day(sketches: DataFrame) -> DataFrame:
    """For each day with landings: its raw rows, clean rows landed so far, and how many of these are new that day.

    Days are as many as the calendar has, so their running union may run in one task.
    """
    days = sketches.groupBy(F.to_date("loaded_at").alias("day")).agg(F.sum("raw_rows").alias("raw_rows"), F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = days.select("day", "raw_rows", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("clean_rows_est"))
    earlier = F.coalesce(F.lag("clean_rows_est").over(Window.orderBy("day")), F.lit(0.0))
    return total.withColumn("new_rows_est", F.greatest(F.col("clean_rows_est") - earlier, F.lit(0.0)))
