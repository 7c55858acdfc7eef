"""Stored sketches and the batch-wise distinct store against answers over all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedwash import jobs
from feedwash.operators import sketches
from feedwash.plans.distinct_store import add_batch, known_digests, read_distinct
from feedwash.plans.spec import clean_table

from .conftest import canon


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="batchwise-"), "store")


def test_sketches_of_any_landings_estimate_their_clean_rows(spark, sf_small):
    feed, store = jobs.table(spark, sf_small, "txn_feed"), folder()
    early = F.month("loaded_at") <= 6
    sketches.landing_sketches(feed.where(early)).write.parquet(store)
    sketches.landing_sketches(feed, spark.read.parquet(store)).write.mode("append").parquet(store)
    stored = spark.read.parquet(store)
    assert stored.count() == feed.select(*sketches.LANDING).distinct().count()
    for chosen in (F.lit(True), early, F.dayofmonth("loaded_at") == 3, F.lit(False)):
        raw, estimate = sketches.estimate_from_sketches(stored.where(chosen)).first()
        exact = clean_table(feed.where(chosen)).count()
        assert raw == feed.where(chosen).count() and abs(estimate - exact) <= 0.02 * exact


def test_growth_by_day_follows_the_clean_table(spark, sf_tiny):
    feed = jobs.table(spark, sf_tiny, "txn_feed")
    days = jobs.approx_clean_growth_by_day(spark, sf_tiny).orderBy("day").collect()
    assert len(days) == feed.select(F.to_date("loaded_at")).distinct().count()
    for day in days[:: len(days) // 3]:
        exact = clean_table(feed.where(F.to_date("loaded_at") <= F.lit(day["day"]))).count()
        assert abs(day["clean_rows_est"] - exact) <= 0.02 * exact
    assert sum(d["new_rows_est"] for d in days) == pytest.approx(days[-1]["clean_rows_est"], rel=0.02)


@pytest.mark.parametrize("name", ["sf_tiny", "odd_dir"])
def test_batches_give_the_rows_of_a_full_dedupe(spark, name, request):
    tables = request.getfixturevalue(name)
    feed, store = jobs.feed(spark, tables), folder()
    expected = canon(clean_table(feed).collect())
    parts = [feed.where(F.pmod(F.xxhash64("loaded_at"), F.lit(3)) == i) for i in range(3)]
    for i in (0, 1, 1, 2, 0):  # a batch that is run again changes nothing
        add_batch(spark, parts[i], store, f"b{i}")
    clean = clean_table(feed).schema
    assert canon(read_distinct(spark, store, clean).collect()) == expected


def test_a_batch_reads_only_the_digests_of_its_months(spark, sf_tiny):
    feed, store = jobs.feed(spark, sf_tiny), folder()
    add_batch(spark, feed, store, "all")
    add_batch(spark, feed.where(F.col("Date").startswith("2022-05")), store, "again")
    clean = clean_table(feed)
    assert read_distinct(spark, store, clean.schema).count() == clean.count()
    assert spark.read.parquet(f"{store}/batch=all").count() == clean.count()
    digests = known_digests(spark.read.parquet(store), ["2022-05"], "again")
    files = digests.select(F.input_file_name()).distinct().collect()
    assert files and all("batch=all" in f[0] and "sale_month=2022-05" in f[0] for f in files)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_digest:binary>" in plan
