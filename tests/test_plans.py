"""Physical plans: the repair stays in the JVM and the clean table costs one shuffle."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwash import jobs
from feedwash.functions.parse import MONEY_SHAPE, money_text
from feedwash.operators.landings import latest_landing_rows, per_file_reconcile
from feedwash.plans.spec import RAW_COLUMNS, clean_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_table_one_exchange_no_python(spark, sf_tiny):
    raw = jobs.table(spark, sf_tiny, "txn_feed").select(*RAW_COLUMNS)
    plan = _plan(clean_table(raw))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    df = jobs.daily_store_sales(spark, sf_tiny)
    plan = _plan(df)
    assert "ReadSchema: struct<STORE_ID:string,STORE_LOCATION:string" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_landing_filters_pushed_to_scan(spark, sf_tiny):
    df = jobs.table(spark, sf_tiny, "load_runs").where(F.col("status") == "success")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,success)]" in _plan(df)


def _session_that_takes_no_table_for_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_latest_landing_rows_leaves_feed_rows_in_place(spark, sf_tiny):
    feed = jobs.feed(_session_that_takes_no_table_for_small(spark), sf_tiny)
    plan = _plan(latest_landing_rows(feed))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rebuild_leaves_feed_rows_in_place(spark, sf_tiny, monkeypatch):
    plans, load = [], jobs.run_full_load

    def loaded(session, raw, *args, **kwargs):
        plans.append(_plan(raw))
        return load(session, raw, *args, **kwargs)

    monkeypatch.setattr(jobs, "run_full_load", loaded)
    assert jobs.rebuild_target_from_landings(_session_that_takes_no_table_for_small(spark), sf_tiny).count() > 0
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_landing_counts_merge_copies_after_the_shuffle(spark, sf_tiny):
    plan = _plan(per_file_reconcile(jobs.feed(spark, sf_tiny)))
    assert "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.-", max_size=8), min_size=1, max_size=60))
def test_money_cast_accepts_exactly_the_number_shape(spark, values):
    import re

    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(money_text(F.col("x")).try_cast("double")).collect()]
    for v, g in zip(values, got):
        assert (g is not None) == bool(re.fullmatch(MONEY_SHAPE.strip("^$"), v)), v


def test_stripping_keeps_only_number_characters(spark):
    junk = string.printable + "€£¥"
    df = spark.createDataFrame([(junk,)], "x string")
    assert df.select(money_text(F.col("x"))).collect()[0][0] == "0123456789-."


def test_clean_ignores_row_order_and_partitioning(spark, sf_tiny):
    raw = jobs.table(spark, sf_tiny, "txn_feed").select(*RAW_COLUMNS)
    base = sorted(map(tuple, clean_table(raw).collect()), key=str)
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    assert sorted(map(tuple, clean_table(shuffled).collect()), key=str) == base
    assert sorted(map(tuple, clean_table(raw.union(raw)).collect()), key=str) == base
    as_text = clean_table(raw).toDF(*RAW_COLUMNS).selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in RAW_COLUMNS])
    assert sorted(map(tuple, clean_table(as_text).collect()), key=str) == base
