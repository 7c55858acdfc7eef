"""Estimates within their stated error of exact answers; components against a brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from feedwash import jobs
from feedwash.operators.graph import store_components


def test_distinct_products_within_five_percent(spark, sf_small):
    clean = jobs.clean(spark, sf_small)
    exact = {r[0]: r[1] for r in clean.groupBy("store_id").agg(F.countDistinct("product_id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_products_per_store(spark, sf_small).collect()}
    assert set(est) == set(exact)
    for store, n in exact.items():
        assert abs(est[store] - n) <= 0.05 * n, store


def test_clean_row_count_within_two_percent(spark, sf_small):
    exact = jobs.clean(spark, sf_small).count()
    row = jobs.approx_clean_row_count(spark, sf_small).collect()[0]
    assert row["raw_rows"] == jobs.table(spark, sf_small, "txn_feed").count()
    assert abs(row["clean_rows_est"] - exact) <= 0.02 * exact


def test_price_quantiles_within_two_percent(spark, sf_small):
    clean = jobs.clean(spark, sf_small).where(F.col("sp").isNotNull())
    groups: dict = {}
    for r in clean.select("product_category", "sp").collect():
        groups.setdefault(r[0], []).append(r[1])
    out = {r["product_category"]: r for r in jobs.approx_price_quantiles_by_category(spark, sf_small).collect()}
    assert set(out) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert out[cat]["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = values[math.ceil(q * n) - 1]
            assert abs(out[cat][col] - exact) <= 0.02 * abs(exact) + 1e-9, (cat, q)


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, loc in pairs:
        find(("s", s))
        if loc is not None:
            a, b = find(("s", s)), find(("l", loc))
            if a != b:
                parent[a] = b
    comps: dict = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        stores = sorted(n[1] for n in members if n[0] == "s")
        locs = [n for n in members if n[0] == "l"]
        for s in stores:
            out[s] = (stores[0], len(stores), len(locs))
    return out


def test_components_small_graph(spark):
    # Made-up co-occurrences: a chain S3-B-S1-A-S2, an isolated store, a store without location.
    pairs = [("S3", "B"), ("S1", "B"), ("S1", "A"), ("S2", "A"), ("S9", "Z"), ("S5", None), ("S2", "A")]
    df = spark.createDataFrame(pairs, "store_id string, store_location string")
    got = {r["store_id"]: (r["cluster"], r["n_stores"], r["n_locations"]) for r in store_components(df).collect()}
    assert got == _brute_components(pairs)
    assert got["S3"] == ("S1", 3, 2) and got["S5"] == ("S5", 1, 0)


def test_components_on_feed(spark, sf_small):
    clean = jobs.clean(spark, sf_small).select("store_id", "store_location").distinct()
    pairs = [tuple(r) for r in clean.collect()]
    got = {r["store_id"]: (r["cluster"], r["n_stores"], r["n_locations"]) for r in jobs.location_spelling_clusters(spark, sf_small).collect()}
    assert got == _brute_components(pairs)
