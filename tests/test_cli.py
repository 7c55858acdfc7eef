"""The command line and the daily run on small made-up feeds."""

from __future__ import annotations

import pytest

from feedwash.__main__ import main

# Made-up raw feed: a copy that differs only in junk, and a row without a store id.
FEED = """STORE_ID,STORE_LOCATION,PRODUCT_CATEGORY,PRODUCT_ID,MRP,CP,DISCOUNT,SP,Date
AB1,Lake(,Toys,0001K,$4,$2,$0,$4,2022-01-01
AB1,Lake,Toys,0001,$4.00,$2,$0,$4,2022-01-01
,Lake,Toys,0002,$1,$1,$0,$1,2022-01-01
"""


def test_full_load_command(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed.csv").write_text(FEED)
    target = str(tmp_path / "out")
    args = ["full-load", "--source", str(tmp_path / "in"), "--parquet-target", target]
    assert main(args + ["--lock", str(tmp_path / "run.lock"), "--retries", "1"]) == 0
    assert "raw_rows=3 clean_rows=1 removed_rows=2" in capsys.readouterr().out
    rows = spark.read.parquet(target).collect()
    assert [(r.store_id, r.store_location, r.product_id, r.mrp) for r in rows] == [("AB1", "Lake", "0001", 4.0)]
    assert main(args) == 0
    assert spark.read.parquet(target).count() == 1


def test_daily_command_lands_loads_and_shows_the_target(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(FEED)
    (tmp_path / "in" / "b.csv").write_text(FEED.replace("AB1", "CD2"))
    inbox, bronze, target, rejected = (str(tmp_path / x) for x in ("in", "bronze", "out", "rejected"))
    args = ["daily", "--from", inbox, "--parquet-target", target, "--quarantine-target", rejected, "--lock", str(tmp_path / "run.lock")]
    for _ in range(2):
        assert main([*args, "--to", bronze]) == 0
        assert sorted(r["store_id"] for r in spark.read.parquet(target).collect()) == ["AB1", "CD2"]
    assert spark.read.parquet(rejected).count() == 2
    assert {p.name for p in (tmp_path / "bronze").glob("source_file=*")} == {"source_file=a.csv", "source_file=b.csv"}
    assert not (tmp_path / "run.lock").exists()
    with pytest.raises(SystemExit):
        main([*args, "--to", inbox])
