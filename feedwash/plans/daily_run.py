"""The whole daily run: land the raw records, load the landed copy, check what was loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedwash.operators.counts import row_count, show_preview
from feedwash.plans.full_load import Sink, run_full_load, run_with_retry
from feedwash.plans.spec import CLEAN_COLUMNS, RAW_COLUMNS
from feedwash.sources.csv import land_raw, read_raw_csv
from feedwash.sources.object_store import FeedSource


def run_daily(
    spark: SparkSession,
    records: DataFrame,
    bronze: FeedSource,
    sink: Sink,
    read_target: Callable[[], DataFrame],
    retries: int = 1,
    wait_seconds: float = 120.0,
    quarantine: Sink | None = None,
) -> DataFrame:
    """Land ``records`` in ``bronze``, replace the target with their clean table, and return it read back.

    ``records`` holds the raw columns and ``source_file``; each file's records land under
    its key, replacing the earlier copy. ``bronze`` names a store with its own endpoint and
    key pair, or a local folder. A failed load runs again after ``wait_seconds``; the last
    failure is raised. ``quarantine`` receives the rows without a store or product id. Prints the run's counts, the number of loaded rows and ten of them.
    """
    land_raw(records, bronze.uri(), options=bronze.options(), by="source_file")

    def load() -> DataFrame:
        landed = read_raw_csv(spark, bronze.uri(), options={**bronze.options(), "multiLine": "true"})
        return run_full_load(spark, landed.select(*RAW_COLUMNS), sink, preview_rows=0, quarantine=quarantine)

    run_with_retry(load, retries, wait_seconds).show()
    loaded = read_target()
    row_count(loaded).show()
    show_preview(loaded, 10, order_by=list(CLEAN_COLUMNS))
    return loaded
