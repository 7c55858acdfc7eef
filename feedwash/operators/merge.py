"""Ways to bring a clean batch into an already loaded table.

Each function returns the target's new content as a DataFrame; the writers in
``feedwash.sources`` and the jobs in ``feedwash.plans`` decide how it lands.
Comparisons over all nine columns treat NULL as equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwash.plans.spec import CLEAN_COLUMNS

# The sale key of an upsert: store, product and sale date.
SALE_KEY = ("store_id", "product_id", "date")


def _null_safe_join(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def _sides(new: DataFrame, old: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``columns`` over both frames, flagged by side.

    A grouping treats NULL as equal to NULL, so comparing whole rows needs no
    null-safe join: the union is shuffled once on the columns, with map-side
    partial aggregation merging copies first.
    """
    tagged = new.select(*columns, F.lit(True).alias("__new"), F.lit(False).alias("__old")).unionByName(
        old.select(*columns, F.lit(False).alias("__new"), F.lit(True).alias("__old"))
    )
    return tagged.groupBy(*columns).agg(F.max("__new").alias("__new"), F.max("__old").alias("__old"))


def new_rows(batch: DataFrame, loaded: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Distinct rows of ``batch`` not equal in ``columns`` to any row of ``loaded``."""
    sides = _sides(batch, loaded, columns)
    return sides.where(F.col("__new") & ~F.col("__old")).select(*columns)


def append_new_rows(loaded: DataFrame, batch: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Target after adding the batch rows it does not already hold."""
    return loaded.select(*columns).unionByName(new_rows(batch, loaded, columns))


def overwrite_dates(loaded: DataFrame, batch: DataFrame, date_col: str = "date") -> DataFrame:
    """Target after replacing every date present in the batch (NULL is one date)."""
    dates = batch.select(date_col).distinct()
    kept = _null_safe_join(loaded, dates, [date_col], "left_anti")
    return kept.select(*CLEAN_COLUMNS).unionByName(batch.select(*CLEAN_COLUMNS))


def upsert_by_key(loaded: DataFrame, batch: DataFrame, key: Sequence[str] = SALE_KEY) -> DataFrame:
    """Target after replacing every row whose key the batch holds (NULL keys equal)."""
    keys = batch.select(*key).distinct()
    kept = _null_safe_join(loaded, keys, key, "left_anti")
    return kept.select(*CLEAN_COLUMNS).unionByName(batch.select(*CLEAN_COLUMNS))


def change_set(new: DataFrame, loaded: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Rows a full load would insert (in ``new`` only) and delete (in ``loaded`` only).

    Both tables are grouped together on all columns: one shuffle per side.
    """
    sides = _sides(new, loaded, columns)
    change = F.when(~F.col("__old"), F.lit("insert")).when(~F.col("__new"), F.lit("delete"))
    return sides.select(*columns, change.alias("change")).where(F.col("change").isNotNull())


def daily_sales_change(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """Per (store_id, date) of the batch's dates: rows and sales before and after a date reload.

    Before is the loaded table, after is the batch, which replaces those dates
    whole. Both sides are stacked and grouped once per (store, date); a window
    over each date's groups (at most one per store) then keeps the dates the
    batch holds. Each side is read once.
    """
    before = loaded.select(
        "store_id", "date", F.lit(1).alias("__b"), F.lit(0).alias("__a"), F.col("sp").alias("__sb"), F.lit(None).cast("double").alias("__sa")
    )
    after = batch.select(
        "store_id", "date", F.lit(0).alias("__b"), F.lit(1).alias("__a"), F.lit(None).cast("double").alias("__sb"), F.col("sp").alias("__sa")
    )
    out = before.unionByName(after).groupBy("store_id", "date").agg(
        F.sum("__b").cast("bigint").alias("rows_before"),
        F.sum("__a").cast("bigint").alias("rows_after"),
        F.sum("__sb").alias("sp_before"),
        F.sum("__sa").alias("sp_after"),
    )
    marked = out.withColumn("__in_batch", F.max(F.col("rows_after")).over(Window.partitionBy("date")) > 0)
    return marked.where(F.col("__in_batch")).drop("__in_batch")
