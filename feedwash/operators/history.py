"""How the clean table, its weekly figures and its prices changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwash.plans.spec import RETAIL_SPEC, CleanSpec, keys_present, repair_rows

# Stands for "still held" while periods are merged.
NO_END = "timestamp_ntz'9999-12-31 00:00:00'"


def table_history(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Per clean row, the periods in which the table held it: ``valid_from`` and ``valid_to``.

    A landing holds its rows until its file lands again. Periods of a row that overlap or
    touch, through whichever files, are one; ``valid_to`` is NULL while the table still holds
    the row. A row costs one entry per landing time, however many copies it has.
    """
    cols = list(spec.targets)
    again = F.lead("loaded_at").over(Window.partitionBy("source_file").orderBy("loaded_at"))
    landings = feed.select("source_file", "loaded_at").distinct().withColumn("__to", F.coalesce(again, F.expr(NO_END)))
    rows = repair_rows(feed, spec, keep=("source_file", "loaded_at")).where(keys_present(spec))
    held = rows.join(landings, ["source_file", "loaded_at"]).groupBy(*cols, "loaded_at").agg(F.max("__to").alias("__to"))
    in_order = Window.partitionBy(*cols).orderBy("loaded_at")
    held_before = F.max("__to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(held_before >= F.col("loaded_at"), 0).otherwise(1)
    periods = held.withColumn("__starts", starts).withColumn("__period", F.sum("__starts").over(in_order))
    merged = periods.groupBy(*cols, "__period").agg(F.min("loaded_at").alias("valid_from"), F.max("__to").alias("__to"))
    return merged.select(*cols, "valid_from", F.nullif("__to", F.expr(NO_END)).alias("valid_to"))


def week_completeness(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Per sale week and age in weeks, how many of the week's clean rows had landed by then.

    A clean row counts once, when it first landed; the age is negative for sales dated after
    their landing. The running sums go over one row per week and age.
    """
    rows = repair_rows(feed, spec, keep=("loaded_at",)).where(keys_present(spec) & F.col("date").isNotNull())
    first = rows.groupBy(*spec.targets).agg(F.to_date(F.min("loaded_at")).alias("__landed"))
    week = F.trunc("date", "week")
    age = F.floor(F.datediff("__landed", week) / 7).cast("int")
    new = first.groupBy(week.alias("sale_week"), age.alias("age_weeks")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.sum("sp").alias("__sp")
    )
    of_week = Window.partitionBy("sale_week")
    so_far = of_week.orderBy("age_weeks")
    return new.select(
        "sale_week", "age_weeks", "new_rows",
        F.sum("new_rows").over(so_far).alias("rows_so_far"),
        F.sum("__sp").over(so_far).alias("sp_so_far"),
        (F.sum("new_rows").over(so_far) / F.sum("new_rows").over(of_week)).alias("share"),
    )


def price_periods(clean: DataFrame) -> DataFrame:
    """Per product, the runs of sale dates at one price, with the price before.

    A date's price is the sp on most of the product's rows of all stores, ties to the
    smaller. Days without a sale do not end a period. The windows go over one row per
    product and date.
    """
    priced = clean.where(F.col("date").isNotNull() & F.col("sp").isNotNull())
    counts = priced.groupBy("product_id", "date", "sp").agg(F.count(F.lit(1)).alias("__n"))
    usual = F.min(F.struct((-F.col("__n")).alias("neg_n"), F.col("sp").alias("price")))["price"]
    days = counts.groupBy("product_id", "date").agg(usual.alias("price"))
    in_order = Window.partitionBy("product_id").orderBy("date")
    days = days.withColumn("__before", F.lag("price").over(in_order))
    days = days.withColumn("__period", F.count(F.when(~F.col("price").eqNullSafe(F.col("__before")), 1)).over(in_order))
    periods = days.groupBy("product_id", "__period").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.min("price").alias("price"),
        F.count(F.lit(1)).alias("n_dates"), F.min_by("__before", "date").alias("previous_price"),
    )
    return periods.drop("__period").select("product_id", "first_date", "last_date", "price", "n_dates", "previous_price")
