"""Audits of what cleaning does to the feed: quarantine, spellings, junk, lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwash.functions.csv_line import field_count, is_blank, strip_line_ending
from feedwash.functions.text import ASCII_ALNUM_SPACE, fold_store_id
from feedwash.plans.spec import RAW_COLUMNS, RETAIL_SPEC, CleanSpec, keys_present, repair_rows

# The header line a well-formed feed file starts with.
FEED_HEADER = "STORE_ID,STORE_LOCATION,PRODUCT_CATEGORY,PRODUCT_ID,MRP,CP,DISCOUNT,SP,Date"


def quarantine_rejected_rows(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Feed rows cleaning drops for a missing key, unchanged, with the reason.

    reason is ``no_store_id``, ``no_product_id`` or ``no_keys``. Rows merged
    away as copies are not quarantined.
    """
    return feed.withColumn("reason", _reason(spec)).where(F.col("reason").isNotNull())


def _reason(spec: CleanSpec):
    """Why a raw row lacks a key after repair, or NULL when it has both."""
    store_rule, product_rule = [r for r in spec.rules if r.required][:2]
    s_null = store_rule.repair(F.col(store_rule.source)).isNull()
    p_null = product_rule.repair(F.col(product_rule.source)).isNull()
    return (
        F.when(s_null & p_null, F.lit("no_keys"))
        .when(s_null, F.lit("no_store_id"))
        .when(p_null, F.lit("no_product_id"))
    )


def quarantine_by_landing(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Per landing and reason, how many rows went to quarantine, and the landing's raw rows.

    Shows which uploads lose keys, and how badly. One grouped pass over the feed.
    """
    with_reason = feed.select("source_file", "loaded_at", _reason(spec).alias("reason"))
    per = with_reason.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count(F.when(F.col("reason") == "no_store_id", 1)).cast("bigint").alias("no_store_id"),
        F.count(F.when(F.col("reason") == "no_product_id", 1)).cast("bigint").alias("no_product_id"),
        F.count(F.when(F.col("reason") == "no_keys", 1)).cast("bigint").alias("no_keys"),
    )
    return per.where((F.col("no_store_id") + F.col("no_product_id") + F.col("no_keys")) > 0)


def location_spellings_per_store(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Per store: distinct raw location spellings, distinct cleaned locations, main location.

    The main location is the cleaned one on most of the store's rows, ties to
    the smallest by code point. Work is grouped by (store, raw spelling) first,
    so a hot store is pre-aggregated before its single final group.
    """
    raw_location = [r.source for r in spec.rules if r.target == "store_location"][0]
    rows = feed.select(*spec.expressions(), F.col(raw_location).alias("__spelling")).where(F.col("store_id").isNotNull())
    spellings = rows.groupBy("store_id", "__spelling", "store_location").agg(F.count(F.lit(1)).alias("__n"))
    per_clean = spellings.groupBy("store_id", "store_location").agg(
        F.sum("__n").alias("__n"), F.count("__spelling").alias("__raw")
    )
    out = per_clean.groupBy("store_id").agg(
        F.sum("__raw").cast("bigint").alias("raw_spellings"),
        F.count("store_location").cast("bigint").alias("clean_locations"),
        F.min(
            F.when(F.col("store_location").isNotNull(), F.struct((-F.col("__n")).alias("neg_n"), F.col("store_location").alias("loc")))
        ).alias("__top"),
    )
    return out.select("store_id", "raw_spellings", "clean_locations", F.col("__top.loc").alias("top_location"))


def store_location_drift(clean: DataFrame) -> DataFrame:
    """Per store and sale month: the main cleaned location, last month's, and whether it changed.

    The main location is the one on most of the month's clean rows, ties to
    the smallest by code point; rows without a date or location are left out.
    Counts are grouped per (store, month, location) first, so the window that
    looks back one month runs over at most one row per store and month.
    """
    dated = clean.where(F.col("date").isNotNull() & F.col("store_location").isNotNull())
    month = F.date_format("date", "yyyy-MM").alias("sale_month")
    counts = dated.groupBy("store_id", month, "store_location").agg(F.count(F.lit(1)).alias("__n"))
    main = counts.groupBy("store_id", "sale_month").agg(
        F.min(F.struct((-F.col("__n")).alias("neg_n"), F.col("store_location").alias("loc"))).alias("__m"),
        F.sum("__n").cast("bigint").alias("n_rows"),
    ).select("store_id", "sale_month", F.col("__m.loc").alias("main_location"), "n_rows")
    previous = F.lag("main_location").over(Window.partitionBy("store_id").orderBy("sale_month"))
    out = main.withColumn("previous_location", previous)
    changed = F.when(F.col("previous_location").isNotNull(), F.col("main_location") != F.col("previous_location"))
    return out.withColumn("changed", changed)


def junk_character_counts(feed: DataFrame, allowed: str = ASCII_ALNUM_SPACE) -> DataFrame:
    """Per character the location repair deletes: its code point, occurrences and rows.

    Each value's deleted characters are extracted with one regular expression;
    occurrences and row counts come from one grouped aggregate.
    """
    chars = F.regexp_extract_all(F.col("STORE_LOCATION"), F.lit(f"[^{allowed}]"), 0)
    per_row = feed.where(F.col("STORE_LOCATION").isNotNull()).select(chars.alias("__chars"))
    exploded = per_row.select("__chars", F.explode(F.array_distinct("__chars")).alias("ch"))
    counted = exploded.select("ch", F.size(F.filter("__chars", lambda x: x == F.col("ch"))).alias("__occ"))
    out = counted.groupBy("ch").agg(
        F.sum("__occ").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    return out.select("ch", F.ascii("ch").cast("int").alias("code_point"), "occurrences", "n_rows")


def clean_row_lineage(feed: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Per clean row: raw copies, distinct files, first landing time and its file.

    Grouped by (clean row, file) first, then by clean row, so distinct files are
    counted without collecting them.
    """
    rows = repair_rows(feed, spec, keep=("source_file", "loaded_at")).where(keys_present(spec))
    cols = list(spec.targets)
    per_file = rows.groupBy(*cols, "source_file").agg(
        F.count(F.lit(1)).alias("__n"), F.min("loaded_at").alias("__first")
    )
    out = per_file.groupBy(*cols).agg(
        F.sum("__n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.min(F.struct(F.col("__first").alias("t"), F.col("source_file").alias("f"))).alias("__min"),
    )
    return out.select(*cols, "copies", "files", F.col("__min.t").alias("first_loaded_at"), F.col("__min.f").alias("first_file"))


def store_id_near_duplicates(clean: DataFrame) -> DataFrame:
    """Clean store ids that differ from another only in letter case or blanks.

    One row per store id (a small table) is built first; the window over the
    folded form then runs on that, never on sale rows.
    """
    stores = clean.groupBy("store_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    stores = stores.withColumn("folded", fold_store_id(F.col("store_id")))
    w = Window.partitionBy("folded")
    out = stores.withColumn("variants", F.count(F.lit(1)).over(w).cast("bigint"))
    return out.where(F.col("variants") > 1).select("store_id", "folded", "variants", "n_rows")


def category_spelling_variants(clean: DataFrame) -> DataFrame:
    """Clean categories that differ from another only in letter case or surrounding blanks.

    The folded form trims every kind of surrounding whitespace and upper-cases
    ASCII letters. One row per category spelling whose folded form has more
    than one spelling, with its clean row count.
    """
    cats = clean.where(F.col("product_category").isNotNull()).groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    folded = F.translate(
        F.regexp_replace(F.col("product_category"), "^\\s+|\\s+$", ""),
        "abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    )
    cats = cats.withColumn("folded", folded)
    out = cats.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("folded")).cast("bigint"))
    return out.where(F.col("variants") > 1).select("product_category", "folded", "variants", "n_rows")


def csv_shape_audit(lines: DataFrame, n_fields: int = len(RAW_COLUMNS), header: str = FEED_HEADER) -> DataFrame:
    """Per file of a line table: records, short and long records, blank lines, CRLF, header check."""
    data = F.col("line_no") > 1
    record = data & ~is_blank(F.col("line"))
    n = field_count(F.col("line"))
    head = F.regexp_replace(strip_line_ending(F.col("line")), "^\\uFEFF", "")
    return lines.groupBy("source_file").agg(
        F.count(F.when(record, 1)).cast("bigint").alias("records"),
        F.count(F.when(record & (n < n_fields), 1)).cast("bigint").alias("short_records"),
        F.count(F.when(record & (n > n_fields), 1)).cast("bigint").alias("long_records"),
        F.count(F.when(data & (strip_line_ending(F.col("line")) == ""), 1)).cast("bigint").alias("blank_lines"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, head == header)), F.lit(False)).alias("header_ok"),
    )


__all__ = [
    "FEED_HEADER",
    "category_spelling_variants",
    "RAW_COLUMNS",
    "clean_row_lineage",
    "csv_shape_audit",
    "junk_character_counts",
    "location_spellings_per_store",
    "quarantine_by_landing",
    "quarantine_rejected_rows",
    "store_id_near_duplicates",
    "store_location_drift",
]
