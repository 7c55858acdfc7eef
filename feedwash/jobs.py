"""Ready-to-run jobs over a folder of feed tables, one function per job.

Each job takes a session and the folder holding the Parquet tables
``txn_feed``, ``feed_lines``, ``landed_files``, ``load_runs`` and
``loaded_txns``, and returns a DataFrame. Jobs that write (snapshots, bronze
copies, full loads) write under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwash.functions.parse import parse_date, parse_money
from feedwash.functions.text import (
    UNICODE_ALNUM_SPACE,
    collapse_whitespace,
    digits_only,
    empty_to_null,
    repair_location,
    strip_junk,
    trim_spaces,
)
from feedwash.operators import audit, counts, landings, merge, sales, sketches
from feedwash.operators.columns import normalize_names, order_columns, require_keys
from feedwash.operators.graph import store_components
from feedwash.operators.history import price_periods, table_history, week_completeness
from feedwash.operators.partial_copies import drop_partial_copies as without_partial_copies
from feedwash.plans.full_load import ParquetSink, run_full_load
from feedwash.plans.spec import CLEAN_COLUMNS, RAW_COLUMNS, RETAIL_SPEC, clean_table, keys_present, repair_rows, retail_spec
from feedwash.session import scratch_path
from feedwash.sources.csv import land_raw, parse_csv_lines, raw_schema, read_raw_csv
from feedwash.sources.parquet import read_partitioned_snapshot, write_parquet_snapshot, write_partitioned_snapshot
from feedwash.sources.split_records import recover_split_records as split_records

# Decimal type of exact-cents amounts.
CENTS = "decimal(12,2)"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed."""
    return table(spark, tables_dir, "txn_feed")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_table(feed(spark, tables_dir))


# ---------------------------------------------------------------- cleaning


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed rows to repaired, typed, key-complete and distinct sale rows."""
    return clean(spark, tables_dir)


def clean_transactions_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with amounts as exact two-place decimals."""
    return clean_table(feed(spark, tables_dir), retail_spec(money_type=CENTS))


def clean_locations_keep_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table keeping Unicode letters and digits in store locations."""
    return clean_table(feed(spark, tables_dir), retail_spec(location_chars=UNICODE_ALNUM_SPACE))


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with its raw columns renamed to lower snake case."""
    return normalize_names(feed(spark, tables_dir))


def order_output_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine output columns in fixed order, values still raw."""
    return order_columns(normalize_names(feed(spark, tables_dir)), CLEAN_COLUMNS)


def require_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose raw store id and product id are both non-null."""
    return require_keys(normalize_names(feed(spark, tables_dir)))


def trim_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four text fields with leading and trailing spaces stripped."""
    f = feed(spark, tables_dir)
    return f.select(*[trim_spaces(F.col(r)).alias(r.lower()) for r in RAW_COLUMNS[:4]])


def strip_location_junk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with every non-ASCII-alphanumeric, non-space character deleted, then trimmed."""
    return feed(spark, tables_dir).select(strip_junk(F.col("STORE_LOCATION")).alias("store_location"))


def collapse_location_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with each whitespace run turned into one space."""
    return feed(spark, tables_dir).select(collapse_whitespace(F.col("STORE_LOCATION")).alias("store_location"))


def digits_only_product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids reduced to their digits, leading zeros kept."""
    return feed(spark, tables_dir).select(digits_only(F.col("PRODUCT_ID")).alias("product_id"))


def parse_money_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four money fields parsed to doubles."""
    f = feed(spark, tables_dir)
    return f.select(*[parse_money(F.col(r)).alias(r.lower()) for r in ("MRP", "CP", "DISCOUNT", "SP")])


def parse_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dates parsed strictly as yyyy-MM-dd."""
    return feed(spark, tables_dir).select(parse_date(F.col("Date")).alias("date"))


def blank_text_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four repaired text columns with empty text turned into NULL."""
    f = feed(spark, tables_dir)
    return f.select(
        empty_to_null(trim_spaces(F.col("STORE_ID"))).alias("store_id"),
        empty_to_null(repair_location(F.col("STORE_LOCATION"))).alias("store_location"),
        empty_to_null(trim_spaces(F.col("PRODUCT_CATEGORY"))).alias("product_category"),
        empty_to_null(digits_only(F.col("PRODUCT_ID"))).alias("product_id"),
    )


def dedupe_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired, typed rows kept once each, rows without keys included."""
    return repair_rows(feed(spark, tables_dir), RETAIL_SPEC).distinct()


# ---------------------------------------------------------------- counts and profiles


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of raw feed rows, answered from Parquet metadata and row-group counts."""
    return counts.row_count(table(spark, tables_dir, "txn_feed"))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, clean and removed row counts of cleaning the feed."""
    return counts.reconcile_counts(feed(spark, tables_dir))


def removal_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed rows by cause."""
    return counts.removal_breakdown(feed(spark, tables_dir))


def clean_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per clean column."""
    return counts.clean_null_profile(clean(spark, tables_dir))


def parse_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw field, present values that cleaning turns into NULL."""
    return counts.parse_failure_profile(feed(spark, tables_dir))


def preview_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten clean rows in column order, NULLs last."""
    return counts.preview(clean(spark, tables_dir), 10, order_by=list(CLEAN_COLUMNS))


def quarantine_by_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per landing and reason, with the landing's raw rows."""
    return audit.quarantine_by_landing(table(spark, tables_dir, "txn_feed"))


def daily_sales_change_after_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and sale date of the feed, rows and sales before and after a date-level reload."""
    return merge.daily_sales_change(table(spark, tables_dir, "loaded_txns"), clean(spark, tables_dir))


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table and, beside it, the feed rows dropped for a missing key, with the reason; returns the latter."""
    target, rejected = scratch_path(spark, "target"), scratch_path(spark, "quarantine")
    sources = (tables_dir,)
    run_full_load(spark, feed(spark, tables_dir), ParquetSink(target, sources), preview_rows=0, quarantine=ParquetSink(rejected, sources))
    return spark.read.parquet(rejected)


# ---------------------------------------------------------------- reports


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per store."""
    return sales.daily_store_sales(clean(spark, tables_dir))


def category_margin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, cost and margin per category."""
    return sales.category_margin_summary(clean(spark, tables_dir))


def top_products_by_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of each store."""
    return sales.top_products_by_store(clean(spark, tables_dir), 10)


def money_outliers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows priced far outside their category's usual range, to find typing errors."""
    return sales.price_outliers(clean(spark, tables_dir))


def store_silent_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores without a sale for a week or longer, to catch tills that stopped uploading."""
    return sales.silent_periods(clean(spark, tables_dir), feed(spark, tables_dir))


def sales_week_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each sale week's figures were one, two and more weeks on."""
    return week_completeness(feed(spark, tables_dir))


def product_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history per product: the periods in which it sold at one price."""
    return price_periods(clean(spark, tables_dir))


def drop_partial_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table without rows that are only a less complete copy of another."""
    return without_partial_copies(clean(spark, tables_dir))


def keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired feed rows that pass the key filter, copies not yet merged.

    Questions about which values occur together (which products a store sold,
    which locations it was seen at) have the same answer on these rows as on
    the clean table, without the shuffle that merges whole-row copies.
    """
    return repair_rows(feed(spark, tables_dir), RETAIL_SPEC).where(keys_present(RETAIL_SPEC))


def approx_distinct_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per store, one sketch per store, no row de-duplication."""
    return sales.approx_distinct_products_per_store(keyed_rows(spark, tables_dir))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of selling price per category."""
    return sales.approx_price_quantiles_by_category(clean(spark, tables_dir))


def approx_clean_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row count and an estimate of the clean row count, without a full dedupe."""
    return sketches.estimate_clean_rows(feed(spark, tables_dir))


def approx_clean_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated clean rows landed up to each day, from one stored sketch per landing."""
    store = scratch_path(spark, "landing-sketches")
    sketches.landing_sketches(table(spark, tables_dir, "txn_feed")).write.parquet(store)
    return sketches.growth_by_day(spark.read.parquet(store))


def price_identity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose selling price is not list price minus discount."""
    return sales.price_identity_violations(clean(spark, tables_dir))


def fill_missing_category_from_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with missing categories filled from the product's usual one."""
    return sales.fill_missing_category_from_product(clean(spark, tables_dir))


def location_spelling_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of stores and cleaned locations seen together."""
    return store_components(keyed_rows(spark, tables_dir).select("store_id", "store_location"))


# ---------------------------------------------------------------- audits


def location_spellings_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned location spellings per store, and the main one."""
    return audit.location_spellings_per_store(feed(spark, tables_dir))


def junk_character_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters the location repair deletes, with counts."""
    return audit.junk_character_counts(feed(spark, tables_dir))


def clean_row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw copies, files and first landing of each clean row."""
    return audit.clean_row_lineage(feed(spark, tables_dir))


def store_location_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month, the main cleaned location and whether it changed from the month before."""
    return audit.store_location_drift(clean(spark, tables_dir))


def store_id_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean store ids differing only in case or blanks."""
    return audit.store_id_near_duplicates(clean(spark, tables_dir))


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean categories that differ only in case or padding, with row counts."""
    return audit.category_spelling_variants(clean(spark, tables_dir))


def csv_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file: record shapes, blank lines, line endings and header check."""
    return audit.csv_shape_audit(table(spark, tables_dir, "feed_lines"))


def read_raw_csv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records parsed from the landed CSV lines."""
    return parse_csv_lines(table(spark, tables_dir, "feed_lines"))


def recover_split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that line-by-line reading tears apart because a quoted field holds a line break."""
    return split_records(table(spark, tables_dir, "feed_lines"))


# ---------------------------------------------------------------- landings and runs


def per_file_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, clean and removed counts per landing."""
    return landings.per_file_reconcile(feed(spark, tables_dir))


def latest_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of each file's latest landing."""
    return landings.latest_landing_rows(feed(spark, tables_dir))


def relanded_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each re-landing added or dropped."""
    return landings.relanded_file_changes(feed(spark, tables_dir))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than seven days after their sale, per landing."""
    return landings.late_arrivals_by_file(feed(spark, tables_dir))


def date_coverage_by_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale date range and count per landing."""
    return landings.date_coverage_by_landing(feed(spark, tables_dir))


def pending_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landings still lacking a successful attempt."""
    return landings.pending_landings(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "load_runs"))


def stalled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts stopped mid-run and never retried."""
    return landings.stalled_runs(table(spark, tables_dir, "load_runs"))


def run_history_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures and outcomes per source file."""
    return landings.run_history_by_file(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "load_runs"))


def load_attempt_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run times, failure rate and time to first success of load attempts, per source file."""
    return landings.load_attempt_durations(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "load_runs"))


def manifest_feed_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows without feed rows, and feed landings without a manifest row."""
    return landings.manifest_feed_mismatch(
        table(spark, tables_dir, "landed_files"), feed(spark, tables_dir), table(spark, tables_dir, "feed_lines")
    )


# ---------------------------------------------------------------- target comparisons


def target_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a full load would insert into and delete from the loaded table.

    The comparison groups equal rows, so the batch needs no de-duplication before.
    """
    return merge.change_set(keyed_rows(spark, tables_dir).select(*CLEAN_COLUMNS), table(spark, tables_dir, "loaded_txns"))


# ---------------------------------------------------------------- writers


def land_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw feed as CSV in a bronze folder and read it back."""
    bronze = scratch_path(spark, "bronze")
    land_raw(feed(spark, tables_dir), bronze)
    return read_bronze(spark, bronze)


def read_bronze(spark: SparkSession, bronze_uri: str) -> DataFrame:
    """Read a bronze copy written by ``land_raw``: quoted empty text stays empty text."""
    return read_raw_csv(spark, bronze_uri, options={"multiLine": "true"})


def write_parquet_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table as an unpartitioned Parquet snapshot and read it back."""
    target = scratch_path(spark, "snapshot")
    write_parquet_snapshot(clean(spark, tables_dir), target, sources=[tables_dir])
    return spark.read.parquet(target)


def write_partitioned_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table split by sale month and read it back."""
    target = scratch_path(spark, "monthly")
    c = clean(spark, tables_dir)
    write_partitioned_snapshot(c, target, sources=[tables_dir])
    return read_partitioned_snapshot(spark, target, c.schema)


def full_load_clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job over the landed CSV lines into a Parquet target; returns run counts."""
    raw = parse_csv_lines(table(spark, tables_dir, "feed_lines")).select(*RAW_COLUMNS)
    sink = ParquetSink(scratch_path(spark, "target"), sources=(tables_dir,))
    return run_full_load(spark, raw, sink)


def clean_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the periods in which the table held each clean row, and read them back."""
    target = scratch_path(spark, "history")
    write_parquet_snapshot(table_history(feed(spark, tables_dir)), target, sources=[tables_dir])
    return spark.read.parquet(target)


def rebuild_target_from_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a lost target from the latest landing of every feed file and all landed CSV lines.

    Rows without a store or product id go to a quarantine table beside the target.
    """
    latest = landings.latest_landing_rows(feed(spark, tables_dir)).select(*RAW_COLUMNS, "source_file")
    raw = latest.unionByName(parse_csv_lines(table(spark, tables_dir, "feed_lines")))
    target, rejected = scratch_path(spark, "target"), scratch_path(spark, "quarantine")
    sources = (tables_dir,)
    run_full_load(spark, raw, ParquetSink(target, sources), quarantine=ParquetSink(rejected, sources)).show()
    return spark.read.parquet(target)
