"""A clean table kept distinct batch by batch, without reading it whole.

Every stored row carries a digest of its values, and rows lie in folders by sale month and bucket of
digests. A new batch is compared with the digests of its own months and buckets only: Parquet
reads neither other folders nor other columns. The digest column is the index, so rows and index
cannot drift apart.

Each batch has a folder of its own. A batch that failed half way is run again under the same name
and replaces what it left; the result is that of one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from feedwash.plans.spec import RETAIL_SPEC, CleanSpec, clean_table
from feedwash.sources.parquet import MONTH_COLUMN, path_exists, with_sale_month

DIGEST, BUCKET, BATCH = "row_digest", "bucket", "batch"


def row_digest(spec: CleanSpec = RETAIL_SPEC) -> Column:
    """A 128-bit digest of a clean row; NULL differs from every value."""
    return F.unhex(F.md5(F.to_json(F.struct(*spec.targets), {"ignoreNullFields": "false"})))


def _read(spark: SparkSession, store_uri: str, clean: StructType) -> DataFrame:
    folders = [StructField(BATCH, StringType()), StructField(MONTH_COLUMN, StringType()), StructField(BUCKET, IntegerType())]
    schema = StructType([*clean.fields, StructField(DIGEST, BinaryType()), *folders])
    return spark.read.schema(schema).parquet(store_uri) if path_exists(spark, store_uri) else spark.createDataFrame([], schema)


def read_distinct(spark: SparkSession, store_uri: str, clean: StructType) -> DataFrame:
    """The stored clean rows, in the columns of ``clean``."""
    return _read(spark, store_uri, clean).select(*clean.fieldNames())


def known_digests(stored: DataFrame, months: list[str | None], batch: str) -> DataFrame:
    """Buckets and digests of the stored rows of some sale months, without those of ``batch`` itself."""
    touched = F.col(MONTH_COLUMN).isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col(MONTH_COLUMN).isNull()
    return stored.where(touched & (F.col(BATCH) != batch)).select(BUCKET, DIGEST)


def add_batch(spark: SparkSession, raw: DataFrame, store_uri: str, batch: str, spec: CleanSpec = RETAIL_SPEC, buckets: int = 16) -> None:
    """Clean ``raw`` and store those of its rows that no other batch has stored.

    Batches must be added one after the other. ``buckets`` may change from batch to batch only
    together with the store, since it decides where a row is looked for.
    """
    clean = clean_table(raw, spec)
    bucket = F.conv(F.substring(F.hex(DIGEST), 1, 4), 16, 10).cast("int") % buckets
    rows = with_sale_month(clean).withColumn(DIGEST, row_digest(spec)).withColumn(BUCKET, bucket)
    months = [r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()]  # twelve a year at most
    known = known_digests(_read(spark, store_uri, clean.schema), months, batch)
    new = rows.join(known, [BUCKET, DIGEST], "left_anti").select(*clean.columns, DIGEST, MONTH_COLUMN, BUCKET)
    new.hint("rebalance", MONTH_COLUMN).write.mode("overwrite").partitionBy(MONTH_COLUMN, BUCKET).parquet(f"{store_uri}/{BATCH}={batch}")
