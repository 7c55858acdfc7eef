"""Merging a clean batch into a Parquet target in place.

* Append: only batch rows the target lacks are added; existing files are never
  rewritten, and a repeated merge adds nothing.
* Date overwrite and upsert by sale key work on a target partitioned by sale
  month (the layout of ``write_partitioned_snapshot``). Only the months the
  batch's dates fall in are read (partition pruning), their new content is
  written to a staging folder, and Spark's dynamic partition overwrite swaps
  those months in. Other months are neither read nor touched. The staging step
  is needed because Spark refuses to overwrite a folder it reads in the same
  job, and it also means a failure before the swap leaves the target as it was.

The list of affected months is collected to the driver: it is bounded by the
calendar (twelve per year of sales), not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from feedwash.operators.merge import SALE_KEY, new_rows, overwrite_dates, upsert_by_key
from feedwash.plans.spec import CLEAN_COLUMNS
from feedwash.sources.parquet import MONTH_COLUMN, with_sale_month

CLEAN_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CLEAN_COLUMNS[:4]]
    + [StructField(c, DoubleType(), True) for c in CLEAN_COLUMNS[4:8]]
    + [StructField("date", DateType(), True)]
)
MONTHLY_SCHEMA = StructType([*CLEAN_SCHEMA.fields, StructField(MONTH_COLUMN, StringType(), True)])


def read_target(spark: SparkSession, uri: str) -> DataFrame:
    """An unpartitioned Parquet target, in clean column order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(uri).select(*CLEAN_COLUMNS)


def read_monthly(spark: SparkSession, uri: str) -> DataFrame:
    """A month-partitioned target with its ``sale_month`` column."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(uri)


def _by_month(df: DataFrame) -> DataFrame:
    """Rows with their sale month, clustered by month for a partitioned write.

    The ``rebalance`` hint shuffles a month's rows together so each task writes
    few files, and lets AQE split a month too large for one task.
    """
    return with_sale_month(df.select(*CLEAN_COLUMNS)).hint("rebalance", MONTH_COLUMN)


def write_monthly(df: DataFrame, uri: str) -> None:
    """Replace ``uri`` with ``df`` partitioned by sale month (NULL dates in their own folder)."""
    _by_month(df).write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(uri)


def _swap_months(df: DataFrame, uri: str) -> None:
    """Replace exactly the months present in ``df`` (already carrying sale_month)."""
    df.hint("rebalance", MONTH_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        MONTH_COLUMN
    ).parquet(uri)


def append_into_parquet(spark: SparkSession, batch: DataFrame, target_uri: str) -> None:
    """Append the batch rows the target does not hold, NULL equal to NULL."""
    new_rows(batch, read_target(spark, target_uri)).write.mode("append").parquet(target_uri)


def _affected_months(batch: DataFrame) -> list:
    return [r[0] for r in with_sale_month(batch).select(MONTH_COLUMN).distinct().collect()]


def _months_of(target: DataFrame, months: list) -> DataFrame:
    known = [m for m in months if m is not None]
    cond = F.col(MONTH_COLUMN).isin(known) if known else F.lit(False)
    if None in months:
        cond = cond | F.col(MONTH_COLUMN).isNull()
    return target.where(cond).select(*CLEAN_COLUMNS)


def _rewrite(spark: SparkSession, new_content: DataFrame, target_uri: str, staging_uri: str) -> None:
    write_monthly(new_content, staging_uri)
    _swap_months(read_monthly(spark, staging_uri), target_uri)


def overwrite_dates_in_parquet(spark: SparkSession, batch: DataFrame, target_uri: str, staging_uri: str) -> None:
    """Replace every sale date of the batch in a month-partitioned target."""
    affected = _months_of(read_monthly(spark, target_uri), _affected_months(batch))
    _rewrite(spark, overwrite_dates(affected, batch), target_uri, staging_uri)


def upsert_into_parquet(
    spark: SparkSession, batch: DataFrame, target_uri: str, staging_uri: str, key: Sequence[str] = SALE_KEY
) -> None:
    """Upsert the batch by ``key`` (which must include ``date``) into a month-partitioned target."""
    if "date" not in key:
        raise ValueError("the upsert key must include the sale date")
    affected = _months_of(read_monthly(spark, target_uri), _affected_months(batch))
    _rewrite(spark, upsert_by_key(affected, batch, key), target_uri, staging_uri)


__all__ = [
    "CLEAN_SCHEMA",
    "append_into_parquet",
    "overwrite_dates_in_parquet",
    "read_monthly",
    "read_target",
    "upsert_into_parquet",
    "write_monthly",
]
