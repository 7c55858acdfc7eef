"""Parquet snapshots of the clean table.

A snapshot replaces its folder whole. The partitioned form puts each sale month
in its own sub-folder, so downstream reads of a month prune the rest; rows
without a date go to a sub-folder of their own.

The new table is written beside the folder and takes its place by renaming, so that a run
killed at any time leaves the old table or the new one. ``finish_switch`` completes a
switch that was cut off between its two renames; every write and ``read_snapshot`` begin
with it. The replaced table goes to the filesystem's trash (``fs.trash.interval``); without
one it stays beside the folder, under a hidden name that ends in ``.replaced``. Renaming is at
once on HDFS and local disks; object stores copy, which takes time.
"""

from __future__ import annotations

import fnmatch
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MONTH_COLUMN = "sale_month"


def _parts(uri: str) -> tuple[str, list[str]]:
    """A path's store (empty for local and unqualified paths) and its folders, without ``.`` and ``..``."""
    scheme, _, rest = uri.partition(":") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", uri) else ("", "", uri)
    store = ""
    if rest.startswith("//"):
        store, _, rest = rest[2:].partition("/")
    path = posixpath.normpath("/" + rest.lstrip("/"))
    return ("" if scheme in ("", "file") else f"{scheme}://{store}"), [p for p in path.split("/") if p]


def _same_folder(name: str, pattern: str) -> bool:
    return name == pattern or "{" in pattern or fnmatch.fnmatchcase(name, pattern)


def overlaps(target: str, sources: Sequence[str]) -> bool:
    """True when ``target`` equals, contains or lies inside any source path or anything a source glob matches.

    A path without a scheme may lie in any store, so only its folders are compared.
    """
    store, folders = _parts(target)
    for source in sources:
        source_store, patterns = _parts(source)
        one_store = store == source_store or not store or not source_store
        if one_store and all(map(_same_folder, folders, patterns)):
            return True
    return False


def refuse_overlap(target: str, sources: Sequence[str]) -> None:
    """Raise when writing ``target`` would overwrite one of the ``sources``."""
    if overlaps(target, sources):
        raise ValueError(f"target {target} overlaps a source path; refusing to overwrite it")


def path_exists(spark: SparkSession, uri: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _folder(spark: SparkSession, uri: str):
    """The folder's filesystem, its path, and a function that gives paths beside it."""
    make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = make_path(uri)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = files.makeQualified(path)
    return files, path, lambda name: make_path(path.getParent(), f".{path.getName()}.{name}")


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"cannot rename {source.toString()} to {target.toString()}")


def finish_switch(spark: SparkSession, uri: str) -> None:
    """Put the new table in place where a run was killed after it had moved the old one away."""
    files, path, beside = _folder(spark, uri)
    if files.exists(path) or not files.exists(path.getParent()):
        return
    for status in files.globStatus(beside("*.replaced")) or ():
        token = status.getPath().getName().split(".")[-2]
        if files.exists(beside(f"{token}.new")):
            _rename(files, beside(f"{token}.new"), path)
            return


def _replace(df: DataFrame, uri: str, write: Callable[[DataFrame, str], None], before_switch: Callable[[], None] | None) -> None:
    spark = df.sparkSession
    finish_switch(spark, uri)
    files, path, beside = _folder(spark, uri)
    token = uuid.uuid4().hex
    new, replaced = beside(f"{token}.new"), beside(f"{token}.replaced")
    try:
        write(df, new.toString())
        if before_switch is not None:
            before_switch()
    except Exception:
        files.delete(new, True)
        raise
    if files.exists(path):
        _rename(files, path, replaced)
    _rename(files, new, path)
    if files.exists(replaced):
        spark.sparkContext._jvm.org.apache.hadoop.fs.Trash.moveToAppropriateTrash(files, replaced, files.getConf())


def write_parquet_snapshot(df: DataFrame, uri: str, sources: Sequence[str] = (), before_switch: Callable[[], None] | None = None) -> None:
    """Replace the folder ``uri`` with ``df`` as unpartitioned Parquet.

    ``before_switch`` is called when the new table is complete and may stop the switch by raising.
    """
    refuse_overlap(uri, sources)
    _replace(df, uri, lambda rows, folder: rows.write.parquet(folder), before_switch)


def read_snapshot(spark: SparkSession, uri: str) -> DataFrame:
    """Read a snapshot, after completing a switch that was cut off."""
    finish_switch(spark, uri)
    return spark.read.parquet(uri)


def with_sale_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``sale_month`` as ``yyyy-MM`` of the date (NULL for a NULL date) as the last column."""
    return df.withColumn(MONTH_COLUMN, F.date_format(F.col(date_col), "yyyy-MM"))


def write_partitioned_snapshot(df: DataFrame, uri: str, sources: Sequence[str] = (), date_col: str = "date") -> None:
    """Replace the folder ``uri`` with ``df`` split into one sub-folder per sale month.

    The ``rebalance`` hint clusters rows of a month into few tasks, so each
    month gets few files, while AQE splits any month too large for one task;
    a plain repartition by month would put a whole month in one task.
    """
    refuse_overlap(uri, sources)
    out = with_sale_month(df, date_col).hint("rebalance", MONTH_COLUMN)
    _replace(out, uri, lambda rows, folder: rows.write.partitionBy(MONTH_COLUMN).parquet(folder), None)


def read_partitioned_snapshot(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned snapshot with ``sale_month`` kept as text."""
    full = StructType([*schema.fields, StructField(MONTH_COLUMN, StringType(), True)])
    return spark.read.schema(full).parquet(uri)
