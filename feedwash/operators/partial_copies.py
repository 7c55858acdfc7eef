"""Clean rows that are only a less complete copy of another clean row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwash.plans.spec import CLEAN_COLUMNS, KEY_COLUMNS
from feedwash.session import ensure_checkpoint_dir


def drop_partial_copies(clean: DataFrame) -> DataFrame:
    """The clean rows whose known values are not all held by a row that knows more.

    Rows are never compared in pairs. For each combination of gaps that a product of a
    store has (127 at most), its more complete rows are written out with the same gaps;
    an incomplete row equal to one of these is a partial copy. One grouping finds them, so
    a hot store or product costs no more than its rows.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    gap_columns = [c for c in CLEAN_COLUMNS if c not in KEY_COLUMNS]
    bits = {c: 1 << i for i, c in enumerate(gap_columns)}
    gaps = reduce(lambda a, b: a + b, (F.when(F.col(c).isNull(), bit).otherwise(0) for c, bit in bits.items()))
    rows = clean.select(*CLEAN_COLUMNS, gaps.alias("__gaps")).checkpoint()  # read three times
    incomplete = rows.where(F.col("__gaps") > 0)
    wanted = incomplete.groupBy(*KEY_COLUMNS).agg(F.collect_set("__gaps").alias("__wanted"))
    wider = F.filter("__wanted", lambda w: (w != F.col("__gaps")) & (w.bitwiseAND(F.col("__gaps")) == F.col("__gaps")))
    fuller = rows.join(wanted, list(KEY_COLUMNS)).withColumn("__as", F.explode(wider))
    lowered = fuller.select(
        *(F.when(F.col("__as").bitwiseAND(F.lit(bits[c])) == 0, F.col(c)).alias(c) if c in bits else F.col(c) for c in CLEAN_COLUMNS),
        F.lit(True).alias("__covered"),
    )
    judged = incomplete.select(*CLEAN_COLUMNS, F.lit(False).alias("__covered")).unionByName(lowered)
    kept = judged.groupBy(*CLEAN_COLUMNS).agg(F.max("__covered").alias("__covered")).where(~F.col("__covered"))
    return rows.where(F.col("__gaps") == 0).select(*CLEAN_COLUMNS).unionByName(kept.select(*CLEAN_COLUMNS))
