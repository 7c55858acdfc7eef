"""A join in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key is hot with more than one in so many rows, so there are fewer hot keys than this
PARTS = 64


def spread_join(rows: DataFrame, answers: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``answers``, which holds each ``key`` once.

    Rows of a hot key are dealt to ``PARTS`` parts by the hash of ``spread_by``, and the key's one
    answer is copied to each part, so that no task gets all of them.
    """
    counts = rows.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = [r[key] for r in counts.where((F.col("count") > total / HOT_SHARE) & (F.col("count") > PARTS)).select(key).collect()]
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False)) if hot else F.lit(False)
    dealt = rows.withColumn("__part", F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")).otherwise(0))
    copied = answers.withColumn("__part", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copied, [key, "__part"], how).drop("__part")
