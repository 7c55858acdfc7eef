"""Bit maps of hashes, small enough to be sent to every task whatever the size of the data.

A map tells for sure that a hash is absent. Its length follows the number of hashes up to
``MAX_BITS``; a map that is too full lets more rows pass, which costs time and no accuracy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 30
PART_BITS = 1 << 15  # of one of Spark's bit maps


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """The bit map, as bytes, of a table whose only column holds 64-bit hashes."""
    bits = min(MAX_BITS, 1 << max(18, (16 * hashes.count()).bit_length()))
    at = F.col(hashes.columns[0]).bitwiseAND(F.lit(bits - 1)) + 1  # Spark's bit maps number bits from 1
    parts = hashes.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
    found = np.zeros((bits // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toLocalIterator():
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def may_hold(bit_map: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit hashes may be in the map."""
    at = (hashes & np.uint64(8 * len(bit_map) - 1)).astype(np.int64)
    return (bit_map[at >> 3] >> (at & 7) & 1).astype(bool)
