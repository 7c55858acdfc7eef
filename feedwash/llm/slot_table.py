"""Sharding by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table: a
start and a step, both hashed from its name. Shards take turns, each claiming its
most preferred free slot, until the table is full. All shards own almost equally
many slots, and adding or removing a shard moves few others. A row is placed by
hashing its key to a slot, in constant time and without a shuffle.

The table depends on the shard names and its size alone, never on the data; it is
filled on the driver and broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its position in ``shards``) that owns each slot."""
    if not _is_prime(size) or not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("the table size must be a prime that is not below the number of different shards")
    hashes = [hashlib.sha256(s.encode()).digest() for s in shards]
    slot = [int.from_bytes(h[:8]) % size for h in hashes]
    step = [int.from_bytes(h[8:16]) % (size - 1) + 1 if size > 2 else 1 for h in hashes]
    owner, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owner[slot[shard]] >= 0:
                slot[shard] = (slot[shard] + step[shard]) % size
            owner[slot[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def key_slot(keys: Sequence[Column], size: int = TABLE_SIZE) -> Column:
    """The slot that a row's key columns hash to."""
    return F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")


def place_rows(rows: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), size: int = TABLE_SIZE) -> DataFrame:
    """The key columns of every row with its ``slot`` and ``shard``.

    Defined results: a NULL in a key column counts as a value of its own, so rows whose
    keys are all NULL share a shard; repeated rows and ties share a shard; an empty
    table gives no rows.
    """
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("at", "owner"))
    table = table.select("at", names[F.col("owner").cast("int")].alias("shard"))
    placed = rows.select(F.struct(*(F.col(k).alias(k) for k in keys)).alias("key"), key_slot([F.col(k) for k in keys], size).alias("slot"))
    # One row for each slot: the table's size bounds what is broadcast.
    joined = placed.join(F.broadcast(table), placed["slot"] == table["at"])
    return joined.select("key.*", "slot", "shard")
