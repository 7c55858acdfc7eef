"""Reversible removal of repeated lines: cuckoo filters backed by exact reference counts.

A line counts by its key: the line without ASCII white space at its ends and with
A-Z in lower case, held as a 128-bit digest. Keys shorter than ``min_chars`` code
points are never dropped.

``LineIndex`` holds, for a corpus that changes over time,

* an exact table of how many documents hold each key, and
* sharded cuckoo filters of the keys that ``min_docs`` documents or more hold.

Adding documents raises counts and deleting them lowers counts again; a key that
crosses the threshold enters its shard's filter or leaves it. After documents are
deleted the index equals one that never held them. When lines are dropped, the
filters discard almost all lines first, so that only lines that may be repeated are
joined with the exact counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwash.llm.spread_join import spread_join
from feedwash.session import ensure_checkpoint_dir

SPACE = b" \t\n\v\f\r"
SLOTS = 4
FIRST_BUCKETS = 256
MAX_KICKS = 200
LINES_PER_SHARD = 20_000_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a line, or None for a line too short to be dropped."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def text_keys(text: Column, min_chars: int) -> Column:
    """The distinct line keys of a text."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        found = ({line_key(x, min_chars) for x in (t.as_py() or "").encode().split(b"\n")} - {None} for t in texts)
        return pa.array([sorted(k) for k in found], pa.list_(pa.binary()))

    return keys(text)


def without_lines(text: Column, dropped: Column, min_chars: int) -> Column:
    """Struct of ``kept`` (the text without lines whose key is in ``dropped``), ``n_lines`` and ``n_dropped``."""
    result = pa.struct([("kept", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("struct<kept:string,n_lines:long,n_dropped:long>")
    def kept(texts: pa.Array, keys: pa.Array) -> pa.Array:
        out = []
        for text, repeated in zip(texts, keys, strict=True):
            whole, gone = text.as_py() or "", set(repeated.as_py() or ())
            lines = whole.split("\n")
            stay = [x for x in lines if line_key(x.encode(), min_chars) not in gone] if gone else lines
            out.append({"kept": "\n".join(stay) if gone else whole, "n_lines": len(lines), "n_dropped": len(lines) - len(stay)})
        return pa.array(out, result)

    return kept(text, dropped)


class CuckooFilter:
    """Set membership in 16 bits a key, with deletion: no false negatives, few false positives.

    A key's mark lies in one of two buckets of four slots. When both are full,
    entries move on to their other bucket; ``add`` reports when that fails.
    """

    def __init__(self, buckets: int, table: bytes | None = None):
        """``buckets`` is a power of two; ``table`` is what ``dump`` gave."""
        self._table = np.zeros((buckets, SLOTS), np.uint16) if table is None else np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """The smallest filter that takes all keys, an (n, 2) array of 64-bit halves."""
        buckets = FIRST_BUCKETS
        while not (made := cls(buckets)).add(keys):
            buckets *= 2
        return made

    def dump(self) -> bytes:
        return self._table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys[:, 1] % np.uint64(65_535) + np.uint64(1)).astype(np.int64)
        first = (keys[:, 0] % np.uint64(len(self._table))).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995) % len(self._table)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be present."""
        mark, one, two = self._places(keys)
        return ((self._table[one] == mark[:, None]) | (self._table[two] == mark[:, None])).any(axis=1)

    def _put(self, mark: int, one: int, two: int) -> bool:
        bucket = one if (self._table[one] == 0).any() else two
        for kick in range(MAX_KICKS):
            free = np.nonzero(self._table[bucket] == 0)[0]
            if len(free):
                self._table[bucket, free[0]] = mark
                return True
            slot = kick % SLOTS
            self._table[bucket, slot], mark = mark, int(self._table[bucket, slot])
            bucket = self._other(bucket, mark)
        return False

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too small, after which it must be built anew."""
        if len(keys) > 0.9 * self._table.size:
            return False
        return all(self._put(*map(int, place)) for place in zip(*self._places(keys), strict=True))

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, one, two in zip(*self._places(keys), strict=True):
            bucket = one if (self._table[one] == mark).any() else two
            self._table[bucket, np.nonzero(self._table[bucket] == mark)[0][0]] = 0


def _halves(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)


def _shard(key: Column, n_shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """Which lines the documents of a corpus repeat. ``add`` and ``delete`` give a changed index.

    ``counts`` has ``key`` and ``n_docs``; ``filters`` has ``shard`` and ``cells``.
    Both are ordinary DataFrames that can be written and read back. ``n_shards`` must
    stay the same over an index's life.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int = 5
    min_chars: int = 40
    n_shards: int = 64

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 5, min_chars: int = 40, n_shards: int = 64) -> LineIndex:
        none = spark.range(0)
        return cls(
            none.select(F.lit(b"").alias("key"), F.lit(0).cast("long").alias("n_docs")),
            none.select(F.lit(0).alias("shard"), F.lit(b"").alias("cells")),
            min_docs, min_chars, n_shards,
        )

    def references(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """A row ``id``, ``key`` for each document and distinct long line in it."""
        return docs.select(F.col(id_col).alias("id"), F.explode(text_keys(F.col(text_col), self.min_chars)).alias("key"))

    def add(self, references: DataFrame) -> LineIndex:
        return self._changed(references, 1)

    def delete(self, references: DataFrame) -> LineIndex:
        """Take out documents that were added before."""
        return self._changed(references, -1)

    def _changed(self, references: DataFrame, sign: int) -> LineIndex:
        change = references.groupBy("key").agg((F.count(F.lit(1)) * sign).alias("change"))
        parts = self.counts.select("key", "n_docs", F.lit(0).cast("long").alias("change")).unionByName(
            change.select("key", F.lit(0).cast("long").alias("n_docs"), "change")
        )
        merged = parts.groupBy("key").agg(F.sum("n_docs").alias("old"), F.sum("change").alias("change"))
        counts = merged.select("key", (F.col("old") + F.col("change")).alias("n_docs"), "old").where("n_docs > 0 or old > 0")
        was, now = F.col("old") >= self.min_docs, F.col("n_docs") >= self.min_docs
        repeated = counts.where(was | now).select(_shard(F.col("key"), self.n_shards).alias("shard"), "key", was.alias("was"), now.alias("now"))

        def apply(filters: pa.Table, keys: pa.Table) -> pa.Table:
            if not len(keys):
                return filters
            entering, leaving = pc.and_not(keys["now"], keys["was"]), pc.and_not(keys["was"], keys["now"])
            fits = False
            if len(filters):
                cuckoo = CuckooFilter(0, filters["cells"][0].as_py())
                cuckoo.remove(_halves(keys.filter(leaving)["key"]))
                fits = cuckoo.add(_halves(keys.filter(entering)["key"]))
            if not fits:
                cuckoo = CuckooFilter.of(_halves(keys.filter(keys["now"])["key"]))
            return pa.table({"shard": keys["shard"].slice(0, 1), "cells": pa.array([cuckoo.dump()], pa.binary())})

        filters = self.filters.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(apply, "shard int, cells binary")
        return replace(self, counts=counts.where("n_docs > 0").select("key", "n_docs"), filters=filters)

    def may_repeat(self, references: DataFrame, rows_per_group: int = 500_000) -> DataFrame:
        """The references whose key passes its shard's filter: all repeated ones and very few others.

        A shard with many references, as a very common line makes, is split by document
        into groups of about ``rows_per_group`` rows, each probed against a copy of the filter.
        """
        sharded = references.withColumn("shard", _shard(F.col("key"), self.n_shards))
        sizes = {r["shard"]: r["count"] for r in sharded.groupBy("shard").count().collect()}  # n_shards rows at most
        splits = F.array(*(F.lit(max(1, math.ceil(sizes.get(i, 0) / rows_per_group))) for i in range(self.n_shards)))
        n_splits = splits[F.col("shard")]
        probes = sharded.withColumn("part", F.pmod(F.xxhash64("id"), n_splits).cast("int"))
        copies = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0), n_splits - 1)))

        def probe(filters: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.select(["id", "key"])
            if not len(filters) or not len(rows):
                return rows.slice(0, 0)
            return rows.filter(pa.array(CuckooFilter(0, filters["cells"][0].as_py()).contains(_halves(rows["key"]))))

        schema = references.select("id", "key").schema
        return copies.groupBy("shard", "part").cogroup(probes.groupBy("shard", "part")).applyInArrow(probe, schema)


def _deduplicated(docs: DataFrame, min_docs: int, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``doc``: the row as it was; ``cut``: its kept text, number of lines and of dropped lines."""
    ensure_checkpoint_dir(docs.sparkSession)
    references = LineIndex.empty(docs.sparkSession, min_docs, min_chars).references(docs, id_col, text_col).checkpoint()
    n_shards = max(64, references.count() // LINES_PER_SHARD)
    index = LineIndex.empty(docs.sparkSession, min_docs, min_chars, n_shards).add(references)
    candidates = index.may_repeat(references).checkpoint()
    keepers = candidates.groupBy("key").agg(F.max("id").alias("keeper"))
    repeated = keepers.join(index.counts.where(F.col("n_docs") >= min_docs), "key").select("key", "keeper")
    losing = spread_join(candidates, repeated, "key", spread_by="id").where(F.col("id") != F.col("keeper"))
    dropped = losing.groupBy("id").agg(F.collect_set("key").alias("gone"))
    joined = docs.select(F.struct("*").alias("doc")).join(dropped, F.col(f"doc.`{id_col}`") == F.col("id"), "left")
    return joined.select("doc", without_lines(F.col(f"doc.`{text_col}`"), F.col("gone"), min_chars).alias("cut"))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the same columns and rows, its texts free of repeated lines.

    A line whose key at least ``min_docs`` documents hold stays in the document with
    the largest id alone; there all its occurrences stay. Other lines stay in place.

    Defined results: a NULL or empty text is one empty line and becomes an empty text;
    a row with a NULL id counts as a document but loses no line; a row that repeats an
    id counts as a further document and loses the same lines; an empty table stays empty.
    """
    cut = _deduplicated(docs, min_docs, min_chars, id_col, text_col)
    return cut.select(*(F.col("cut.kept" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns))


def line_dedup_report(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What ``drop_repeated_lines`` does to each row: its id, ``n_lines`` before, ``n_dropped`` and the ``kept`` text."""
    cut = _deduplicated(docs, min_docs, min_chars, id_col, text_col)
    return cut.select(F.col(f"doc.`{id_col}`").alias(id_col), "cut.n_lines", "cut.n_dropped", "cut.kept")
