"""SimHash near-duplicates by an inverted index over the bytes of the fingerprints.

A fingerprint has 64 bits in 8 bytes. Two fingerprints that differ in at most k
bits differ in at most k bytes, so they share at least 8 - k bytes at equal
positions: the guaranteed minimum of the count filter. Posting lists of single
bytes would hold a 256th of all fingerprints each, and tallying their pairs would
grow with the square of the corpus. The index therefore keeps one posting list for
each set of 8 - k positions and the bytes there: two fingerprints meet in a list
exactly when their tally of shared positional bytes reaches the minimum.

Members of a list differ in k bytes at most, so a list has no more than 256**k
members. Inside it every link is verified by its bit distance, and a spanning
forest of the verified links is kept: as many links as members, with the same
components. Copies with equal fingerprints are one member throughout.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwash.llm.components import linked_components
from feedwash.session import ensure_checkpoint_dir, scratch_path

HASH_SEED = 42
BLOCK = 65_536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    shorter than one shingle has one shingle: all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *(np.cumsum([len(w) + 1 for w in words])).tolist()]
    size = min(shingle_words, len(words))
    spans = zip(starts, (end - 1 for end in starts[size:]), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number with the same bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.array([text_fingerprint(x.as_py(), shingle_words) for x in texts], np.uint64)
        return pa.array(out.view(np.int64))

    return simhash(text)


def position_masks(max_bits: int) -> list[int]:
    """For each set of 8 - max_bits byte positions, a signed mask that keeps the bytes there."""
    masks = []
    for dropped in combinations(range(8), max_bits):
        mask = sum(0xFF << 8 * i for i in range(8) if i not in dropped)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _flips(free_bits: int, max_bits: int) -> np.ndarray:
    """All non-empty changes of at most max_bits among the bits of a mask."""
    places = [1 << i for i in range(64) if free_bits >> i & 1]
    return np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(places, n)], np.uint64)


def spanning_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest member of its component) among one posting list's fingerprints.

    The components are those of the links of at most ``max_bits`` differing bits.
    """
    members = np.unique(members.astype(np.uint64))
    if len(members) <= 64:
        near = np.bitwise_count(members[:, None] ^ members[None, :]) <= max_bits
        a, b = np.nonzero(near)
    else:
        differing = int(np.bitwise_or.reduce(members ^ members[0]))
        found = []
        for flip in _flips(differing, max_bits):
            wanted = members ^ flip
            at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
            hit = np.nonzero(members[at] == wanted)[0]
            found.append((hit, at[hit]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    root = np.arange(len(members))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = np.nonzero(root != np.arange(len(members)))[0]
    return members[linked], members[root[linked]]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints (column ``fp``) whose components are exact."""
    masks = position_masks(max_bits)
    lists = F.array(*(F.struct(F.lit(i).alias("places"), F.col("fp").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(masks)))
    postings = fingerprints.select("fp", F.explode(lists).alias("list")).groupBy("list.places", "list.kept")
    met = postings.agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1)

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def verified(lists: pa.Array) -> pa.Array:
        out = []
        for members in lists:
            a, b = spanning_links(members.values.to_numpy().view(np.uint64), max_bits)
            out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return met.select(F.explode(verified("members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints of at most ``max_bits`` differing bits, the row's own included.

    Defined results: NULL and empty texts have fingerprint zero and link like any
    other; a row with a NULL id belongs to its component but never names it, so a
    component of such rows alone has a NULL ``component_id``; rows that repeat an id
    share their component; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    roots = linked_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(component, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component of near-duplicates: that with the smallest id.

    Defined results: exactly one row of a component stays, whatever its ids are. Rows
    with a NULL id count as larger than all others; among rows that share an id, one
    stays. Rows are told apart by a number that is written with them, to the session's
    shared scratch folder, before it is used, so a repeated task sees the same numbers.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "numbered-documents")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    doc_id = F.col("doc")[id_col]
    ranked = numbered.select(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row").alias("rank"), F.col("doc")[text_col].alias("text"))
    groups = near_duplicates(ranked, shingle_words, max_bits, id_col="rank", text_col="text")
    copies = groups.where(F.col("rank.row") != F.col("component_id.row")).select("rank.row")
    return numbered.join(copies, "row", "left_anti").select("doc.*")
