"""Removal of long passages that occur twice anywhere, by an externally sorted suffix array.

All windows of ``length`` bytes are wanted that a corpus holds more than once. Sorting every
suffix would move each byte many times, so suffixes are sampled, sorted and induced:

* **Sample.** The window's bytes alone choose one place in it, its anchor. Equal windows choose
  equal places, so only suffixes with the same anchor can share a window, and anchors seen
  once need no sorting. Consecutive windows mostly share their anchor and form one suffix
  tuple: the bytes before the anchor, the bytes from it on, and where that is.
* **Sort.** Spark sorts the tuples of each anchor by the bytes from the anchor on. Its sorter
  merges sorted runs from disk like a priority queue, so a shard may be far larger than memory.
  Neighbours give the lengths of their common prefixes.
* **Induce.** The order of the suffixes that start one byte earlier follows from that byte and
  the order at hand, and so do their common prefixes. Repeating this goes through all
  suffixes of the tuples without comparing text again. A window is repeated if it is no longer
  than the common prefix with a neighbour.

An anchor inside a passage that very many texts share may have more tuples than one task should
hold. Its tuples are cut into narrower ones with fewer windows and longer anchors, again if
need be, down to single windows, where equal ones are one tuple.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwash.llm.bit_filter import bit_filter, may_hold
from feedwash.llm.spread_join import spread_join
from feedwash.session import ensure_checkpoint_dir, scratch_path

PIECE = 1 << 20  # windows looked at in one go
PLACE_BITS = np.uint64((1 << 22) - 1)
FACTOR = 0x9E3779B97F4A7C15
CHUNK_BYTES = 12_000_000
CHUNK_TUPLES = 20_000
TUPLES = "anchor long, tuple binary, before binary, after binary, copies long, places array<struct<text:binary,start:long>>"


@cache
def _powers(factor: int) -> np.ndarray:
    powers = np.full(1 << 22, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def anchored_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that share an anchor: first and last window, anchor and the anchor's hash."""
    width = max(1, length // 6)
    span = length - width + 1
    for begin in range(0, len(text) - length + 1, PIECE):
        part = np.frombuffer(text, np.uint8)[begin : begin + PIECE + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _powers(FACTOR)[: len(part)], out=sums[1:])
        hashes = (sums[width:] - sums[:-width]) * _powers(pow(FACTOR, -1, 1 << 64))[: len(part) - width + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # the smallest hash of each window, the first of equal ones: blockwise minima from both sides
        marked = np.append(hashes & ~PLACE_BITS | np.arange(len(hashes), dtype=np.uint64), np.full(-len(hashes) % span, ~np.uint64(0)))
        blocks = marked.reshape(-1, span)
        to_right = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        to_left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        windows = len(hashes) - span + 1
        anchor = (np.minimum(to_left[:windows], to_right[span - 1 : len(hashes)]) & PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], windows) - 1
        yield first + begin, last + begin, anchor[first] + begin, hashes[anchor[first]]


def anchor_hashes(text: Column, length: int) -> Column:
    """The hashes of all anchors of a text."""

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [[run[3].view(np.int64) for run in anchored_runs(x.as_py() or b"", length)] for x in texts]
        return pa.array([np.concatenate(x) if x else [] for x in found], pa.list_(pa.int64()))

    return hashes(text.cast("binary"))


def suffix_tuples(texts: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """The suffix tuples of all anchors that may be among the ``repeated`` hashes, as ``TUPLES``.

    A tuple's windows start from its first byte on. Equal tuples of a task's chunk of texts are
    one row that counts them, with their places in different texts.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(bit_filter(repeated))
    schema = pa.schema([("anchor", pa.int64()), ("tuple", pa.binary()), ("before", pa.binary()), ("after", pa.binary()), ("copies", pa.int64()),
                        ("places", pa.list_(pa.struct([("text", pa.binary()), ("start", pa.int64())])))])

    def tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, dict] = {}
        seen: set[bytes] = set()
        size = 0
        for batch in batches:
            for item in batch["text"]:
                text = item.as_py()
                key = hashlib.md5(text).digest()
                new = key not in seen
                seen.add(key)
                for first, last, anchor, hashes in anchored_runs(text, length):
                    keep = may_hold(wanted.value, hashes)
                    rows = zip(first[keep].tolist(), last[keep].tolist(), anchor[keep].tolist(), hashes[keep].view(np.int64).tolist(), strict=True)
                    for a, b, p, value in rows:
                        _add(held, value, text[a:p], text[p : b + length], 1, [{"text": key, "start": a}] if new else [])
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(list(held.values()), schema)
                    held, seen, size = {}, set(), 0
        yield pa.RecordBatch.from_pylist(list(held.values()), schema)

    return texts.mapInArrow(tuples, TUPLES)


def _add(held: dict[bytes, dict], anchor: int, before: bytes, after: bytes, copies: int, places: list[dict]) -> None:
    name = xxhash.xxh3_128_digest(before + after, len(before))
    if name in held:
        held[name]["copies"] += copies
        held[name]["places"] += places
    else:
        held[name] = {"anchor": anchor, "tuple": name, "before": before, "after": after, "copies": copies, "places": places}


def narrowed(tuples: DataFrame, length: int, width: int) -> DataFrame:
    """The same windows in tuples of ``width`` windows at most, whose anchor is all that these windows share."""

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, dict] = {}
            for row in batch.to_pylist():
                text, anchor = row["before"] + row["after"], len(row["before"])
                for early in range(length - len(row["after"]) - (length - len(row["after"])) % width, anchor + 1, width):
                    # windows that start ``early`` to ``early + width - 1`` bytes before the anchor
                    first, last = max(0, anchor - early - width + 1), min(len(text) - length, anchor - early)
                    core = text[anchor - early : anchor - early + length - width + 1]
                    places = [{"text": p["text"], "start": p["start"] + first} for p in row["places"]]
                    value = xxhash.xxh3_64_intdigest(core, width) - (1 << 63)
                    _add(held, value, text[first : anchor - early], text[anchor - early : last + length], row["copies"], places)
            yield pa.RecordBatch.from_pylist(list(held.values()), batch.schema)

    return tuples.mapInArrow(narrow, TUPLES)


def _padded(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    width = max(1, sizes.max(initial=0))
    return np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width), sizes


def repeated_windows(anchors: np.ndarray, before: list[bytes], after: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """Which windows occur twice: entry (i, e) is for the one that starts e bytes before the anchor of tuple i.

    The tuples are different, and sorted by anchor and then by ``after``.
    """
    right, right_size = _padded(after)
    left, left_size = _padded([x[::-1] for x in before])
    found = np.zeros((len(anchors), left.shape[1] + 1), bool)
    early = np.arange(found.shape[1])
    found |= (copies > 1)[:, None] & (early <= left_size[:, None]) & (early >= length - right_size[:, None])

    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), right.shape[1])
    common = np.minimum(common, np.minimum(right_size[1:], right_size[:-1])) * (anchors[1:] == anchors[:-1])
    # tuples in the order of their suffixes, the set in which each competes, and the common prefix with the one before
    order, groups, common = np.arange(len(anchors)), np.cumsum(np.diff(anchors, prepend=anchors[:1]) != 0), np.append([0], common)
    for e in early:
        nearest = np.maximum(common, np.append(common[1:], 0))
        found[order[nearest + e >= length], e] = True
        going = np.flatnonzero((left_size[order] > e) & (nearest + left_size[order] >= length))
        if not len(going):
            break
        keys = groups[going] * 256 + left[order[going], e]
        sorting = np.argsort(keys, kind="stable")
        keys, going = keys[sorting], going[sorting]
        same = np.append([False], keys[1:] == keys[:-1])
        earlier = np.append([0], going[:-1])
        # the common prefix with the new neighbour is the least of those in between
        bounds = np.stack([np.where(same, earlier + 1, going), going + 1], axis=1).reshape(-1)
        least = np.minimum.reduceat(np.append(common, 0), bounds)[::2]
        order, groups, common = order[going], np.cumsum(~same), least * same
    return found


def _sort_and_induce(tuples: DataFrame, contested: DataFrame, length: int) -> DataFrame:
    """For each tuple with repeated windows their runs, as first and last start within the tuple.

    Only ``contested`` anchors, which have different tuples, are sorted.
    """
    wanted = tuples.sparkSession.sparkContext.broadcast(bit_filter(contested))

    @F.arrow_udf("boolean")
    def is_contested(anchors: pa.Array) -> pa.Array:
        return pa.array(may_hold(wanted.value, anchors.to_numpy().view(np.uint64)))

    shards = tuples.where(is_contested("anchor")).select("anchor", "tuple", "before", "after", "copies")
    shards = shards.repartition("anchor").sortWithinPartitions("anchor", "after", "tuple")
    run = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def verdicts(rows: list[tuple]) -> pa.RecordBatch:
        anchors, names, before, after, copies = zip(*rows, strict=True)
        found = repeated_windows(np.array(anchors), list(before), list(after), np.array(copies), length)
        apart = np.concatenate([[True], np.diff(anchors) != 0, [True]])
        found[apart[1:] & apart[:-1]] = False  # the only tuple of its anchor was let through by chance
        edges = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
        (row, from_early), (_, to_early) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        size = np.fromiter(map(len, before), np.int64, len(before))[row]
        runs = pa.StructArray.from_arrays([pa.array(size - to_early + 1), pa.array(size - from_early)], ["first", "last"])
        offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
        out = pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), runs).cast(run)], ["tuple", "runs"])
        return out.filter(pa.array(np.diff(offsets) > 0))

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and rows[-1][1] == row[1]:
                    rows[-1] = (*row[:4], rows[-1][4] + row[4])
                    continue
                if len(rows) >= CHUNK_TUPLES and rows[-1][0] != row[0]:
                    yield verdicts(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield verdicts(rows)

    return shards.mapInArrow(induce, "tuple binary, runs array<struct<first:long,last:long>>")


def _by_anchor(tuples: DataFrame) -> DataFrame:
    """For each anchor the least and the greatest of its tuples' names, which are equal if it has one tuple only."""
    size = F.length("before") + F.length("after")
    return tuples.groupBy("anchor").agg(
        F.min("tuple").alias("least"), F.max("tuple").alias("greatest"), F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"), F.max(size).alias("size")
    ).checkpoint()


def repeated_starts(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Where repeated windows start: runs ``first`` to ``last`` in each text, which ``key`` names by its digest."""
    spark = texts.sparkSession

    def written(tuples: DataFrame) -> DataFrame:
        folder = scratch_path(spark, "suffix-tuples")
        tuples.write.option("compression", "zstd").parquet(folder)
        return spark.read.parquet(folder)

    anchors = texts.select(F.explode(anchor_hashes(F.col("text"), length)).alias("anchor"))
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    tuples = written(suffix_tuples(texts, repeated, length))
    groups = _by_anchor(tuples)
    for width in (max(1, length // 12), 1):
        crowded = groups.where((F.col("n") > crowd) & (F.col("least") != F.col("greatest"))).select("anchor")
        if crowded.isEmpty():
            break
        narrow = written(narrowed(tuples.join(crowded, "anchor").select(tuples.columns), length, width))
        tuples = tuples.join(crowded, "anchor", "left_anti").select(tuples.columns).unionByName(narrow)
        groups = _by_anchor(tuples)

    sorted_runs = _sort_and_induce(tuples, groups.where("least <> greatest").select("anchor"), length)
    every_window = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("size") - length).cast("long").alias("last")))
    runs = groups.where("least = greatest and copies > 1").select(F.col("least").alias("tuple"), every_window.alias("runs")).unionByName(sorted_runs)
    places = tuples.select("tuple", F.explode("places").alias("place")).select("tuple", "place.text", "place.start")
    found = spread_join(places, runs, "tuple", spread_by="text").select(F.col("text").alias("key"), "start", F.explode("runs").alias("run"))
    return found.select("key", (F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.last")).alias("last"))


def without_runs(text: Column, runs: Column, length: int) -> Column:
    """Struct of ``kept`` (the text's bytes outside all windows that start in ``runs``), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    result = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    @F.arrow_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, starts in zip(texts, found, strict=True):
            whole = text.as_py() or b""
            parts, at, spans = [], 0, 0
            for run in sorted((r["first"], r["last"]) for r in starts.as_py() or ()):
                if run[0] > at or not spans:
                    parts.append(whole[at : run[0]])
                    spans += 1
                at = max(at, run[1] + length)
            rest = b"".join([*parts, whole[at:]])
            out.append({"kept": rest, "n_bytes": len(whole), "n_removed": len(whole) - len(rest), "n_spans": spans})
        return pa.array(out, result)

    return kept(text.cast("binary"), runs)


def drop_repeated_passages(docs: DataFrame, length: int = 200, crowd: int = 100_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and its text without every byte that lies in a repeated passage.

    A passage is a string of ``length`` bytes that starts at two places or more, of the same
    text or of others; they may overlap, and all are judged on the texts as given. Columns:
    the id, ``kept`` (bytes: a cut may go through a character), ``n_bytes`` before,
    ``n_removed`` and ``n_spans`` (removed runs). An anchor with more than ``crowd`` different
    suffix tuples is split.

    Defined results: a NULL text is empty; texts shorter than ``length`` stay whole; rows that
    repeat a text repeat all its passages, whatever their ids; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("binary").alias("text")).where(F.length("text") >= length)
    runs = repeated_starts(texts, length, crowd).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn("key", F.unhex(F.md5("text")))
    cut = spread_join(rows, runs, "key", spread_by="id", how="left").select("id", without_runs(F.col("text"), F.col("runs"), length).alias("cut"))
    return cut.select(F.col("id").alias(id_col), "cut.*")
