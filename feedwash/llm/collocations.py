"""Phrase collocations by stripes: each prefix keys a counter of the words that follow it.

Every task cuts its texts into words and fills one stripe, an associative counter of next
words, for each prefix it meets; the empty prefix counts single words. Stripes are merged
element by element. One table of merged stripes gives all that the scores need: the counts
of phrases (an entry each), of words (the entries of the empty prefix) and the most frequent
extension of a phrase (the largest entry that continues it to either side).

A phrase that occurs ``min_count`` times has only pairs of neighbours that do, so two passes
over the texts are enough. The first fills the stripes of no word and of one word. The
second fills those of two words and more, only where all pairs of neighbours may be
frequent. It asks a bit map of the frequent pairs, whose size is bounded: a map that is too
full lets more phrases be counted, and changes no count.

Merging spreads over prefix and next word together, so that the long stripe of a frequent
word is merged by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwash.llm.bit_filter import bit_filter, may_hold
from feedwash.session import ensure_checkpoint_dir

PIECE_ENDS = b".,;:!?\n\v\f\r"
TO_WORD_BYTES = bytes(10 if b in PIECE_ENDS else 32 if b == 9 else b for b in bytes(range(256)).lower())
CHUNK_BYTES = 12_000_000
STRIPES = "lang string, prefix string, stripe map<string,bigint>"


class Words:
    """The words of some texts in order: ``values`` are the distinct words, ``ids`` says which stands where.

    ``follows[i]`` tells whether word i + 1 comes after word i in the same piece of text.
    """

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b"\n".join(texts).translate(TO_WORD_BYTES), np.uint8)
        ends_piece = joined == 10
        in_word = ~(ends_piece | (joined == 32))
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(joined[in_word]))
        encoded = words.dictionary_encode()
        self.values, self.ids = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        piece = np.cumsum(ends_piece, dtype=np.int32)[starts]
        self.follows = piece[1:] == piece[:-1]


def pair_hashes(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of word pairs from the hashes of their words."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + np.uint64(xxhash.xxh3_64_intdigest(lang))) ^ second
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def stripes_of(lang: str, words: Words, prefix_words: int, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stripes of the prefixes of ``prefix_words`` words that begin at ``starts``."""
    if not len(starts):
        return
    size = len(words.values)
    first_at, prefix = np.zeros(1, np.int64), np.zeros(len(starts), np.int64)
    for k in range(prefix_words):
        _, first_at, prefix = np.unique(prefix * size + words.ids[starts + k], return_index=True, return_inverse=True)
    entries, counts = np.unique(prefix * size + words.ids[starts + prefix_words], return_counts=True)
    keys, next_word = np.divmod(entries, size)
    texts = [words.values.take(pa.array(words.ids[starts[first_at] + k])) for k in range(prefix_words)]
    prefixes = pc.binary_join_element_wise(*texts, " ") if texts else pa.array([""])
    offsets = np.searchsorted(keys, np.arange(len(prefixes) + 1)).astype(np.int32)
    stripes = pa.MapArray.from_arrays(pa.array(offsets), words.values.take(pa.array(next_word)), pa.array(counts))
    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(prefixes)), prefixes, stripes], ["lang", "prefix", "stripe"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts by language, in lists of about ``CHUNK_BYTES``."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            held.setdefault(lang, []).append(text.as_py())
            size += len(held[lang][-1])
            if size >= CHUNK_BYTES:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _merged(stripes: DataFrame) -> DataFrame:
    """Stripes merged element by element: a row for each prefix and next word, with its count ``n``."""
    entries = stripes.select("lang", "prefix", F.explode("stripe").alias("next", "n"))
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))


def _hashes_of(pairs: DataFrame) -> DataFrame:
    """The hash of each row's ``prefix`` and ``next`` word."""

    @F.arrow_udf("long")
    def pair_hash(lang: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        one, two, langs = word_hashes(first), word_hashes(second), np.array(lang.to_pylist(), object)
        out = np.zeros(len(langs), np.uint64)
        for value in set(langs):
            at = langs == value
            out[at] = pair_hashes(value, one[at], two[at])
        return pa.array(out.view(np.int64))

    return pairs.select(pair_hash("lang", "prefix", "next").alias("hash"))


def phrase_counts(docs: DataFrame, min_count: int, max_words: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to ``max_words`` words that occur ``min_count`` times or more, and of all words.

    The first table has ``lang``, ``phrase``, ``words`` and ``n``, the second ``lang`` and ``n``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).where("length(text) > 0")

    def short_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunks(batches):
            words = Words(chunk)
            yield from stripes_of(lang, words, 0, np.arange(len(words.ids)))
            yield from stripes_of(lang, words, 1, np.flatnonzero(words.follows))

    merged = _merged(texts.mapInArrow(short_prefixes, STRIPES))
    short = merged.where((F.col("n") >= min_count) | (F.col("prefix") == "")).checkpoint()
    totals = short.where("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = spark.sparkContext.broadcast(bit_filter(_hashes_of(short.where("prefix <> ''"))))

    def long_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for lang, chunk in _chunks(batches):
            words = Words(chunk)
            hashes = word_hashes(words.values)[words.ids]
            linked = words.follows & may_hold(bits, pair_hashes(lang, hashes[:-1], hashes[1:]))
            whole = linked
            for prefix_words in range(2, max_words):
                whole = whole[:-1] & linked[prefix_words - 1 :]
                yield from stripes_of(lang, words, prefix_words, np.flatnonzero(whole))

    long = _merged(texts.mapInArrow(long_prefixes, STRIPES)).where(F.col("n") >= min_count)
    entries = short.where(F.col("n") >= min_count).unionByName(long)
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")
    counts = entries.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "n").checkpoint()
    return counts, totals


def collocations(
    docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs, with A-Z in lower case. A phrase of 2 to ``max_words`` words found
    ``a`` times is cut into two parts found ``l`` and ``r`` times; its score is
    ``floor(2000000 * a / (l + r))`` at the cut that gives the least (the first of equal
    ones). A phrase is left out if a longer one that holds it is found at least 80% as
    often. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``.

    Defined results: a NULL language counts as ``und``; NULL and empty texts hold no words;
    rows that repeat a text count each time; an empty table gives no rows. Equal scores are
    ranked by ``a`` and then by the phrase in byte order.
    """
    counts, totals = phrase_counts(docs, min_count, max_words, lang_col, text_col)
    words = F.split("phrase", " ")
    part_of = F.array(F.slice(words, F.lit(1), F.col("words") - 1), F.slice(words, F.lit(2), F.col("words") - 1))
    extended = counts.where("words > 2").select("lang", F.explode(part_of).alias("part"), "n")
    extended = extended.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    candidates = counts.where("words > 1").join(extended, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * n")

    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    first, rest = F.slice(words, F.lit(1), F.col("cut")), F.slice(words, F.col("cut") + 1, F.col("words") - F.col("cut"))
    cuts = cuts.withColumns({"first": F.array_join(first, " "), "rest": F.array_join(rest, " ")})
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as bigint)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    least = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    best = least.select("lang", "phrase", "a", "best.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
