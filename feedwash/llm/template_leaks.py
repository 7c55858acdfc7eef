"""Benchmark decontamination by templates: finds benchmark passages, also re-parameterised ones.

Texts become templates: numbers and units turn into typed placeholders, other words are
taken in lower case without marks at their ends. Names (words that begin with a capital
and go on in lower case, common words aside) are matched in two forms: as placeholders,
which finds questions asked with other names, and as plain words, which finds copies in
upper or lower case.

1. A bit map of bounded size marks the windows of ``window`` template words that occur
   in the benchmark, in both forms; an item with fewer words is one window of its own
   length. Each document is read once; stretches of words whose windows are all marked
   are its runs. Few documents have any.
2. Equal runs of different documents are handled once. Their windows are
   hash-joined with the rarest windows of each item, just more than a leak may lack. So
   every leak is met, while a phrase that many items share joins nothing.
3. For each document and item that met, all runs of the document are compared with the item
   and slots are checked: along one alignment, equal values in the item must stand for
   equal values in the run. Windows that break this do not count.
4. A document leaks an item when its runs hold at least ``min_share`` of the item's
   windows.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwash.session import ensure_checkpoint_dir

EDGE_MARKS = ".,;:!?\"'()[]{}¿¡«»“”"
NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?")
UNITS = frozenset(
    "mm cm m km mg g kg t ml l s sec min h hr kb mb gb tb inch inches foot feet yard yards mile miles ounce ounces "
    "pound pounds gram grams kilogram kilograms meter meters metre metres kilometer kilometers liter liters litre "
    "litres second seconds minute minutes hour hours day days week weeks month months year years dollar dollars "
    "euro euros cent cents percent degree degrees".split()
)
#: Words that often begin a sentence, and so a capital does not make them names.
COMMON = frozenset(
    "a an the this that these those what which who whom whose when where why how if is are was were am be do does did has have had "
    "can could will would shall should may might must i you he she it we they my your his her its our their there here in on at "
    "of to for from by with without about after before between during under over and or but not no yes so as then than because "
    "while since although each every all both some any many much more most one two three four five six seven eight nine ten "
    "first second next last finally find calculate compute solve determine explain describe write given suppose consider let "
    "name list choose select complete answer question".split()
)
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 8, 16, 24  # above the flag bit, below every word's hash in practice
CAPITALISED = 1
STEP = np.uint64(0x9E3779B97F4A7C15)
MOST_FILTER_BITS = 26  # the bit map has two to this power at most; a fuller one lets more text through and loses none


def _word_code(word: str) -> int:
    """A word's hash or slot type; the lowest bit tells if it may be a name."""
    core = word.strip(EDGE_MARKS)
    lower = core.lower()
    if NUMBER.fullmatch(core):
        return NUMBER_SLOT
    if lower in UNITS:
        return UNIT_SLOT
    name = core[:1].isupper() and core[1:].islower() and lower not in COMMON
    return xxhash.xxh3_64_intdigest(lower) & ~1 | (CAPITALISED if name else 0)


class _Codes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        code = self[word] = _word_code(word)
        return code


def templates(words: list[str], codes: dict[str, int]) -> list[np.ndarray]:
    """One number per word, equal for equal words in lower case and for slots of one type: with names as slots, then as plain words."""
    found = np.array([codes[w] for w in words], np.uint64)
    names = found & np.uint64(CAPITALISED) == CAPITALISED
    if not names.any():
        return [found]
    return [np.where(names, np.uint64(NAME_SLOT), found), found & ~np.uint64(CAPITALISED)]


def window_hashes(codes: np.ndarray, window: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the windows that hold at least ``min_words`` words outside slots."""
    n = len(codes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, literal = np.full(n, window, np.uint64), np.zeros(n, np.int64)
    for i in range(window):
        total = total * STEP + codes[i : i + n]
        literal += codes[i : i + n] > NAME_SLOT
    at = np.nonzero(literal >= min_words)[0]
    mixed = total[at]
    return at, (mixed ^ mixed >> np.uint64(29)) * STEP


def _bits(hashes: np.ndarray, filter_bits: int) -> tuple[np.ndarray, np.ndarray]:
    keep = np.uint64((1 << filter_bits) - 1)
    return (hashes & keep).astype(np.int64), (hashes >> np.uint64(64 - filter_bits)).astype(np.int64)


def item_windows(forms: list[np.ndarray], window: int, min_words: int) -> tuple[int, list[int]]:
    """An item's window length, and the positions that count: those that other names leave recognisable, or else all."""
    length = min(window, max(len(forms[0]), 1))
    places = (window_hashes(form, length, min_words)[0].tolist() for form in forms)
    return length, next((x for x in places if x), [])


def matched_windows(run: str, item: str, window: int, min_words: int) -> list[int]:
    """Positions of the item's windows that the run repeats with consistent slots."""
    codes = _Codes()
    ours, theirs = run.split(), item.split()
    forms = templates(theirs, codes)
    length, counted = item_windows(forms, window, min_words)
    wanted, places = set(counted), defaultdict(set)
    for form in forms:
        for at, h in zip(*(x.tolist() for x in window_hashes(form, length, min_words)), strict=True):
            if at in wanted:
                places[h].add(at)
    aligned = defaultdict(set)
    for form in templates(ours, codes):
        for at, h in zip(*(x.tolist() for x in window_hashes(form, length, min_words)), strict=True):
            for place in places.get(h, ()):
                aligned[at - place].add(place)
    plain = lambda word: word.strip(EDGE_MARKS).lower()
    found = set()
    for shift, starts in aligned.items():
        values: dict[str, str] = {}
        for start in sorted(starts):
            slots = {}
            for i in range(start, start + length):
                if forms[0][i] <= NAME_SLOT:
                    name, value = plain(theirs[i]), plain(ours[i + shift])
                    if values.get(name, value) != value or slots.setdefault(name, value) != value:
                        break
            else:
                values |= slots
                found.add(start)
    return sorted(found)


def _item_shape(text: Column, window: int, min_words: int) -> Column:
    """The window length of an item and how many of its windows count."""

    @F.arrow_udf("array<int>")
    def shape(texts: pa.Array) -> pa.Array:
        codes = _Codes()
        found = (item_windows(templates((x.as_py() or "").split(), codes), window, min_words) for x in texts)
        return pa.array([[length, len(places)] for length, places in found], pa.list_(pa.int32()))

    return shape(text)


def _counted_windows(text: Column, window: int, min_words: int) -> Column:
    """The windows of an item that count: their positions with their hashes, one in each form."""

    @F.arrow_udf("array<struct<place: int, hash: long>>")
    def windows(texts: pa.Array) -> pa.Array:
        codes, out = _Codes(), []
        for x in texts:
            forms = templates((x.as_py() or "").split(), codes)
            length, counted = item_windows(forms, window, min_words)
            found = (zip(at.tolist(), h.view(np.int64).tolist(), strict=True) for at, h in (window_hashes(f, length, min_words) for f in forms))
            out.append([{"place": at, "hash": h} for part in found for at, h in part if at in set(counted)])
        return pa.array(out, pa.list_(pa.struct([("place", pa.int32()), ("hash", pa.int64())])))

    return windows(text)


def _rarest_windows(items: DataFrame, window: int, min_words: int, min_share: float) -> DataFrame:
    """Columns ``length``, ``hash`` and ``item``: so many of each item's windows that a leak cannot lack them all.

    Taken are those that the fewest items share.
    """
    found = items.select("item", "length", "n_windows", F.explode(_counted_windows(F.col("question"), window, min_words)).alias("w"))
    found = found.select("item", "length", "n_windows", "w.*")
    shared = found.groupBy("length", "hash").agg(F.count_distinct("item").alias("n_items"))
    places = found.join(shared, ["length", "hash"]).groupBy("item", "length", "n_windows", "place").agg(
        F.max("n_items").alias("n_items"), F.collect_set("hash").alias("hashes")
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n_items", "place"))
    may_lack = F.floor(F.col("n_windows") * (1 - min_share) + 1e-9)
    return places.withColumn("rank", rank).where(F.col("rank") <= may_lack + 1).select("item", "length", F.explode("hashes").alias("hash")).distinct()


def _window_hashes(text: Column, length: Column, min_words: int) -> Column:
    """The different hashes of a text's windows of one length, in both forms."""

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        codes, out = _Codes(), []
        for x, n in zip(texts, lengths, strict=True):
            found = [window_hashes(form, n.as_py(), min_words)[1] for form in templates((x.as_py() or "").split(), codes)]
            out.append(np.unique(np.concatenate(found)).view(np.int64).tolist())
        return pa.array(out, pa.list_(pa.int64()))

    return hashes(text, length)


def _filter_words(windows: DataFrame, filter_bits: int) -> bytes:
    """The benchmark's windows as a bit map, put together in 64-bit words by Spark."""
    low = F.col("hash").bitwiseAND(F.lit((1 << filter_bits) - 1))
    high = F.shiftrightunsigned("hash", 64 - filter_bits)
    bits = windows.select(F.explode(F.array(low, high)).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(1 << filter_bits - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").tobytes()


def _runs(text: Column, marked: bytes, lengths: list[int], min_words: int, filter_bits: int) -> Column:
    """The stretches of a text whose windows of one length are all marked: that length and the words in them."""

    @F.arrow_udf("array<struct<length: int, run: string>>")
    def runs(texts: pa.Array) -> pa.Array:
        codes, table, out = _Codes(), np.frombuffer(marked, bool), []
        for x in texts:
            words, found = (x.as_py() or "").split(), []
            forms = templates(words, codes)
            for length in lengths:
                hits = []
                for form in forms:
                    at, hashes = window_hashes(form, length, min_words)
                    low, high = _bits(hashes, filter_bits)
                    hits.append(at[table[low] & table[high]])
                places = np.unique(np.concatenate(hits))
                breaks = np.nonzero(np.diff(places) > 1)[0] + 1
                found += [{"length": length, "run": " ".join(words[part[0] : part[-1] + length])} for part in np.split(places, breaks) if len(part)]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("length", pa.int32()), ("run", pa.string())])))

    return runs(text)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 5,
    min_share: float = 0.8,
    min_words: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """A row (document id, item id, ``share`` of the item's windows found) for each leaked item.

    Defined results: NULL and empty texts leak nothing; benchmark items with fewer than
    ``min_words`` words besides numbers and units cannot be found; rows that repeat a document
    id count as one document; empty tables give no rows. Items are told apart by id, so
    rows that repeat an item id should hold one text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").alias("question")).dropDuplicates(["item"])
    shape = _item_shape(F.col("question"), window, min_words)
    items = items.withColumn("shape", shape).select("item", "question", F.col("shape")[0].alias("length"), F.col("shape")[1].alias("n_windows"))
    items = items.where("n_windows > 0").checkpoint()
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())  # at most ``window`` values
    windows = items.select("item", "length", F.explode(_window_hashes(F.col("question"), F.col("length"), min_words)).alias("hash"))
    filter_bits = min(MOST_FILTER_BITS, max(22, (8 * windows.count()).bit_length()))
    marked = _filter_words(windows, filter_bits)
    runs = docs.select(F.col(id_col).alias("doc"), F.explode(_runs(F.col(text_col), marked, lengths, min_words, filter_bits)).alias("found"))
    runs = runs.select("doc", "found.*").distinct().checkpoint()

    different = runs.select("length", "run").distinct()
    probes = different.select("length", "run", F.explode(_window_hashes(F.col("run"), F.col("length"), min_words)).alias("hash"))
    met = probes.join(_rarest_windows(items, window, min_words, min_share), ["length", "hash"]).select("length", "run", "item").distinct()
    pairs = runs.join(met, ["length", "run"]).select("doc", "length", "item").distinct()
    sharing = runs.join(pairs, ["doc", "length"]).select("length", "run", "item").distinct()

    @F.arrow_udf("array<int>")
    def consistent(run: pa.Array, item: pa.Array) -> pa.Array:
        found = [matched_windows(a.as_py(), b.as_py(), window, min_words) for a, b in zip(run, item, strict=True)]
        return pa.array(found, pa.list_(pa.int32()))

    checked = sharing.join(items, ["length", "item"]).select("length", "run", "item", "n_windows", consistent("run", "question").alias("places"))
    found = runs.join(checked.where(F.size("places") > 0), ["length", "run"]).groupBy("doc", "item").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("n_windows")).alias("share")
    )
    return found.where(F.col("share") >= min_share).select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "share")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; rows with a NULL id stay."""
    leaked = benchmark_leaks(docs, benchmark, id_col=id_col, **options).select(F.col(id_col).alias("leaked")).distinct()
    return docs.join(leaked, docs[id_col] == leaked["leaked"], "left_anti")
