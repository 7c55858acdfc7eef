"""Removal of repeated passages against a brute-force version, on texts made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from feedwash.llm.repeated_passages import PIECE, anchored_runs, drop_repeated_passages

DOCS = "doc_id long, text string"


def expected(texts, length):
    starts = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        yield bytes(c for c, g in zip(text, gone, strict=True) if not g), len(text), sum(gone), spans


@pytest.mark.parametrize(("length", "crowd"), [(12, 100_000), (30, 100_000), (30, 2), (24, 1)])
def test_repeated_passages_match_brute_force(spark, length, crowd):
    """Also where anchors count as crowded, so that their tuples are split down to single windows."""
    rng = random.Random(length + crowd)
    shared = ["".join(rng.choices("ab \n", k=rng.randint(5, 90))) for _ in range(12)]

    def text():
        own = ("".join(rng.choices("abcde\0é", k=rng.randint(1, 50))) for _ in range(8))
        return "".join(rng.choice([rng.choice(shared), part]) for part in own)

    texts = [*(text() for _ in range(70)), "a" * 300, "", "x", None, "ab" * 90, "a" * 300 + "b", "a" * 300]
    docs = spark.createDataFrame([(i if i % 9 else None, t) for i, t in enumerate(texts)], DOCS)
    docs = docs.withColumns({c: F.lit("x") for c in ("id", "key", "anchor", "runs", "cut", "n_bytes")})
    got = drop_repeated_passages(docs.repartition(3), length, crowd).collect()
    rows = [(i if i % 9 else None, *x) for i, x in enumerate(expected([(t or "").encode() for t in texts], length))]
    assert collections.Counter((r["doc_id"], bytes(r["kept"]), *r[2:]) for r in got) == collections.Counter(rows)


def test_windows_of_very_long_texts_have_one_anchor_each():
    text = random.Random(1).randbytes(PIECE + 5_000)
    seen = 0
    for first, last, anchor, _ in anchored_runs(text, 200):
        assert first[0] == seen and (first[1:] == last[:-1] + 1).all()
        assert (anchor >= last).all() and (anchor < first + 200).all()
        seen = last[-1] + 1
    assert seen == len(text) - 199


def test_texts_without_repeats_stay_whole(spark):
    assert drop_repeated_passages(spark.createDataFrame([], DOCS)).isEmpty()
    [row] = drop_repeated_passages(spark.createDataFrame([(1, "short")], DOCS)).collect()
    assert tuple(row) == (1, b"short", 5, 0, 0)
