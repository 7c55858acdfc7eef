"""Phrase collocations against a brute-force version, on texts made up for the tests."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from feedwash.llm.collocations import collocations

DOCS = "doc_id long, text string, lang string"


def expected(rows, min_count, top, max_words=4):
    found, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                found[lang or "und"].update(zip(*(words[i:] for i in range(size)), strict=False))
    out = []
    for lang, counts in found.items():
        frequent = {p: n for p, n in counts.items() if len(p) > 1 and n >= min_count}
        inside = {
            p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * n >= 80 * counts[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(counts[p[:k]], counts[p[k:]], k) for k in range(1, len(p))]
                score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(3)
    phrases = ["New York", "of the", "as Well as", "in the\tlong run", "é è", "x\x0by", "so. So", "a a a a a"]
    texts = [" ".join(rng.choice([*phrases, *"abcdef"]) + rng.choice(["", "", ",", " "]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \t\n", "..,", "word", *["the same text twice"] * 7, "y " * 30_000, "z" * 50_000]
    rows = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in ("prefix", "next", "n", "phrase", "stripe")})
    got = collocations(docs.repartition(5), min_count=5, top=20)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 5, 20)


def test_empty_tables_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], DOCS)).isEmpty()
    assert collocations(spark.createDataFrame([(1, None, None)], DOCS)).isEmpty()
