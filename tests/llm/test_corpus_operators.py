"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts, pages, urls and labels are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from feedwash.llm import (
    compression_quality,
    line_dedup,
    outlier_rules,
    page_text,
    simhash,
    slot_table,
    template_leaks,
    toxicity,
    tree_bpe,
    url_rules,
)

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "zan", "por", "vel") for b in ("na", "sto", "ri", "del", "mu", "ship", "ga", "ten")]
ODD_TEXTS = [None, "", " \t\n", "word", "\n\n\n", "é è \x0b x", "same text", "same text", "y " * 30_000]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def documents(spark, texts, **more):
    """Documents with columns whose names clash with what the operators use inside."""
    rows = [(i, t, None if i % 5 == 4 else "en", "s") for i, t in enumerate(texts)]
    clashing = ("id", "key", "score", "fp", "run", "item", "doc", "cut", "gone", "share", "host", "d2")
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in clashing})


# ---------------------------------------------------------------- outlier rules


def test_text_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a b c a b c a", "a b a b a b", "# x\n# x\n|", *(" ".join(rng.choices("abcd", k=rng.randint(1, 40))) for _ in range(60))]
    got = outlier_rules.judge_texts(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in outlier_rules.COUNTS) == expected
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert row["kept"] != row["base_failed"]  # too few comparable texts for an estimate


def test_outliers_are_rejected_and_others_kept(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(150)] + [prose(rng, 100).replace(" ", " %%% ### ") for _ in range(20)]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    kept = {r["doc_id"] for r in outlier_rules.judge_texts(docs).where("kept").collect()}
    assert kept == set(range(150))


def test_texts_of_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(150)] + [prose(rng, 100).replace(" ", "%%%## ") for _ in range(10)]
    rows = [(i, t, "en" if i % 5 else f"rare {i}", f"s{i % 40}") for i, t in enumerate(texts)]
    judged = outlier_rules.judge_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(150))
    assert not any(r["base_failed"] or r["distance"] is None for r in judged)


def test_copies_do_not_make_other_texts_outliers(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(100)] + [prose(rng, 200)] * 440 + [prose(rng, 100).replace(" ", "%%%## ") for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)
    assert {r["doc_id"] for r in outlier_rules.judge_texts(docs).where("kept").collect()} == set(range(540))


# ---------------------------------------------------------------- url rules


def test_url_rules(spark):
    rules = [("b.com", "/x/", "block"), ("a.b.com", "/x/y", "allow"), ("b.com", "/x/y/z", "block"), ("c.org", "", "block"), (None, "/", "block"), ("c.org", None, "allow")]
    urls = {
        "http://B.com/x/": "b.com/x/",
        "http://a.b.com/x/yes?q=/": "a.b.com/x/y",
        "http://a.b.com/x/y/z": "a.b.com/x/y",
        "http://t.b.com/x/y/z/1#f": "b.com/x/y/z",
        "http://b.com/x": None,
        "http://xb.com/x/": None,
        "http://www.c.org": "c.org",
        "c.org/": None,
        None: None,
        "": None,
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = [r["rule"] for r in url_rules.judge_urls(pages, known).orderBy("page_id").collect()]
    assert got == [*urls.values()] * 2
    assert url_rules.judge_urls(pages, known.limit(0)).where("verdict = 'allow'").count() == 2 * len(urls)


# ---------------------------------------------------------------- slot table


def test_slots_are_shared_evenly_and_move_little(spark):
    before = slot_table.fill_table([f"s{i}" for i in range(10)], 10_007)
    after = slot_table.fill_table([f"s{i}" for i in range(9)], 10_007)
    sizes = collections.Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(1 for a, b in zip(before, after, strict=True) if a != 9 and a != b)
    assert moved < 0.15 * 10_007
    docs = documents(spark, ODD_TEXTS)
    placed = slot_table.place_rows(docs.union(docs), ["a", "b", "c"])
    assert placed.count() == 2 * len(ODD_TEXTS)
    assert placed.select("doc_id", "shard").distinct().count() == len(ODD_TEXTS)
    with pytest.raises(ValueError):
        slot_table.fill_table(["a"], 10)


# ---------------------------------------------------------------- line dedup


def test_lines_match_brute_force(spark):
    rng = random.Random(3)
    common = [prose(rng, 12) for _ in range(6)]
    texts = ["\n".join(rng.choice([*common, prose(rng, 12), "short", " " + common[0].upper() + "\t"]) for _ in range(rng.randint(1, 6))) for _ in range(80)]
    texts = [*ODD_TEXTS, *texts]
    holders = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[line.strip().lower()].add(i)
    drop = {k for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    expected = ["\n".join(x for x in (t or "").split("\n") if (k := x.strip().lower()) not in drop or max(holders[k]) == i) for i, t in enumerate(texts)]
    docs = documents(spark, texts)
    cleaned = line_dedup.drop_repeated_lines(docs).orderBy("doc_id")
    assert cleaned.columns == docs.columns
    assert [r["text"] for r in cleaned.collect()] == expected
    assert drop


def test_deleting_documents_restores_the_index(spark):
    rng = random.Random(4)
    line = prose(rng, 12)
    old = documents(spark, [f"{line}\n{prose(rng, 12)}" for _ in range(6)])
    new = documents(spark, [line, prose(rng, 12), *[prose(random.Random(5), 12)] * 7])
    base = line_dedup.LineIndex.empty(spark)
    one = base.add(base.references(old))
    grown = one.add(one.references(new))
    restored = grown.delete(grown.references(new))

    def counts(index):
        return {bytes(r["key"]): r["n_docs"] for r in index.counts.collect()}

    def passing(index):
        return {bytes(r["key"]) for r in index.may_repeat(index.references(old.union(new))).collect()}

    assert counts(restored) == counts(one) != counts(grown)
    assert passing(restored) == passing(one) < passing(grown)


def test_cuckoo_filter_has_no_false_negatives():
    keys = np.random.default_rng(0).integers(0, 2**63, (6000, 2), dtype=np.uint64)
    cuckoo = line_dedup.CuckooFilter.of(keys[:5000])
    assert cuckoo.contains(keys[:5000]).all()
    assert cuckoo.contains(keys[5000:]).mean() < 0.01
    cuckoo.remove(keys[:2500])
    assert cuckoo.contains(keys[2500:5000]).all()
    assert cuckoo.contains(keys[:2500]).mean() < 0.01


# ---------------------------------------------------------------- classifiers


def labelled(spark, marked_by, unmarked_by):
    rng = random.Random(6)
    texts = [marked_by(rng) if i % 3 == 0 else unmarked_by(rng) for i in range(900)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5000, 0)], "doc_id long, label int")
    return docs, labels


def test_toxicity_on_held_out_texts(spark):
    insults = ["blorfhead", "snizzle", "grubling"]

    def toxic(rng):
        words = prose(rng, 60).split()
        words[rng.randint(0, 59)] = rng.choice(insults) + rng.choice(["", "s", "ish", "!"])
        return " ".join(words)

    docs, labels = labelled(spark, toxic, lambda rng: prose(rng, 60))
    model = toxicity.learn_toxicity(docs, labels, label_col="label")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(got[i] == int(i % 3 == 0) for i in range(600, 900)) >= 297
    assert not any(got[i] for i in range(900, 900 + len(ODD_TEXTS)))
    none = toxicity.learn_toxicity(docs, labels.limit(0), label_col="label")
    assert toxicity.score_toxicity(docs, none).where("score > 0.001").isEmpty()


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda rng: prose(rng, 120), lambda rng: prose(rng, 120).replace(" ", " | "))
    model = compression_quality.learn_compression_model(docs, labels, label_col="label")
    got = {r["doc_id"]: r for r in compression_quality.score_quality(docs, model).collect()}
    assert sum(got[i]["predicted"] == int(i % 3 == 0) for i in range(600, 900)) >= 290
    assert all(0 <= r["score"] <= 1 for r in got.values())
    none = compression_quality.learn_compression_model(docs, labels.limit(0), label_col="label")
    assert {r["score"] for r in compression_quality.score_quality(docs, none).collect()} == {0.5}


# ---------------------------------------------------------------- page text


def test_page_text(spark):
    shared = "one two three four five six seven eight nine ten"
    pages = {
        "<body><nav><a>Menu</a></nav><article><header><h1>T&eacute;st</h1></header><p>A  b<br>c</p><p>1 &lt; 2</article><footer>f</footer>": "Tést\nA b c\n1 < 2",
        f"<div id='content'><p>{shared} only here</p><p>Unique words</p></div><div class='cookie-notice'>n</div>": "only here\nUnique words",
        f"<div><p>{shared}</p><p>Other</p><form>x</form><section class='comments'>c</section></div>": "Other",
        f"<article>{shared}<script>var a = '<p>';</script></article>": shared,
        "<article><p>cut off he": "cut off he",
        "": "",
        None: "",
    }
    rows = [(i, "http://h.com/", h, "x") for i, h in enumerate(pages)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == list(pages.values())


# ---------------------------------------------------------------- byte-level BPE


def test_page_text_keeps_prose_with_telling_class_names_and_copied_pages(spark):
    story = "<p class='social'>Neighbours met in the square.</p><p class='share-price'>Shares rose by a tenth.</p><div class='share'>Tweet this</div>"
    open_page = "<body><div>one two three four five six seven eight nine ten</div></body>"
    rows = [(1, "http://a.b/1", f"<article>{story}</article>"), (2, "http://a.b/2", open_page), (3, "http://a.b/3", open_page)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == ["Neighbours met in the square.\nShares rose by a tenth.", *["one two three four five six seven eight nine ten"] * 2]


def test_tree_encoding_equals_encoding_in_one_piece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = tree_bpe.read_ranks(path)
    whole = tiktoken.Encoding("whole", pat_str=tree_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree = tree_bpe.TreeTokenizer(ranks, leaf_chars=3)
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\n\n ", "don't", "we'll", "été", "123", "!?", "a", " ", "\x85", "\x1c", "日本", "🙂", "<|endoftext|>", "x" * 40]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        ids = tree.encode(text)
        assert ids == whole.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()
    tokenizer = tree_bpe.SparkTokenizer(spark, path)
    packed = documents(spark, ODD_TEXTS).select("doc_id", "text", tokenizer.encode(F.col("text")).alias("ids"))
    for r in packed.withColumn("back", tokenizer.decode(F.col("ids"))).collect():
        assert bytes(r["back"]).decode() == (r["text"] or "")
    assert base64.b64encode(next(iter(ranks)))


# ---------------------------------------------------------------- benchmark leaks


def test_leaks_also_with_other_numbers_and_names(spark):
    question = "a train leaves the station at 40 km per hour and Maria waits 15 minutes until Maria sees it arrive"
    other = "the baker sells seven kinds of bread each morning and counts what is left over every single evening"
    benchmark = spark.createDataFrame([(1, question), (2, other), (3, "too short"), (4, None)], "item_id long, text string")
    asked_again = question.replace("40", "65").replace("15", "20").replace("Maria", "Jonas")
    rng = random.Random(8)
    texts = [f"{prose(rng, 30)} {question} {prose(rng, 30)}", asked_again, asked_again.replace("Jonas sees", "Petra sees"), question.upper(), other[:40], *ODD_TEXTS]
    found = template_leaks.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1), (3, 1)}
    kept = template_leaks.without_leaks(documents(spark, texts), benchmark)
    assert {0, 1, 3}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert template_leaks.benchmark_leaks(documents(spark, texts), benchmark.limit(0)).isEmpty()


def test_leaks_with_names_at_sentence_starts_and_short_items(spark):
    apples = "Tom has 5 apples in a basket. Tom gives 2 of them to a friend. Tom eats one more. How many are left?"
    items = [(1, apples), (2, "What is the capital of France?"), (3, "Who painted it?"), (4, "")]
    texts = {
        apples.replace("Tom", "Sara"): {1},
        apples.lower(): {1},
        "Quiz\nWhat is the capital of France?": {2},
        "They asked, what is the capital of France": {2},
        "Berlin is the capital of Germany.": set(),
        "Nobody knows who painted it.": {3},
        "Who painted the house?": set(),
    }
    found = template_leaks.benchmark_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, item) for i, expected in enumerate(texts.values()) for item in expected}


def test_leaks_among_items_that_share_a_phrase_match_brute_force(spark):
    rng = random.Random(9)
    phrase = "read the following text and choose the best answer"
    items = [(i, f"{phrase} {prose(rng, rng.randint(1, 30))}" if i % 3 else prose(rng, 12)) for i in range(40)]
    parts = [text.split() for _, text in items]
    texts = [phrase, *(f"{prose(rng, 9)} {text}" for _, text in items[:9])]
    for words in parts[9:]:  # pieces of an item in two places of a document, some words lost between them
        cut, lost = rng.randrange(len(words)), rng.randint(0, 4)
        texts.append(" ".join([*words[:cut], prose(rng, 8), *words[cut + lost :]]))
    expected = set()
    for doc, text in enumerate(texts):
        for item, question in items:
            shape = template_leaks.item_windows(template_leaks.templates(question.split(), template_leaks._Codes()), 5, 2)
            if len(template_leaks.matched_windows(text, question, 5, 2)) >= 0.8 * len(shape[1]):
                expected.add((doc, item))
    found = template_leaks.benchmark_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and 9 < len(expected) < 80


# ---------------------------------------------------------------- SimHash


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(9)
    base = prose(rng, 300).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 300, 3)]
    texts = [*ODD_TEXTS, *near, *(prose(rng, 50) for _ in range(50)), near[0]]
    prints = [simhash.text_fingerprint(t, 3) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in got] == component


def test_one_row_of_each_group_stays_also_without_or_with_repeated_ids(spark):
    rng = random.Random(10)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(3, a), (1, a), (None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (8, None), (9, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, a), (None, b), (7, c), (7, d), (8, None)], key=str)
    assert simhash.keep_one_of_each(docs.limit(0)).isEmpty()


def test_large_posting_lists_keep_all_components():
    members = np.random.default_rng(1).integers(0, 2**16, 3000).astype(np.uint64)
    members = np.unique(members)
    a, b = simhash.spanning_links(members, 2)
    root = {int(m): int(m) for m in members} | dict(zip(a.tolist(), b.tolist(), strict=True))
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= 2
    assert all(root[int(members[i])] == root[int(members[j])] for i, j in zip(*np.nonzero(near), strict=True))


# ---------------------------------------------------------------- empty tables


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert outlier_rules.judge_texts(none).isEmpty()
    assert line_dedup.drop_repeated_lines(none).isEmpty()
    assert simhash.near_duplicates(none).isEmpty()
    assert slot_table.place_rows(none, ["a"]).isEmpty()
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
