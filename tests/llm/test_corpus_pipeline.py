"""The stages of the corpus pipeline, one by one and together, on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedwash.llm import tree_bpe
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
QUESTION = "A farmer plants seven rows of beans and waters each row with three cans before the sun is high above the barn roof."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean and toxic documents with labels for most, one benchmark item, and odd rows."""
    rng = random.Random(11)
    texts = []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 3 == 0:
            words[rng.randint(0, 59)] = rng.choice(["blorfhead", "snizzle", "grubling"])
        texts.append(" ".join(words))
    line = "All rights to this page are reserved by its makers."
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(1000 + i, f"{prose(rng, 40)}\n{line}") for i in range(6)]
    rows += [(2000, f"{prose(rng, 30)} {QUESTION} {prose(rng, 30)}"), (2001, texts[1]), (2002, None), (None, ""), (None, texts[1])]
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everyone = ids(docs)
    polite = corpus_pipeline.drop_toxic(spark, docs, tables)
    toxic = set(range(0, 600, 3))
    assert ids(polite) == [i for i in everyone if i not in toxic]

    cut = corpus_pipeline.drop_repeated_lines(spark, docs, tables)
    assert ids(cut) == everyone and cut.dtypes == docs.dtypes
    assert [r["doc_id"] for r in cut.where(F.col("text").contains("All rights")).collect()] == [1005]
    assert cut.where(F.char_length("text") != F.col("n_chars")).isEmpty()

    single = ids(corpus_pipeline.keep_one_of_similar(spark, docs, tables))
    assert single == [i for i in everyone if i not in (2001, None)]

    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)) == [i for i in everyone if i != 2000]

    encoded = corpus_pipeline.encode_tokens(spark, docs, tables)
    assert ids(encoded) == everyone and encoded.where("not decodes_back").isEmpty()
    row = encoded.where("doc_id = 1").first()
    assert row["n_tokens"] == len(np.frombuffer(row["token_ids"], "<u4")) > 0
    back = encoded.where("doc_id = 1").select(tree_bpe.SparkTokenizer(spark).decode(F.col("token_ids")).alias("text")).first()
    assert bytes(back["text"]).decode() == row["text"]


def test_stages_build_on_each_other(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    gone = {*range(0, 600, 3), 2000, 2001, None}
    assert set(ids(got)) == set(ids(spark.read.parquet(f"{tables}/documents.parquet"))) - gone
