"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables, and returns what it keeps. ``run`` writes every stage's result as
Parquet to the session's shared scratch folder and reads it back for the next one, so
that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwash.llm import jobs, line_dedup, simhash, template_leaks, tree_bpe
from feedwash.session import scratch_path

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = jobs.learn_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many documents share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select(*(F.char_length("text").cast(t).alias(c) if c == "n_chars" else F.col(c) for c, t in docs.dtypes))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates; one row also where ids are NULL or repeat."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return template_leaks.without_leaks(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their packed token ids, the token count, and whether the ids decode to the text."""
    tokenizer = tree_bpe.SparkTokenizer(spark)
    names = ("token_ids", "n_tokens", "decodes_back")
    kept = [c for c in docs.columns if c not in names]
    encoded = docs.select(*kept, tokenizer.round_trip(F.col("text")).alias("token_ids"))
    same = F.col("token_ids.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.col("token_ids.ids")
    return encoded.select(*kept, ids.alias("token_ids"), tree_bpe.token_count(ids).alias("n_tokens"), same.alias("decodes_back"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last stage's result."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
