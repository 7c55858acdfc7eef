"""Ready-to-run corpus jobs over a folder of Parquet tables (documents, labels, pages, benchmark, embeddings)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwash.llm import (
    collocations,
    compression_quality,
    line_dedup,
    outlier_rules,
    page_text,
    repeated_passages,
    simhash,
    slot_table,
    template_leaks,
    toxicity,
    tree_bpe,
    url_rules,
    whitening,
)

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: fixed by its id, so that held-out documents stay held out."""
    return F.crc32(doc_id.cast("string")) % folds


def unusual_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules for its language and source."""
    return outlier_rules.judge_texts(read_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the host and path rules in force."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, r)) for r in URL_RULES))).alias("host", "path", "verdict"))
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output shard of every document."""
    return slot_table.place_rows(read_table(spark, tables_dir, "documents"), SHARDS)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many repeat across documents, and a digest of the text without them."""
    report = line_dedup.line_dedup_report(read_table(spark, tables_dir, "documents"))
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled documents outside the held-out fold."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = compression_quality.learn_compression_model(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    held_out = (fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return compression_quality.score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of what they decode to."""
    tokenizer = tree_bpe.SparkTokenizer(spark)
    tokens = read_table(spark, tables_dir, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("tokens"))
    return tokens.select(
        "doc_id", tree_bpe.token_count(F.col("tokens.ids")).alias("n_tokens"), F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document repeats, also with other numbers or names."""
    return template_leaks.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def learn_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity classifier, learnt from the labelled documents outside the held-out fold."""
    return toxicity.learn_toxicity(docs, labels.where(fold(F.col("doc_id"), 3) != 1))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    held_out = (fold(F.col("doc_id"), 3) == 1).alias("held_out")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all, scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes that occur twice, and a digest of the rest."""
    cut = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
