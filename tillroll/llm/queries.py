"""The text operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import collocations, decontamination, language, mixing, near_duplicates, packing, quality_rules, sharding, site_quality, toxicity
from tillroll.llm.shared import held_out
from tillroll.llm.url_filter import ALLOW, BLOCK, UrlRule, example_urls, judge_urls
from tillroll.sources.tables import load_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def digest(parts: Column) -> Column:
    """SHA-256, in lower-case hex, of an array of texts joined by commas."""
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, named by its smallest id."""
    return near_duplicates.similar_documents(load_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality_rules.ledger(load_table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STRICT).alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix(load_table(spark, data_dir, "documents"))[0]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 40, its place there, and its shard among 41."""
    docs = load_table(spark, data_dir, "documents")
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and its verdict."""
    found = decontamination.find_benchmark(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        digest(F.array_sort(F.col("items").cast("array<string>"))).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.sample_and_train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    found = toxicity.score_toxicity(docs, toxicity.sample_and_train(docs, labels))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text and its site.

    The documents' source stands for the host, and its language edition for the path.
    """
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    return site_quality.site_quality(docs, labels, F.col("source"), F.col("lang"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return judge_urls(load_table(spark, data_dir, "pages"), URL_RULES, example_urls(spark))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 2048.

    ``tokenizer`` is a definition's path; by default ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(load_table(spark, data_dir, "documents"), path).drop("ids")
    return packing.pack(pieces)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(load_table(spark, data_dir, "documents"))
