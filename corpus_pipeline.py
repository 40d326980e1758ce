"""From raw documents to sharded training text, in five stages.

Each stage works on all that the one before it kept. Its result is written as Parquet to
the shared work folder and read again, so that a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from tillroll.llm.shared import bitmap, passing, saved
from tillroll.session import fresh_dir
from tillroll.sources.tables import load_table

ROW = "row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that follows from id and text, as ids may be missing or shared.

    Only rows that are equal in both have the same one.
    """
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules in force."""
    return quality_rules.kept_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and every other one once.

    Texts are near copies if they share four fifths of their five-word passages, so that a
    copy with a passage added still counts as one. Texts without words are no copies.
    """
    rows = with_row_key(docs)
    groups = near_duplicates.similar_documents(rows, key=ROW, width=5, percent=80)
    found = saved(groups.groupBy(ROW).agg(F.first("component_id").alias("group"), F.count("*").alias("times")))
    copies = found.where(F.col(ROW) != F.col("group"))
    # Only rows that may be copies or repeated have to meet the others.
    test = bitmap(found.where((F.col(ROW) != F.col("group")) | (F.col("times") > 1)), ROW)
    checked = passing(rows, ROW, test).join(copies.select(ROW), ROW, "left_anti").dropDuplicates([ROW])
    return passing(rows, ROW, test, inside=False).unionByName(checked).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark."""
    rows = with_row_key(docs)
    found = decontamination.find_benchmark(rows, load_table(spark, data_dir, "benchmark"), key=ROW)
    return rows.join(found.where(decontamination.contaminated()).select(ROW), ROW, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The passages that the mix takes of each document; what it takes twice is there twice."""
    mixed = mixing.mixed_documents(with_row_key(docs), key=ROW)
    return mixed.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard among 40, and their place in it."""
    return sharding.assign_shards(docs, "doc_id", 40)


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = load_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
