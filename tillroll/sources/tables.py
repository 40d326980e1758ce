"""Loading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "transactions")


def txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "txn_lines")


def txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "txn_feed")


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_bands")
