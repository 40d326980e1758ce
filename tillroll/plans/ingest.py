"""Raw-line jobs over the landed sales lines table ``txn_lines`` (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ingest
from tillroll.sources.tables import txn_lines


def classify_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every raw line for the product job and for the category job."""
    return ingest.classify_lines(txn_lines(spark, data_dir))


def parse_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product key and units of every line valid for the product job."""
    return ingest.parse_product_quantity(txn_lines(spark, data_dir))


def parse_category_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category key and net amount of every line valid for the category job."""
    return ingest.parse_category_amount(txn_lines(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per job and status; every line is accounted for."""
    return ingest.ingest_audit(txn_lines(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split into its fields the way the line jobs read it."""
    return ingest.split_lines(txn_lines(spark, data_dir))


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines that are not header lines."""
    return ingest.drop_headers(txn_lines(spark, data_dir))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines each job can use, with the job's key and number."""
    return ingest.valid_rows(txn_lines(spark, data_dir))
