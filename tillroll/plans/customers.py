"""Customer jobs over the typed sales table ``transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.sources.tables import transactions


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month of first order bought again, and when."""
    return customers.customer_cohorts(transactions(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored on recency, frequency and revenue."""
    return customers.customer_rfm_scores(transactions(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` products most often bought with each product on one day (default 5)."""
    return customers.products_bought_together(transactions(spark, data_dir), n)
