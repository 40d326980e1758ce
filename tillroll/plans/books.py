"""Jobs that close the books: the dashboard table, the monthly close and the live check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import books
from tillroll.plans.orders import update_current_orders
from tillroll.session import fresh_dir
from tillroll.sources.tables import transactions, txn_feed, txn_lines


def write_sales_cube(sales: DataFrame, path: str) -> DataFrame:
    """Write the cube to ``path``, one folder for each choice of dimensions, and read it back.

    A dashboard that shows one choice then reads that folder alone.
    """
    cube = books.sales_cube(sales)
    flags = [f"by_{d}" for d in books.DIMENSIONS]
    cube.repartition(*flags).write.partitionBy(*flags).parquet(path)
    stored = sales.sparkSession.read.parquet(path)
    return stored.withColumns({f: F.col(f).cast("boolean") for f in flags}).select(*cube.columns)


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind a dashboard of sales by month, category and region."""
    return write_sales_cube(transactions(spark, data_dir), f"{fresh_dir(spark, 'sales-cube')}/cube")


def monthly_sales_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's books from the landed lines, every order once in its latest version.

    The folder of the run keeps the orders, the incomplete rows and the monthly table.
    """
    folder = fresh_dir(spark, "monthly-close")
    orders = update_current_orders(spark, txn_lines(spark, data_dir), f"{folder}/orders")
    books.monthly_close(orders).coalesce(1).write.parquet(f"{folder}/months")
    return spark.read.parquet(f"{folder}/months")


def reconcile_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales that the landed files lack, or hold with another product or quantity."""
    return books.unlanded_sales(txn_feed(spark, data_dir), txn_lines(spark, data_dir))
