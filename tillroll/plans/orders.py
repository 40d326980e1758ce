"""A table with the latest version of every order, kept up to date as sales files land.

A shop sends an order again when it changes: it is returned, or its quantity corrected.
Reports that should count each order once read this table. State lives in one folder, laid
out as in :mod:`tillroll.plans.incremental`: ``orders`` (the table), ``incomplete`` (rows
that lack something an order needs) and ``files`` (what was taken in), each whole for every
run, and ``commits``, written last. A run that stops before that leaves nothing visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.incremental import commit_run, latest_commit
from tillroll.schema import SALES_COLUMNS
from tillroll.session import fresh_dir
from tillroll.sources.csv import typed_sales_from_lines
from tillroll.sources.tables import txn_lines

NEEDED = ("order_id", "product_id", "category", "quantity", "total_amount")
PLACE = ("file_name", "line_no")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One whole row per order: that of the greatest file name, then line number."""
    values = [c for c in SALES_COLUMNS if c != "order_id"]
    newest = F.max(F.struct(*PLACE, *values)).alias("newest")
    return rows.groupBy("order_id").agg(newest).select("order_id", "newest.*")


def read_orders(spark: SparkSession, state_path: str, table: str = "orders") -> DataFrame:
    """The ``orders`` or ``incomplete`` table as the last finished run left it."""
    latest = latest_commit(spark, state_path)
    if latest is None:
        raise ValueError(f"no finished run in {state_path}")
    return spark.read.parquet(f"{state_path}/{table}/version={latest.version}")


def update_current_orders(spark: SparkSession, lines: DataFrame, state_path: str) -> DataFrame:
    """Take in the files of ``lines`` (file_name, line_no, line) not taken in before.

    Returns the table of orders. It is the same in whatever order files arrive and however
    they are split between runs. Lines are parsed once for the orders and once for the
    incomplete rows, which costs less than storing every parsed row in between.
    """
    latest = latest_commit(spark, state_path)
    files = lines.select("file_name").distinct()
    if latest is not None:
        known = spark.read.parquet(f"{state_path}/files/version={latest.version}")
        files = files.join(known, "file_name", "left_anti")
        if files.isEmpty():
            return read_orders(spark, state_path)
        lines = lines.join(known, "file_name", "left_anti")
    rows = typed_sales_from_lines(lines)
    lacking = F.greatest(*[F.col(c).isNull() for c in NEEDED])
    orders, incomplete = rows.where(~lacking), rows.where(lacking)
    if latest is not None:
        orders = orders.unionByName(read_orders(spark, state_path))
        incomplete = incomplete.unionByName(read_orders(spark, state_path, "incomplete"))
        files = files.unionByName(known)
    tables = {"orders": latest_versions(orders), "incomplete": incomplete, "files": files}
    commit_run(spark, state_path, latest.seq + 1 if latest else 1, tables)
    return read_orders(spark, state_path)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest complete version of every order on the lines of ``txn_lines``."""
    return update_current_orders(spark, txn_lines(spark, data_dir), fresh_dir(spark, "current-orders"))
