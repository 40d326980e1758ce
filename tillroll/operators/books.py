"""Closing figures: the dashboard cube, the month's books, and live sales that never landed."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import order_month, strip
from tillroll.operators.ingest import PRODUCT_JOB, with_job_status
from tillroll.operators.reports import money, returned_rows, with_month

DIMENSIONS = ("month", "category", "region")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue, customers and returns for every choice of the dimensions.

    ``by_month``, ``by_category`` and ``by_region`` tell a total from a group whose value is
    null. Rows are summed per customer first. Each of the eight choices then works on those
    sums by itself, so that no task holds the customers of all choices at once.
    """
    parts = (
        with_month(sales)
        .groupBy(*DIMENSIONS, "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("amount"),
            returned_rows(F.col("returned")).alias("returns"),
        )
    )

    def totals(chosen: tuple[bool, ...]) -> DataFrame:
        flags = [F.lit(by).alias(f"by_{d}") for d, by in zip(DIMENSIONS, chosen, strict=True)]
        values = [F.col(d) if by else F.lit(None).cast("string").alias(d) for d, by in zip(DIMENSIONS, chosen, strict=True)]
        return parts.groupBy(*flags, *values).agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").cast("long").alias("total_quantity"),
            money(F.sum("amount")).alias("revenue"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("returns").alias("return_count"),
        )

    return reduce(DataFrame.unionByName, map(totals, product([False, True], repeat=len(DIMENSIONS))))


def monthly_close(orders: DataFrame) -> DataFrame:
    """The books of each month, from a table that holds every order once.

    Shipping is paid for returned orders too; sales and profit are only kept for the others.
    """
    kept = ~F.coalesce(F.col("returned") == F.lit("Yes"), F.lit(False))

    def total(amount: Column) -> Column:
        return money(F.coalesce(F.sum(amount), F.lit(0)))

    return orders.groupBy(order_month(F.col("order_date")).alias("month")).agg(
        F.count("*").alias("order_count"),
        returned_rows(F.col("returned")).alias("returned_count"),
        total(F.col("total_amount")).alias("gross_sales"),
        total(F.when(kept, F.col("total_amount"))).alias("net_sales"),
        total(F.col("shipping_cost")).alias("shipping_cost"),
        total(F.when(kept, F.col("profit_margin"))).alias("profit"),
    )


def _line_sales(lines: DataFrame) -> DataFrame:
    """Order, product and quantity of every line that the product job can use."""
    parsed = with_job_status(lines.select("line"), PRODUCT_JOB).where(F.col("status") == "ok")
    return parsed.select(
        strip(F.substring_index("line", ",", 1)).alias("order_id"), "product_id", F.col("quantity").cast("int").alias("quantity")
    )


def unlanded_sales(feed: DataFrame, landed: DataFrame) -> DataFrame:
    """Live sales without an equal sale on the landed lines, and why.

    ``missing``: no landed line has the order; ``different``: one has it with another product
    or quantity. A sale without an order id matches nothing. The landed lines are read once,
    and only their orders that are in the feed go on.
    """
    live = _line_sales(feed).distinct()
    own = _line_sales(landed).select(
        "order_id", F.col("product_id").alias("landed_product"), F.col("quantity").alias("landed_quantity")
    )
    equal = (F.col("product_id") == F.col("landed_product")) & (F.col("quantity") == F.col("landed_quantity"))
    sale = ["order_id", "product_id", "quantity"]
    met = own.where("order_id != ''").join(live, "order_id").groupBy(*sale).agg(F.bool_or(equal).alias("landed"))
    return (
        live.join(met, sale, "left")
        .where(~F.coalesce("landed", F.lit(False)))
        .select(*sale, F.when(F.col("landed").isNull(), "missing").otherwise("different").alias("reason"))
    )


SALES_CUBE_SQL = """
SELECT GROUPING(month) = 0 AS by_month, GROUPING(category) = 0 AS by_category, GROUPING(region) = 0 AS by_region,
    month, category, region, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    round(sum(total_amount), 2) AS revenue, count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (returned = 'Yes') AS return_count
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM transactions)
GROUP BY CUBE (month, category, region)
"""
