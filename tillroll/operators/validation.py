"""Validation checks over the typed sales table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MONEY, SALES_COLUMNS

# Dimension tables broadcast to every task must stay below this many rows;
# a larger one is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def net_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """price × quantity × (1 − discount), exact in decimals, rounded half away from zero to cents."""
    exact = price * quantity.cast("decimal(10,0)") * (F.lit(1).cast("decimal(1,0)") - discount)
    return F.round(exact, 2).cast(MONEY)


def reprice_orders(sales: DataFrame) -> DataFrame:
    """Every row with its recomputed net amount (null when an input is null)."""
    return sales.select(
        "order_id",
        "price",
        "quantity",
        "discount",
        net_amount(F.col("price"), F.col("quantity"), F.col("discount")).alias("net_amount"),
    )


def amount_mismatches(sales: DataFrame) -> DataFrame:
    """Rows whose stored total_amount differs from the recomputed net amount."""
    complete = sales.where(
        F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("discount").isNotNull()
        & F.col("total_amount").isNotNull()
    )
    checked = complete.withColumn(
        "expected_amount", net_amount(F.col("price"), F.col("quantity"), F.col("discount"))
    )
    return checked.where(F.col("total_amount") != F.col("expected_amount")).select(
        "order_id", "price", "quantity", "discount", "total_amount", "expected_amount"
    )


def duplicate_order_ids(sales: DataFrame) -> DataFrame:
    """Order ids on more than one row, with the number of distinct row versions.

    A row is told apart by a SHA-256 digest of all its columns as JSON, where a null is
    left out and so differs from any text; only ids and digests are shuffled. Of the two
    aggregates, each combined inside every task before its shuffle, the first spreads by
    id and digest and the second by id. An order id repeated on a large share of the rows
    therefore never lands whole in one task.
    """
    row = F.unhex(F.sha2(F.to_json(F.struct(*SALES_COLUMNS), {"ignoreNullFields": "true"}), 256))
    versions = sales.select("order_id", row.alias("row")).groupBy("order_id", "row").agg(F.count("*").alias("copies"))
    per_order = versions.groupBy("order_id").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count("*").cast("long").alias("version_count"),
    )
    return per_order.where(F.col("row_count") > 1)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows; otherwise leave it
    to a shuffle join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def price_band_violations(sales: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows priced outside their category's band, or whose category has no band."""
    priced = sales.where(F.col("price").isNotNull()).select("order_id", "category", "price")
    band = bands.select(
        F.col("category").alias("band_category"), "min_price", "max_price"
    )
    joined = priced.join(
        bounded_broadcast(band), priced["category"] == band["band_category"], "left"
    )
    reason = (
        F.when(F.col("band_category").isNull(), F.lit("unknown_category"))
        .when(F.col("price") < F.col("min_price"), F.lit("below_band"))
        .when(F.col("price") > F.col("max_price"), F.lit("above_band"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "order_id", "category", "price", "reason"
    )


# Reference SQL (DuckDB) over ``transactions`` and ``price_bands``.
REPRICE_ORDERS_SQL = """
SELECT order_id, price, quantity, discount,
       CAST(round(price * CAST(quantity AS DECIMAL(10,0)) * (1 - discount), 2) AS DECIMAL(38,2)) AS net_amount
FROM transactions
"""

AMOUNT_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT order_id, price, quantity, discount, total_amount,
         CAST(round(price * CAST(quantity AS DECIMAL(10,0)) * (1 - discount), 2) AS DECIMAL(38,2)) AS expected_amount
  FROM transactions
  WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND total_amount IS NOT NULL)
WHERE total_amount <> expected_amount
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, CAST(sum(c) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS version_count
FROM (SELECT *, count(*) AS c FROM transactions GROUP BY ALL)
GROUP BY order_id HAVING sum(c) > 1
"""

PRICE_BAND_VIOLATIONS_SQL = """
SELECT t.order_id, t.category, t.price,
       CASE WHEN b.category IS NULL THEN 'unknown_category'
            WHEN t.price < b.min_price THEN 'below_band' ELSE 'above_band' END AS reason
FROM transactions t LEFT JOIN price_bands b ON t.category = b.category
WHERE t.price IS NOT NULL
  AND (b.category IS NULL OR t.price < b.min_price OR t.price > b.max_price)
"""
