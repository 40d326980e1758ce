"""Sales reports over the typed sales table.

Keys group exactly as stored: case and surrounding spaces matter and a null key
forms its own group. Every row counts (repeats are never removed). Sums skip
nulls and are null when a group holds only nulls; money is summed exactly in
decimals and rounded once, half away from zero, to 2 decimals. Ties always break
on the key, ascending in byte order, null last.

All aggregates are plain ``groupBy().agg()``: Spark aggregates partially in each
task before the shuffle, so a hot key (one product holding a large share of the
rows) costs one partial row per task, not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent_half_even
from tillroll.functions.text import order_month
from tillroll.operators.ranking import number_rows, top_n, top_n_per_group
from tillroll.schema import MONEY


def money(total: Column) -> Column:
    """Round an exact decimal sum half away from zero to cents, as DECIMAL(38,2)."""
    return F.round(total, 2).cast(MONEY)


def returned_rows(returned: Column) -> Column:
    """Rows whose ``returned`` is exactly ``Yes`` (case-sensitive, untrimmed)."""
    return F.count_if(F.coalesce(returned == F.lit("Yes"), F.lit(False)))


def by_quantity() -> list[Column]:
    return [F.desc_nulls_last("total_quantity"), F.asc_nulls_last("product_id")]


def with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month", order_month(F.col("order_date")))


def order_months(sales: DataFrame) -> DataFrame:
    """Each row's order id and date with its calendar month ``yyyy-MM``."""
    return with_month(sales).select("order_id", "order_date", "month")


def product_quantity(sales: DataFrame) -> DataFrame:
    """Units per product: 64-bit sum of quantity, negatives included."""
    return sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers by units, ranked from 1."""
    ranked = top_n(product_quantity(sales), by_quantity(), n)
    return ranked.select("rank", "product_id", "total_quantity")


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category, returned orders included."""
    return sales.groupBy("category").agg(money(F.sum("total_amount")).alias("revenue"))


def ranked_categories(sales: DataFrame) -> DataFrame:
    """Every category ranked by revenue, highest first."""
    ranked = number_rows(
        category_revenue(sales), [F.desc_nulls_last("revenue"), F.asc_nulls_last("category")]
    )
    return ranked.select("rank", "category", "revenue")


def _share(raw: Column, total: Column) -> Column:
    return F.when(
        raw.isNotNull() & total.isNotNull() & (total != 0),
        raw.cast("double") * F.lit(100.0) / total.cast("double"),
    )


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's revenue and its percentage of all revenue (unrounded)."""
    per = sales.groupBy("category").agg(F.sum("total_amount").alias("raw"))
    total = per.select(F.sum("raw")).scalar()
    return per.select(
        "category",
        money(F.col("raw")).alias("revenue"),
        _share(F.col("raw"), total).alias("share_pct"),
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Rows (orders) and revenue per calendar month of the order date."""
    return (
        with_month(sales)
        .groupBy("month")
        .agg(
            F.count("*").alias("order_count"),
            money(F.sum("total_amount")).alias("revenue"),
        )
    )


def busiest_months(sales: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` months with the most orders (not revenue, not recency)."""
    ranked = top_n(
        monthly_activity(sales), [F.desc("order_count"), F.asc_nulls_last("month")], n
    )
    return ranked.select("rank", "month", "order_count", "revenue")


def return_rate(sales: DataFrame) -> DataFrame:
    """Percentage of rows returned per category, half to even to 1 decimal."""
    return sales.groupBy("category").agg(
        percent_half_even(returned_rows(F.col("returned")), F.count("*")).alias("return_rate_pct")
    )


def ranked_return_rates(sales: DataFrame) -> DataFrame:
    """Categories ranked by their rounded return rate, highest first."""
    ranked = number_rows(
        return_rate(sales), [F.desc_nulls_last("return_rate_pct"), F.asc_nulls_last("category")]
    )
    return ranked.select("rank", "category", "return_rate_pct")


def transaction_count(sales: DataFrame) -> DataFrame:
    """Number of rows, every row counted."""
    return sales.agg(F.count("*").alias("transactions"))


def distinct_counts(sales: DataFrame) -> DataFrame:
    """Exact numbers of distinct non-null products and categories."""
    return sales.agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category").alias("categories"),
    )


def category_scorecard(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue, revenue share and return rate per category, in one pass."""
    per = sales.groupBy("category").agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_amount").alias("raw"),
        returned_rows(F.col("returned")).alias("returned_rows"),
    )
    # The totals use every column of the aggregate, so that Spark computes it once for both.
    totals = per.select(
        F.struct(*[F.sum(c).alias(c) for c in ("raw", "order_count", "total_quantity", "returned_rows")])
    ).scalar()
    return per.select(
        "category",
        "order_count",
        "total_quantity",
        money(F.col("raw")).alias("revenue"),
        _share(F.col("raw"), totals["raw"]).alias("share_pct"),
        percent_half_even(F.col("returned_rows"), F.col("order_count")).alias("return_rate_pct"),
    )


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    """Orders and revenue per (month, category)."""
    return (
        with_month(sales)
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("order_count"),
            money(F.sum("total_amount")).alias("revenue"),
        )
    )


def top_products_per_category(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best sellers by units within each category."""
    pairs = sales.groupBy("category", "product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity")
    )
    ranked = top_n_per_group(pairs, ["category"], by_quantity(), n)
    return ranked.select("category", "rank", "product_id", "total_quantity")


def top_products_per_month(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best sellers by units within each calendar month."""
    pairs = (
        with_month(sales)
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
    )
    ranked = top_n_per_group(pairs, ["month"], by_quantity(), n)
    return ranked.select("month", "rank", "product_id", "total_quantity")


def monthly_return_rate(sales: DataFrame) -> DataFrame:
    """Rows and return rate per calendar month."""
    return (
        with_month(sales)
        .groupBy("month")
        .agg(
            F.count("*").alias("order_count"),
            returned_rows(F.col("returned")).alias("_returned"),
        )
        .select(
            "month",
            "order_count",
            percent_half_even(F.col("_returned"), F.col("order_count")).alias("return_rate_pct"),
        )
    )


def product_revenue(sales: DataFrame) -> DataFrame:
    """Rows, units and revenue per product."""
    return sales.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        money(F.sum("total_amount")).alias("revenue"),
    )


def product_category_conflicts(sales: DataFrame) -> DataFrame:
    """Products sold under more than one category, one row per (product, category).

    Only non-null product ids and categories count, compared as stored. The
    per-pair counts aggregate map-side; the category count per product is a
    window over the few pairs of each product.
    """
    pairs = (
        sales.where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count("*").alias("row_count"))
    )
    counted = pairs.withColumn(
        "category_count", F.count("*").over(Window.partitionBy("product_id")).cast("long")
    )
    return counted.where(F.col("category_count") > 1).select(
        "product_id", "category", "row_count", "category_count"
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    """Orders and revenue per (payment method, region), with their shares of all
    orders and all revenue (percent, unrounded)."""
    per = sales.groupBy("payment_method", "region").agg(
        F.count("*").alias("order_count"), F.sum("total_amount").alias("raw")
    )
    orders_total = per.select(F.sum("order_count")).scalar()
    revenue_total = per.select(F.sum("raw")).scalar()
    return per.select(
        "payment_method",
        "region",
        "order_count",
        money(F.col("raw")).alias("revenue"),
        (F.col("order_count").cast("double") * 100.0 / orders_total.cast("double")).alias("order_share_pct"),
        _share(F.col("raw"), revenue_total).alias("revenue_share_pct"),
    )


def customer_activity(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue per customer, with the first and last order month
    and the number of distinct months with an order (repeat buyers have several)."""
    month = order_month(F.col("order_date"))
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        money(F.sum("total_amount")).alias("revenue"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count_distinct(month).alias("active_months"),
    )


def delivery_time_report(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Delivery days per (region, category): rows, rows with a delivery time, mean
    and longest delivery, and the percentage delivered after ``late_after_days``
    (half to even, one decimal, over the rows with a delivery time)."""
    days = F.col("delivery_time_days")
    per = sales.groupBy("region", "category").agg(
        F.count("*").alias("order_count"),
        F.count(days).alias("timed_count"),
        F.avg(days).alias("avg_delivery_days"),
        F.max(days).alias("max_delivery_days"),
        F.count_if(days > F.lit(late_after_days)).alias("_late"),
    )
    return per.select(
        "region",
        "category",
        "order_count",
        "timed_count",
        "avg_delivery_days",
        "max_delivery_days",
        percent_half_even(F.col("_late"), F.col("timed_count")).alias("late_rate_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a table ``transactions``.

_HALF_EVEN_RATE = """CAST(CASE
      WHEN 2 * ((1000 * {part}) % {whole}) > {whole} THEN (1000 * {part}) // {whole} + 1
      WHEN 2 * ((1000 * {part}) % {whole}) = {whole} AND ((1000 * {part}) // {whole}) % 2 = 1
        THEN (1000 * {part}) // {whole} + 1
      ELSE (1000 * {part}) // {whole} END AS DOUBLE) / 10"""


def half_even_rate_sql(part: str, whole: str) -> str:
    """DuckDB text of the exact half-to-even percentage used by the return-rate reports."""
    return _HALF_EVEN_RATE.format(part=part, whole=whole)


ORDER_MONTH_SQL = """
SELECT order_id, order_date, strftime(order_date, '%Y-%m') AS month FROM transactions
"""

PRODUCT_QUANTITY_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM transactions GROUP BY product_id
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, total_quantity
FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM transactions GROUP BY product_id)
QUALIFY rank <= 10
"""

CATEGORY_REVENUE_SQL = """
SELECT category, CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM transactions GROUP BY category
"""

RANKED_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, revenue
FROM (SELECT category, CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
      FROM transactions GROUP BY category)
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH per AS (SELECT category, sum(total_amount) AS raw FROM transactions GROUP BY category),
tot AS (SELECT sum(raw) AS total FROM per)
SELECT category, CAST(round(raw, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN raw IS NULL OR total IS NULL OR total = 0 THEN NULL
            ELSE CAST(raw AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS share_pct
FROM per, tot
"""

MONTHLY_ACTIVITY_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS order_count,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM transactions GROUP BY 1
"""

BUSIEST_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, month ASC NULLS LAST) AS INTEGER) AS rank,
       month, order_count, revenue
FROM ({MONTHLY_ACTIVITY_SQL})
QUALIFY rank <= 12
"""

RETURN_RATE_SQL = f"""
SELECT category, {half_even_rate_sql("yes", "n")} AS return_rate_pct
FROM (SELECT category, CAST(count(*) FILTER (WHERE returned = 'Yes') AS BIGINT) AS yes,
             CAST(count(*) AS BIGINT) AS n
      FROM transactions GROUP BY category)
"""

RANKED_RETURN_RATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY return_rate_pct DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, return_rate_pct
FROM ({RETURN_RATE_SQL})
"""

TRANSACTION_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS transactions FROM transactions
"""

DISTINCT_COUNTS_SQL = """
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT category) AS BIGINT) AS categories
FROM transactions
"""

CATEGORY_SCORECARD_SQL = f"""
WITH per AS (
  SELECT category, CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_amount) AS raw,
         CAST(count(*) FILTER (WHERE returned = 'Yes') AS BIGINT) AS yes
  FROM transactions GROUP BY category),
tot AS (SELECT sum(raw) AS total FROM per)
SELECT category, order_count, total_quantity,
       CAST(round(raw, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN raw IS NULL OR total IS NULL OR total = 0 THEN NULL
            ELSE CAST(raw AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS share_pct,
       {half_even_rate_sql("yes", "order_count")} AS return_rate_pct
FROM per, tot
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, category, CAST(count(*) AS BIGINT) AS order_count,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM transactions GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category,
       CAST(row_number() OVER (PARTITION BY category
            ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, total_quantity
FROM (SELECT category, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM transactions GROUP BY 1, 2)
QUALIFY rank <= 5
"""

TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT month,
       CAST(row_number() OVER (PARTITION BY month
            ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, total_quantity
FROM (SELECT strftime(order_date, '%Y-%m') AS month, product_id,
             CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM transactions GROUP BY 1, 2)
QUALIFY rank <= 5
"""

MONTHLY_RETURN_RATE_SQL = f"""
SELECT month, n AS order_count, {half_even_rate_sql("yes", "n")} AS return_rate_pct
FROM (SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n,
             CAST(count(*) FILTER (WHERE returned = 'Yes') AS BIGINT) AS yes
      FROM transactions GROUP BY 1)
"""

PRODUCT_REVENUE_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM transactions GROUP BY product_id
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_id, category, row_count, category_count FROM (
  SELECT product_id, category, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) OVER (PARTITION BY product_id) AS BIGINT) AS category_count
  FROM transactions WHERE product_id IS NOT NULL AND category IS NOT NULL
  GROUP BY product_id, category)
WHERE category_count > 1
"""

PAYMENT_MIX_SQL = """
WITH per AS (SELECT payment_method, region, CAST(count(*) AS BIGINT) AS order_count,
                    sum(total_amount) AS raw FROM transactions GROUP BY 1, 2),
tot AS (SELECT sum(order_count) AS n, sum(raw) AS r FROM per)
SELECT payment_method, region, order_count, CAST(round(raw, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(order_count AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) AS order_share_pct,
       CASE WHEN raw IS NULL OR r IS NULL OR r = 0 THEN NULL
            ELSE CAST(raw AS DOUBLE) * 100.0 / CAST(r AS DOUBLE) END AS revenue_share_pct
FROM per, tot
"""

CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue,
       min(strftime(order_date, '%Y-%m')) AS first_month,
       max(strftime(order_date, '%Y-%m')) AS last_month,
       CAST(count(DISTINCT strftime(order_date, '%Y-%m')) AS BIGINT) AS active_months
FROM transactions GROUP BY customer_id
"""

DELIVERY_TIME_REPORT_SQL = f"""
SELECT region, category, order_count, timed_count, avg_delivery_days, max_delivery_days,
       CASE WHEN timed_count > 0 THEN {half_even_rate_sql("late", "timed_count")} END AS late_rate_pct
FROM (SELECT region, category, CAST(count(*) AS BIGINT) AS order_count,
             CAST(count(delivery_time_days) AS BIGINT) AS timed_count,
             avg(delivery_time_days) AS avg_delivery_days, max(delivery_time_days) AS max_delivery_days,
             CAST(count(*) FILTER (WHERE delivery_time_days > 7) AS BIGINT) AS late
      FROM transactions GROUP BY 1, 2)
"""
