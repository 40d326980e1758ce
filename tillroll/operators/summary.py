"""Multi-section sales reports.

Each section is its own plain aggregate. The scans are columnar and pruned to
the two or three columns a section needs, so reading the table once per section
costs about the same bytes as one wide scan, with no row expansion; sections
that share an aggregate (the product and category groups) reuse its shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent_half_even
from tillroll.functions.text import order_month
from tillroll.operators.ranking import number_rows, top_n
from tillroll.operators.reports import money, returned_rows
from tillroll.schema import MONEY


# The report as Spark SQL over a view named ``{view}``: row count, top 10
# products, revenue of every category and the 12 busiest months.
SALES_SQL_REPORT_TEMPLATE = """
WITH products AS (
  SELECT product_id, sum(quantity) AS units FROM {view} GROUP BY product_id
  ORDER BY units DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10
),
categories AS (
  SELECT category, round(sum(total_amount), 2) AS revenue FROM {view} GROUP BY category
),
months AS (
  SELECT date_format(order_date, 'yyyy-MM') AS month, count(*) AS orders,
         round(sum(total_amount), 2) AS revenue
  FROM {view} GROUP BY date_format(order_date, 'yyyy-MM')
  ORDER BY orders DESC, month ASC NULLS LAST LIMIT 12
)
SELECT 'row_count' AS section, 1 AS rank, CAST(NULL AS STRING) AS label,
       count(*) AS quantity, CAST(NULL AS DECIMAL(38,2)) AS amount
FROM {view}
UNION ALL
SELECT 'top_products',
       CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_id ASC NULLS LAST) AS INT),
       product_id, CAST(units AS BIGINT), CAST(NULL AS DECIMAL(38,2))
FROM products
UNION ALL
SELECT 'category_revenue',
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INT),
       category, CAST(NULL AS BIGINT), CAST(revenue AS DECIMAL(38,2))
FROM categories
UNION ALL
SELECT 'busiest_months',
       CAST(row_number() OVER (ORDER BY orders DESC, month ASC NULLS LAST) AS INT),
       month, CAST(orders AS BIGINT), CAST(revenue AS DECIMAL(38,2))
FROM months
"""


def sales_sql_report(spark: SparkSession, sales: DataFrame, view: str = "sales") -> DataFrame:
    """Name the table as a view and answer the report in Spark SQL.

    Prints the input schema, as the report's preamble.
    Columns: section, rank, label, quantity, amount.
    """
    sales.createOrReplaceTempView(view)
    sales.printSchema()
    report = spark.sql(SALES_SQL_REPORT_TEMPLATE.format(view=view))
    return report


def local_sales_summary(sales: DataFrame) -> DataFrame:
    """Overview counts, top 15 products, category revenue, 12 busiest months and
    return rate per category, as one table.

    Columns: section, rank, label, count, amount, rate. The distinct product and
    category counts are the numbers of non-null groups of the same aggregates
    that feed the other sections.
    """
    products = sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))
    categories = sales.groupBy("category").agg(
        F.count("*").alias("rows_"),
        F.sum("total_amount").alias("amount_"),
        returned_rows(F.col("returned")).alias("yes"),
    )
    months = (
        sales.select(order_month(F.col("order_date")).alias("month"), "total_amount")
        .groupBy("month")
        .agg(F.count("*").alias("rows_"), F.sum("total_amount").alias("amount_"))
    )

    def section(df: DataFrame, name: str, label, count, amount, rate) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.col("rank").cast("int").alias("rank"),
            label.cast("string").alias("label"),
            count.cast("long").alias("count"),
            amount.cast(MONEY).alias("amount"),
            rate.cast("double").alias("rate"),
        )

    null = F.lit(None)
    rows = sales.agg(F.count("*").alias("n")).select(
        F.lit(1).alias("rank"), F.lit("rows").alias("label"), "n"
    )
    distinct_products = products.agg(F.count("product_id").alias("n")).select(
        F.lit(2).alias("rank"), F.lit("products").alias("label"), "n"
    )
    distinct_categories = categories.agg(F.count("category").alias("n")).select(
        F.lit(3).alias("rank"), F.lit("categories").alias("label"), "n"
    )
    overview = rows.unionByName(distinct_products).unionByName(distinct_categories)
    top = top_n(products, [F.desc_nulls_last("total_quantity"), F.asc_nulls_last("product_id")], 15)
    revenue = number_rows(
        categories.withColumn("revenue", money(F.col("amount_"))),
        [F.desc_nulls_last("revenue"), F.asc_nulls_last("category")],
    )
    busiest = top_n(months, [F.desc("rows_"), F.asc_nulls_last("month")], 12)
    rates = number_rows(
        categories.withColumn("rate", percent_half_even(F.col("yes"), F.col("rows_"))),
        [F.desc_nulls_last("rate"), F.asc_nulls_last("category")],
    )
    return (
        section(overview, "overview", F.col("label"), F.col("n"), null, null)
        .unionByName(section(top, "top_products", F.col("product_id"), F.col("total_quantity"), null, null))
        .unionByName(section(revenue, "category_revenue", F.col("category"), null, F.col("revenue"), null))
        .unionByName(
            section(busiest, "busiest_months", F.col("month"), F.col("rows_"), money(F.col("amount_")), null)
        )
        .unionByName(section(rates, "return_rate", F.col("category"), null, null, F.col("rate")))
    )


# Reference SQL (DuckDB) over a table ``transactions``.
SALES_SQL_REPORT_SQL = """
WITH p AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS q FROM transactions GROUP BY 1),
c AS (SELECT category, CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS a FROM transactions GROUP BY 1),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n,
             CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS a FROM transactions GROUP BY 1)
SELECT 'row_count' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS label,
       CAST(count(*) AS BIGINT) AS quantity, CAST(NULL AS DECIMAL(38,2)) AS amount FROM transactions
UNION ALL
SELECT * FROM (SELECT 'top_products', CAST(row_number() OVER (ORDER BY q DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS r,
       product_id, q, CAST(NULL AS DECIMAL(38,2)) FROM p) WHERE r <= 10
UNION ALL
SELECT 'category_revenue', CAST(row_number() OVER (ORDER BY a DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER),
       category, CAST(NULL AS BIGINT), a FROM c
UNION ALL
SELECT * FROM (SELECT 'busiest_months', CAST(row_number() OVER (ORDER BY n DESC, month ASC NULLS LAST) AS INTEGER) AS r,
       month, n, a FROM m) WHERE r <= 12
"""


def _local_summary_sql() -> str:
    from tillroll.operators.reports import half_even_rate_sql

    return f"""
WITH p AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS q FROM transactions GROUP BY 1),
c AS (SELECT category, CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS a,
             CAST(count(*) AS BIGINT) AS n,
             CAST(count(*) FILTER (WHERE returned = 'Yes') AS BIGINT) AS yes
      FROM transactions GROUP BY 1),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n,
             CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS a FROM transactions GROUP BY 1)
SELECT 'overview' AS section, 1 AS rank, 'rows' AS label, CAST(count(*) AS BIGINT) AS count,
       CAST(NULL AS DECIMAL(38,2)) AS amount, CAST(NULL AS DOUBLE) AS rate FROM transactions
UNION ALL SELECT 'overview', 2, 'products', CAST(count(DISTINCT product_id) AS BIGINT), NULL, NULL FROM transactions
UNION ALL SELECT 'overview', 3, 'categories', CAST(count(DISTINCT category) AS BIGINT), NULL, NULL FROM transactions
UNION ALL
SELECT * FROM (SELECT 'top_products', CAST(row_number() OVER (ORDER BY q DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS r,
       product_id, q, NULL, NULL FROM p) WHERE r <= 15
UNION ALL
SELECT 'category_revenue', CAST(row_number() OVER (ORDER BY a DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER),
       category, NULL, a, NULL FROM c
UNION ALL
SELECT * FROM (SELECT 'busiest_months', CAST(row_number() OVER (ORDER BY n DESC, month ASC NULLS LAST) AS INTEGER) AS r,
       month, n, a, NULL FROM m) WHERE r <= 12
UNION ALL
SELECT 'return_rate', CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER),
       category, NULL, NULL, rate
FROM (SELECT category, {half_even_rate_sql("yes", "n")} AS rate FROM c)
"""


LOCAL_SALES_SUMMARY_SQL = _local_summary_sql()
