"""Customer reports: how well customers are kept, whom to address, and what they buy together.

Only rows with a customer and an order date take part. Ids count as stored (case and
spaces matter); repeated rows and returned orders are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import order_month
from tillroll.operators.ranking import number_rows, top_n_per_group
from tillroll.operators.reports import money


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Per month of first order: who bought again in each later month, and for how much.

    Rows are summed per customer and month first, so that a customer with very many orders
    is a few rows when the month of the first one is looked up.
    """
    monthly = (
        _dated(sales)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("start"))
        .agg(F.sum("total_amount").alias("raw"))
        .withColumn("first", F.min("start").over(Window.partitionBy("customer_id")))
    )
    cells = monthly.groupBy("first", "start").agg(F.count("*").alias("active_customers"), F.sum("raw").alias("raw"))
    everyone = F.max(F.when(F.col("start") == F.col("first"), F.col("active_customers"))).over(Window.partitionBy("first"))
    months = (F.year("start") - F.year("first")) * 12 + F.month("start") - F.month("first")
    return cells.withColumn("cohort_customers", everyone).select(
        order_month(F.col("first")).alias("cohort_month"),
        order_month(F.col("start")).alias("month"),
        months.cast("int").alias("months_since_first"),
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        money(F.col("raw")).alias("revenue"),
    )


def _with_worse(customers: DataFrame, metric: str, worst_first: Column) -> DataFrame:
    """Add ``worse_<metric>``: how many customers come before all with the same value.

    For metrics with few distinct values: days, or counts of orders, of which there can't be
    more than the square root of twice the number of rows.
    """
    sizes = customers.groupBy(F.col(metric).alias("_value")).agg(F.count("*").alias("_size"))
    before = Window.orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1)
    worse = sizes.select("_value", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias(f"worse_{metric}"))
    return customers.join(worse, F.col(metric) == F.col("_value")).drop("_value")


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys.

    A score is 1 plus the whole part of five times the share of customers who are strictly
    worse, so equal values get equal scores. Nearly every customer has a revenue of their
    own, so customers are numbered by revenue in range partitions.
    """
    customers = (
        _dated(sales)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last"),
            F.count("*").alias("order_count"),
            money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("revenue"),
        )
    )
    ranked = number_rows(customers, [F.asc("revenue"), F.asc("customer_id")], "place")
    ends = ranked.select(F.max("last").alias("latest"), F.count("*").alias("everyone"))
    first = ranked.groupBy(F.col("revenue").alias("_value")).agg((F.min("place") - 1).alias("worse_revenue"))
    scored = ranked.join(first, F.col("revenue") == F.col("_value")).drop("_value")
    scored = _with_worse(scored, "last", F.asc("_value"))
    scored = _with_worse(scored, "order_count", F.asc("_value"))

    def score(metric: str) -> Column:
        return F.expr(f"cast(1 + (5 * worse_{metric}) div everyone as int)")

    # One row joins all: the latest day and the number of customers.
    return scored.join(F.broadcast(ends)).select(
        "customer_id",
        F.date_diff("latest", "last").alias("recency_days"),
        "order_count",
        "revenue",
        score("last").alias("recency_score"),
        score("order_count").alias("frequency_score"),
        score("revenue").alias("monetary_score"),
    )


def products_bought_together(sales: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` products most often in one basket with it.

    A basket is what a customer buys on one day, each product once. Every two products of a
    basket are counted in one order only, and the counts are turned round afterwards.
    """
    baskets = (
        _dated(sales).where(F.col("product_id").isNotNull()).select("customer_id", "order_date", "product_id").distinct()
    )
    others = baskets.withColumnRenamed("product_id", "other")
    pairs = (
        baskets.join(others, ["customer_id", "order_date"])
        .where(F.col("product_id") < F.col("other"))
        .groupBy("product_id", "other")
        .agg(F.count("*").alias("basket_count"))
    )
    ways = F.array(
        F.struct(F.col("product_id"), F.col("other").alias("other_product_id")),
        F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("other_product_id")),
    )
    best = top_n_per_group(
        pairs.select(F.inline(ways), "basket_count"), ["product_id"], [F.desc("basket_count"), F.asc("other_product_id")], n
    )
    held = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    return best.join(held, "product_id").select(
        "product_id",
        "rank",
        "other_product_id",
        "basket_count",
        (F.lit(100.0) * F.col("basket_count") / F.col("baskets")).alias("share_pct"),
    )


CUSTOMER_COHORTS_SQL = """
WITH monthly AS (
    SELECT customer_id, date_trunc('month', order_date) AS start, sum(total_amount) AS raw
    FROM transactions WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), firsts AS (
    SELECT customer_id, min(start) AS first FROM monthly GROUP BY ALL
), cohorts AS (
    SELECT first, count(*) AS customers FROM firsts GROUP BY ALL
)
SELECT strftime(first, '%Y-%m') AS cohort_month, strftime(start, '%Y-%m') AS month,
    CAST(date_diff('month', first, start) AS INT) AS months_since_first, customers AS cohort_customers,
    count(*) AS active_customers, 100::DOUBLE * count(*) / customers AS retention_pct, round(sum(raw), 2) AS revenue
FROM monthly JOIN firsts USING (customer_id) JOIN cohorts USING (first)
GROUP BY first, start, customers
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH dated AS (
    SELECT * FROM transactions WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), customers AS (
    SELECT customer_id, date_diff('day', max(order_date), (SELECT max(order_date) FROM dated)) AS recency_days,
        count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue, count(*) OVER () AS everyone
    FROM dated GROUP BY customer_id
)
SELECT customer_id, CAST(recency_days AS INT) AS recency_days, order_count, revenue,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone AS INT) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone AS INT) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // everyone AS INT) AS monetary_score
FROM customers
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT DISTINCT customer_id, order_date, product_id FROM transactions
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), held AS (
    SELECT product_id, count(*) AS baskets FROM baskets GROUP BY ALL
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS basket_count
    FROM baskets a JOIN baskets b USING (customer_id, order_date) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, other_product_id) AS INT) AS rank,
    other_product_id, basket_count, 100::DOUBLE * basket_count / baskets AS share_pct
FROM pairs JOIN held USING (product_id) QUALIFY rank <= 5
"""
