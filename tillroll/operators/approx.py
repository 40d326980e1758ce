"""Approximate counts and heavy hitters.

Distinct counts use Spark's DataSketches HyperLogLog aggregates
(``hll_sketch_agg``): each task builds a fixed-size sketch and only sketches are
shuffled, instead of every distinct value as an exact count needs. A sketch is
one binary value, so it also keeps the aggregation buffer small (a register-per-
field sketch makes wide buffers that are slow to compile) and could be stored
and merged later with ``hll_union_agg``. Small sets are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.windows import WINDOW_LENGTH, WINDOW_SLIDE, ok_feed_products

# Sketch size: 2^14 buckets, a relative standard error of about 0.8 %, so a 5 %
# error bound lies more than six standard errors away.
SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-null values of text column ``col`` (an aggregate).

    A sketch skips empty strings, so every value gets a character in front.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k))


def approx_distinct_counts(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-null products, customers and categories."""
    return sales.agg(
        distinct_estimate("product_id", lg_k).alias("products"),
        distinct_estimate("customer_id", lg_k).alias("customers"),
        distinct_estimate("category", lg_k).alias("categories"),
    )


def heavy_hitters(sales: DataFrame, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Products holding at least ``phi`` of all positive units, with their units.

    The per-product sums aggregate partially in every task, so only one small row
    per (task, product) is shuffled, and the total comes from the same aggregate as
    a scalar subquery. The estimates are exact, which satisfies any ``epsilon``:
    every product at or above ``phi`` is reported and none below it.
    """
    if not 0 <= epsilon <= phi:
        raise ValueError("need 0 <= epsilon <= phi")
    units = sales.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per = units.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("estimated_quantity"))
    total = per.select(F.sum("estimated_quantity")).scalar()
    return per.where(F.col("estimated_quantity").cast("double") >= F.lit(phi) * total.cast("double"))


def approx_window_distinct_products(
    feed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct products per sliding window of the feed's ok rows."""
    rows = ok_feed_products(feed).withColumn("_w", F.window("received_at", length, slide))
    return rows.groupBy("_w").agg(
        distinct_estimate("product_id", lg_k).alias("distinct_products")
    ).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "distinct_products",
    )


# Exact counts (DuckDB SQL) that the estimates are checked against.
EXACT_DISTINCT_COUNTS_SQL = """
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT category) AS BIGINT) AS categories
FROM transactions
"""

EXACT_HEAVY_HITTERS_SQL = """
WITH per AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS q FROM transactions
             WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1)
SELECT product_id, q AS estimated_quantity FROM per
WHERE q >= 0.01 * (SELECT sum(q) FROM per)
"""
