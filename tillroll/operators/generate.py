"""Repeatable synthetic sales rows in the 17-column layout, generated in parallel.

Row ``i`` is built only from ``i`` and the seed: every draw is a hash of
(seed, i, column name) mapped to a uniform number in [0, 1). The same n and seed
therefore give the same rows however ``spark.range`` splits the work, and rows
are produced by executors without a driver-side random stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import number_rows
from tillroll.operators.validation import bounded_broadcast
from tillroll.schema import SALES_FIELDS

# Value domains of the generated sales.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "UPI", "COD"]
REGIONS = ["North", "South", "East", "West"]
GENDERS = ["Male", "Female", "Other"]
# Units per order 1..5 with these weights (percent).
QUANTITY_WEIGHTS = [55, 25, 10, 6, 4]
RETURN_PROBABILITY = 0.05
FIRST_ORDER_ID = 100_000
CUSTOMER_IDS = (10_000, 30_000)
PRODUCT_IDS = (200_000, 205_000)
FIRST_DATE = "2023-01-01"
DAYS = 1096  # 2023-01-01 .. 2025-12-31
DISCOUNT_STEPS = 7  # 0.00, 0.05, ..., 0.30
MARGIN_RATE = (-0.10, 0.40)
SHIPPING = (2.0, 12.0)
AGES = (18, 70)
DELIVERY_DAYS = (1, 10)

_TWO_53 = float(2**53)


def uniform(seed: int, column: str) -> Column:
    """Uniform [0, 1) draw for the current row, fixed by (seed, id, column)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(column))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def pick(values: list[str], u: Column) -> Column:
    """Uniform choice from a fixed list."""
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def integer_between(lo: int, hi: int, u: Column) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.least(F.floor(u * (hi - lo + 1)), F.lit(hi - lo))).cast("int")


def weighted_quantity(u: Column) -> Column:
    total = float(sum(QUANTITY_WEIGHTS))
    expr = None
    cumulative = 0.0
    for units, weight in enumerate(QUANTITY_WEIGHTS[:-1], start=1):
        cumulative += weight / total
        expr = F.when(u < cumulative, units) if expr is None else expr.when(u < cumulative, units)
    return expr.otherwise(len(QUANTITY_WEIGHTS)).cast("int")


def generate_sales(
    spark: SparkSession,
    bands: DataFrame,
    n: int = 500_000,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic sales rows; categories and their price bands come from ``bands``.

    ``partitions`` only changes how the work is split, never the rows.
    """
    numbered = number_rows(
        bands.select("category", F.col("min_price").cast("double").alias("lo"), F.col("max_price").cast("double").alias("hi")),
        [F.asc("category"), F.asc("lo"), F.asc("hi")],
        "band_no",
    )
    n_bands = numbered.count()
    if not n_bands:
        raise ValueError("need at least one price band")

    def u(name: str) -> Column:
        return uniform(seed, name)

    band_no = F.least(F.floor(u("category") * n_bands), F.lit(n_bands - 1)).cast("int") + 1
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    base = ids.withColumn("_band", band_no).join(bounded_broadcast(numbered), F.col("_band") == F.col("band_no"))
    price = F.round(F.col("lo") + (F.col("hi") - F.col("lo")) * u("price"), 2).cast("decimal(12,2)")
    discount = (F.floor(u("discount") * DISCOUNT_STEPS) * 5).cast("decimal(4,0)") / F.lit(100)
    quantity = weighted_quantity(u("quantity"))
    rate = F.round(F.lit(MARGIN_RATE[0]) + (MARGIN_RATE[1] - MARGIN_RATE[0]) * u("margin"), 4).cast("decimal(6,4)")
    typed = base.select(
        "id",
        F.concat(F.lit("O"), (F.col("id") + FIRST_ORDER_ID).cast("string")).alias("order_id"),
        F.concat(F.lit("C"), integer_between(*CUSTOMER_IDS, u("customer")).cast("string")).alias("customer_id"),
        F.concat(F.lit("P"), integer_between(*PRODUCT_IDS, u("product")).cast("string")).alias("product_id"),
        "category",
        price.alias("price"),
        discount.cast("decimal(4,2)").alias("discount"),
        quantity.alias("quantity"),
        pick(PAYMENT_METHODS, u("payment")).alias("payment_method"),
        F.date_add(F.lit(FIRST_DATE).cast("date"), integer_between(0, DAYS - 1, u("date"))).alias("order_date"),
        integer_between(*DELIVERY_DAYS, u("delivery")).alias("delivery_time_days"),
        pick(REGIONS, u("region")).alias("region"),
        F.when(u("returned") < RETURN_PROBABILITY, "Yes").otherwise("No").alias("returned"),
        F.round(
            F.lit(SHIPPING[0]) + (SHIPPING[1] - SHIPPING[0]) * u("shipping"), 2
        ).cast("decimal(12,2)").alias("shipping_cost"),
        rate.alias("_rate"),
        integer_between(*AGES, u("age")).alias("customer_age"),
        pick(GENDERS, u("gender")).alias("customer_gender"),
    )
    exact_total = F.col("price") * F.col("quantity").cast("decimal(10,0)") * (F.lit(1) - F.col("discount"))
    priced = typed.withColumn("total_amount", F.round(exact_total, 2).cast("decimal(18,2)"))
    # Keep the rounded margin inside [low × amount, high × amount] (amounts are positive).
    total = F.col("total_amount")
    upper = F.floor(total * F.lit(int(round(MARGIN_RATE[1] * 100)))) / F.lit(100)
    lower = F.ceil(total * F.lit(int(round(MARGIN_RATE[0] * 100)))) / F.lit(100)
    margin = F.least(F.greatest(F.round(total * F.col("_rate"), 2), lower), upper)
    priced = priced.withColumn("profit_margin", margin.cast("decimal(18,2)"))
    return priced.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in SALES_FIELDS])
