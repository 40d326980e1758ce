"""The probability that an order is returned, learned from past orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import LABELS, spelled

# Numbers that the model reads, with the range that absurd values are cut to.
RANGES = {"discount": (0, 1), "quantity": (0, 10), "delivery_time_days": (0, 30), "customer_age": (0, 100)}


def order_features() -> dict[str, Column]:
    """What the model knows of an order: its labels, and its numbers with a mark for a missing one."""
    out = {}
    for column in ("category", "payment_method", "region", "customer_gender"):
        for label in LABELS[column]:
            out[f"{column} {label}"] = F.coalesce(spelled(column) == label, F.lit(False))
    for column, (low, high) in RANGES.items():
        value = F.least(F.greatest(F.col(column).cast("double"), F.lit(float(low))), F.lit(float(high)))
        out[column] = F.coalesce(value, F.lit(0.0))
        out[f"no {column}"] = F.col(column).isNull()
    price = F.log1p(F.greatest(F.col("price").cast("double"), F.lit(0.0)))
    out["price"] = F.coalesce(price, F.lit(0.0))
    out["no price"] = F.col("price").isNull()
    return {name.replace(" ", "_").lower(): value.cast("double") for name, value in out.items()}


def return_risk(sales: DataFrame, split_date: str = "2025-07-01", most_rows: int = 2_000_000) -> DataFrame:
    """Every row with ``return_probability``, by a logistic regression over earlier orders.

    It learns from the rows dated before ``split_date``, of which a hash picks about
    ``most_rows`` if there are more. A row is a return if ``returned`` is exactly ``Yes``.
    If the earlier rows hold no return, or nothing else, all rows get the same probability.
    """
    features = order_features()
    is_return = F.coalesce(F.col("returned") == "Yes", F.lit(False)).cast("double")
    past = sales.where(F.col("order_date") < F.lit(split_date).cast("date"))
    rows, returns = past.agg(F.count("*"), F.coalesce(F.sum(is_return), F.lit(0.0))).first()
    odds = F.log(F.lit((returns + 1) / (rows + 20 - returns)))
    if 0 < returns < rows:
        share = F.pmod(F.xxhash64("order_id", "customer_id"), F.lit(1_000_000)) / 1_000_000
        sample = past.where(share < F.lit(most_rows / rows)) if rows > most_rows else past
        taught = sample.select(is_return.alias("label"), *[value.alias(name) for name, value in features.items()])
        vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(taught)
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.select("label", "features"))
        odds = F.lit(float(model.intercept))
        for value, weight in zip(features.values(), model.coefficients, strict=True):
            odds = odds + value * float(weight)
    return sales.select(
        "order_id", "order_date", "category", "returned",
        (1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))).alias("return_probability"),
    )
