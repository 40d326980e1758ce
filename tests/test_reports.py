"""Sales reports: reference SQL on real tables, plus hand-built numeric edges."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators import reports as R
from tillroll.operators import summary as S
from tillroll.operators.ranking import number_rows
from tillroll.plans import reports as report_plans
from tillroll.schema import SALES_SCHEMA

CASES = [
    ("product_quantity", R.PRODUCT_QUANTITY_SQL),
    ("top_products", R.TOP_PRODUCTS_SQL),
    ("ranked_categories", R.RANKED_CATEGORIES_SQL),
    ("category_revenue_share", R.CATEGORY_REVENUE_SHARE_SQL),
    ("busiest_months", R.BUSIEST_MONTHS_SQL),
    ("ranked_return_rates", R.RANKED_RETURN_RATES_SQL),
    ("distinct_counts", R.DISTINCT_COUNTS_SQL),
    ("category_scorecard", R.CATEGORY_SCORECARD_SQL),
    ("monthly_category_revenue", R.MONTHLY_CATEGORY_REVENUE_SQL),
    ("top_products_per_category", R.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("top_products_per_month", R.TOP_PRODUCTS_PER_MONTH_SQL),
    ("monthly_return_rate", R.MONTHLY_RETURN_RATE_SQL),
    ("product_revenue", R.PRODUCT_REVENUE_SQL),
    ("sales_sql_report", S.SALES_SQL_REPORT_SQL),
    ("local_sales_summary", S.LOCAL_SALES_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_reference_sql(spark, data_dir, duck_for, name, sql):
    assert_same_rows(getattr(report_plans, name)(spark, data_dir), duck_for(data_dir), sql)


def sales_rows(spark, rows):
    """Sales rows from (product_id, category, quantity, total_amount, returned) tuples."""
    full = []
    for i, (product, category, qty, amount, returned) in enumerate(rows):
        full.append(
            (f"O{i}", "C1", product, category, None, None, qty, None, None, None, None, returned,
             None if amount is None else Decimal(amount), None, None, None, None)
        )
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_sums_never_wrap(spark):
    df = sales_rows(spark, [("P1", "Home", 2147483647, "1.00", "No")] * 2)
    assert R.product_quantity(df).first().total_quantity == 4294967294


def test_return_rate_rounds_half_to_even(spark):
    rows = [("P1", "A", 1, "1.00", "Yes")] + [("P1", "A", 1, "1.00", "No")] * 15
    rows += [("P1", "B", 1, "1.00", "Yes")] * 3 + [("P1", "B", 1, "1.00", "no")] * 13
    rows += [("P1", "C", 1, "1.00", None), ("P1", "C", 1, "1.00", " Yes"), ("P1", "C", 1, "1.00", "yes")]
    rates = {r.category: r.return_rate_pct for r in R.return_rate(sales_rows(spark, rows)).collect()}
    assert rates == {"A": 6.2, "B": 18.8, "C": 0.0}


def test_null_keys_and_null_sums(spark):
    rows = [(None, None, None, None, "No"), ("P1", "Home", 2, "1.25", "No"), ("P1", "Home ", None, None, "No")]
    df = sales_rows(spark, rows)
    revenue = {r.category: r.revenue for r in R.category_revenue(df).collect()}
    assert revenue == {None: None, "Home": Decimal("1.25"), "Home ": None}
    ranked = [(r.rank, r.category) for r in R.ranked_categories(df).orderBy("rank").collect()]
    assert ranked == [(1, "Home"), (2, None), (3, "Home ")] or ranked == [(1, "Home"), (2, "Home "), (3, None)]
    shares = {r.category: r.share_pct for r in R.category_revenue_share(df).collect()}
    assert shares["Home"] == pytest.approx(100.0) and shares[None] is None


def test_ranked_categories_orders_null_revenue_last(spark):
    df = sales_rows(spark, [("P1", "B", 1, None, "No"), ("P1", "A", 1, "5.00", "No"), (None, None, 1, "5.00", "No")])
    ranked = [(r.rank, r.category) for r in R.ranked_categories(df).orderBy("rank").collect()]
    assert ranked == [(1, "A"), (2, None), (3, "B")]


def test_number_rows_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(f"k{rnd.randrange(10**9):09d}", rnd.randrange(50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").dropDuplicates(["k"]).repartition(6)
    order = [F.desc("v"), F.asc("k")]
    got = {r.k: r.rank for r in number_rows(df, order).collect()}
    want = {r.k: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def dated_sales(spark):
    """Six rows made up for the tests, with a tie, a repeated row and nulls."""
    rows = [("O1", "P2", "A", 3, "10.00", "2024-01-05"), ("O1", "P2", "A", 3, "10.00", "2024-01-05"), ("O2", "P1", "B", 6, "2.50", "2024-02-01"),
            ("O3", "P3", None, 9, None, "2024-02-29"), ("O4", None, "B", 1, "1.00", None), ("O5", "P4", "B", None, "4.00", "2024-03-01")]
    return spark.createDataFrame(rows, "order_id string, product_id string, category string, quantity int, amount string, day string").select(
        "order_id", "product_id", "category", "quantity", F.col("amount").cast("decimal(18,2)").alias("total_amount"), F.col("day").cast("date").alias("order_date")
    )


def test_reports_by_hand(spark):
    df = dated_sales(spark)
    assert [tuple(r) for r in R.top_products(df, 3).orderBy("rank").collect()] == [(1, "P3", 9), (2, "P1", 6), (3, "P2", 6)]
    months = {"2024-01": (2, Decimal("20.00")), "2024-02": (2, Decimal("2.50")), "2024-03": (1, Decimal("4.00")), None: (1, Decimal("1.00"))}
    assert {r.month: (r.order_count, r.revenue) for r in R.monthly_activity(df).collect()} == months
    assert [(r.rank, r.month) for r in R.busiest_months(df, 3).orderBy("rank").collect()] == [(1, "2024-01"), (2, "2024-02"), (3, "2024-03")]
    assert tuple(R.distinct_counts(df).first()) == (4, 2) and R.transaction_count(df).first()[0] == 6
    best = [tuple(r) for r in R.top_products_per_category(df, 1).orderBy("category").collect()]
    assert best == [(None, 1, "P3", 9), ("A", 1, "P2", 6), ("B", 1, "P1", 6)]
