"""Customer reports, the dashboard cube, the monthly close and the check of live sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows
from tillroll.operators import books, customers
from tillroll.plans import books as book_plans
from tillroll.plans import customers as customer_plans
from tillroll.schema import SALES_COLUMNS, SALES_SCHEMA

CASES = [
    (customer_plans.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    (customer_plans.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (customer_plans.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (book_plans.sales_dashboard_cube, books.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, data_dir, duck_for, job, sql):
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def sales(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in SALES_COLUMNS) for r in rows], SALES_SCHEMA)


def bought(customer, product, day, amount="1.00", **more):
    return {
        "customer_id": customer, "product_id": product, "order_date": day and dt.date.fromisoformat(day),
        "total_amount": amount and Decimal(amount), **more,
    }


def test_customers_on_rows_worked_out_by_hand(spark):
    rows = sales(
        spark,
        bought("C1", "P1", "2025-01-31", "5.00"),
        bought("C1", "P2", "2025-01-31", None),
        bought("C1", "P2", "2025-01-31", None),
        bought("C1", "P1", "2025-03-01", "2.50"),
        bought("C2", "P1", "2025-01-02", "7.50"),
        bought("C3", "P3", None),
        bought(None, "P3", "2025-01-31"),
    )
    cohorts = {tuple(r) for r in customers.customer_cohorts(rows).collect()}
    assert cohorts == {
        ("2025-01", "2025-01", 0, 2, 2, 100.0, Decimal("12.50")),
        ("2025-01", "2025-03", 2, 2, 1, 50.0, Decimal("2.50")),
    }
    scores = {tuple(r) for r in customers.customer_rfm_scores(rows).collect()}
    # Both have spent the same, so neither is worse.
    assert scores == {("C1", 0, 4, Decimal("7.50"), 3, 3, 1), ("C2", 58, 1, Decimal("7.50"), 1, 1, 1)}
    together = {tuple(r) for r in customers.products_bought_together(rows).collect()}
    assert together == {("P1", 1, "P2", 1, 100 / 3), ("P2", 1, "P1", 1, 100.0)}


def test_nothing_sold(spark):
    none = sales(spark)
    for report in (customers.customer_cohorts, customers.customer_rfm_scores, customers.products_bought_together):
        assert report(none).collect() == []
    assert books.monthly_close(none).collect() == []


def test_monthly_close_keeps_returned_sales_apart(spark):
    cost = {"shipping_cost": Decimal("3.00"), "profit_margin": Decimal("4.00")}
    rows = sales(
        spark,
        bought("C1", "P1", "2025-01-31", "10.00", returned="Yes", **cost),
        bought("C1", "P1", "2025-01-01", "20.00", returned="yes", **cost),
        bought("C1", "P1", None, None, returned=None),
    )
    got = {tuple(r) for r in books.monthly_close(rows).collect()}
    money = [Decimal(x) for x in ("30.00", "20.00", "6.00", "4.00")]
    assert got == {("2025-01", 2, 1, *money), (None, 1, 0, *[Decimal("0.00")] * 4)}


def test_monthly_close_counts_every_current_order(spark, data_dir):
    from tillroll.plans.orders import current_orders

    closed = book_plans.monthly_sales_close(spark, data_dir).collect()
    assert sum(r["order_count"] for r in closed) == current_orders(spark, data_dir).count()


def line(order, product, quantity):
    return (f"{order},C1,{product},Toys,2.00,0.00,{quantity},UPI,2025-01-01,3,North,No,4.00,1.00,1.00,30,Male",)


def test_live_sales_that_never_landed(spark):
    feed = [line("O1", "P1", 2), line("O2", "P1", "+3"), line("O3", "P1", 1), line("O4", "P1", 1), line("O4", "P1", 1), line(" ", "P9", 1), ("O5,short",)]
    landed = [line(" O1", "P1", 2), line("O2", "P1 ", 3), line("O3", "P1", 4), line("O3", "P2", 1), line("", "P9", 1)]
    found = books.unlanded_sales(spark.createDataFrame(feed, "line string"), spark.createDataFrame(landed, "line string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", "P9", 1, "missing"),
        ("O3", "P1", 1, "different"),
        ("O4", "P1", 1, "missing"),
    ]
    both = spark.createDataFrame(feed + landed, "line string")
    assert [r["order_id"] for r in books.unlanded_sales(spark.createDataFrame(feed, "line string"), both).collect()] == [""]


def test_cube_counts_customers_of_one_choice_at_a_time(spark):
    day = dt.date(2025, 1, 5)
    rows = [(day, "A", "North", "c1", 1), (day, "A", None, "c1", 2), (day, None, "North", "c2", 3), (day, "A", "North", None, 4)]
    sales = spark.createDataFrame(rows, "order_date date, category string, region string, customer_id string, quantity int")
    sales = sales.selectExpr("*", "cast(quantity as decimal(12, 2)) as total_amount", "'No' as returned")
    cube = books.sales_cube(sales)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    got = {tuple(r)[:6]: (r["order_count"], r["total_quantity"], r["customer_count"]) for r in cube.collect()}
    assert len(got) == cube.count() == 1 + 1 + 2 + 2 + 2 + 2 + 3 + 3
    assert got[False, False, False, None, None, None] == (4, 10, 2)
    assert got[False, True, False, None, None, None] == (1, 3, 1)
    assert got[False, True, True, None, "A", "North"] == (2, 5, 1)
    assert books.sales_cube(sales.limit(0)).count() == 0
