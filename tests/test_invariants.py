"""Invariants: the raw-line and typed paths agree on clean data, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tillroll.operators import ingest, reports, windows
from tillroll.plans.jobs import product_totals_from_lines
from tillroll.schema import SALES_HEADER
from tillroll.sources.csv import typed_sales_from_lines

CATEGORIES = ["Electronics", "Fashion", "Home", "Beauty", "Grocery", "Sports", "Toys"]


def clean_lines(n: int, seed: int = 3) -> list[str]:
    rnd = random.Random(seed)
    out = [SALES_HEADER]
    for i in range(n):
        qty = rnd.randint(-2, 9)
        price = rnd.randint(100, 9999) / 100
        out.append(
            f"O{i},C{rnd.randint(1, 50)},P{rnd.randint(1, 40)},{rnd.choice(CATEGORIES)},{price},0.05,{qty},UPI,"
            f"2024-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)},3,North,{rnd.choice(['Yes', 'No'])},"
            f"{round(price * qty * 0.95, 2)},2.00,1.00,30,Male"
        )
    return out


def as_lines(spark, lines, partitions=1):
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )
    return df.repartition(partitions) if partitions > 1 else df


def test_raw_line_and_typed_paths_agree(spark):
    lines = as_lines(spark, clean_lines(2000))
    raw_units = as_multiset(tuple(r) for r in product_totals_from_lines(lines).collect())
    typed = typed_sales_from_lines(lines)
    typed_units = as_multiset(tuple(r) for r in reports.product_quantity(typed).collect())
    assert raw_units == typed_units
    raw_revenue = (
        ingest.parse_category_amount(lines)
        .groupBy("category")
        .agg(F.round(F.sum("amount"), 2).alias("revenue"))
    )
    typed_revenue = reports.category_revenue(typed)
    assert as_multiset(tuple(r) for r in raw_revenue.collect()) == as_multiset(
        tuple(r) for r in typed_revenue.collect()
    )


def test_results_do_not_depend_on_partitioning(spark):
    base = typed_sales_from_lines(as_lines(spark, clean_lines(3000, seed=11)))
    jobs = [
        reports.ranked_categories,
        reports.ranked_return_rates,
        reports.top_products,
        reports.busiest_months,
        lambda df: reports.top_products_per_category(df, 3),
        reports.category_scorecard,
    ]
    for job in jobs:
        results = [as_multiset(tuple(r) for r in job(base.repartition(p)).collect()) for p in (1, 3, 7)]
        assert results[0] == results[1] == results[2]


def test_window_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    path = os.path.join(data_root, "sf0.01", "txn_feed.parquet")
    feed = spark.read.parquet(path)
    results = [
        as_multiset(tuple(r) for r in windows.top_per_window(windows.sliding_product_quantity(feed.repartition(p))).collect())
        for p in (1, 5)
    ]
    assert results[0] == results[1]
