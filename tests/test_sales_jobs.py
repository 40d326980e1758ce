"""Cleaning, forecasts, spike episodes and merged totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillroll.operators import windows as W
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.returns import return_risk
from tillroll.plans import jobs, reports
from tillroll.schema import SALES_COLUMNS, SALES_SCHEMA


def sales(spark, *rows):
    """Rows made up for the tests; columns not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SALES_COLUMNS) for r in rows], SALES_SCHEMA)


def test_cleaning_by_hand(spark):
    table = sales(
        spark,
        {"order_id": " o1\t", "product_id": "p200é", "category": "HOME ", "returned": "y", "payment_method": "upi", "price": Decimal("1.50")},
        {"order_id": "O1", "product_id": "P200é", "category": "Home", "returned": "Yes", "payment_method": "UPI", "price": Decimal("1.50")},
        {"order_id": "O1", "category": "home, garden", "returned": "maybe", "region": " \r\n"},
        {},
        {"region": ""},
    )
    cleaned = clean_sales(table)
    got = {tuple(r[c] for c in ("order_id", "product_id", "category", "returned", "payment_method", "region")) for r in cleaned.collect()}
    assert got == {
        ("O1", "P200é", "Home", "Yes", "UPI", None),
        ("O1", None, "home, garden", "maybe", None, None),
        (None,) * 6,
    }
    assert cleaned.count() == 3 and cleaned.schema == SALES_SCHEMA


def test_cleaning_again_changes_nothing(spark, data_dir):
    once = jobs.clean_sales_table_query(spark, data_dir)
    assert clean_sales(once.union(once)).exceptAll(once).isEmpty() and clean_sales(once).count() == once.count()


def test_forecast_beats_last_year_and_nothing(spark, data_root):
    data = f"{data_root}/sf0.1"
    found = reports.product_demand_forecast(spark, data)
    last_year = (
        spark.read.parquet(f"{data}/transactions.parquet")
        .groupBy("product_id", F.date_format(F.add_months("order_date", 12), "yyyy-MM").alias("month"))
        .agg(F.sum("quantity").alias("before"))
    )
    actual = F.col("actual_quantity")
    errors = found.join(last_year, ["product_id", "month"], "left").agg(
        F.sum(F.pow(F.col("forecast_quantity") - actual, 2)),
        F.sum(F.pow(actual, F.lit(2))),
        F.sum(F.pow(F.coalesce("before", F.lit(0)) - actual, 2)),
    ).first()
    assert errors[0] < errors[1] and errors[0] < errors[2]


def test_return_risk_beats_the_category_rate(spark, data_root):
    data = f"{data_root}/sf0.1"
    scores = reports.return_risk_scores(spark, data)
    returned, later = F.coalesce(F.col("returned") == "Yes", F.lit(False)), F.col("order_date") >= "2025-07-01"
    rates = scores.where(~later).groupBy("category").agg(((F.count_if(returned) + 1) / (F.count("*") + 20)).alias("rate"))

    def loss(p):
        return F.avg(-F.log(F.when(returned, p).otherwise(1 - p)))

    joined = scores.where(later).join(rates.withColumnRenamed("category", "of"), F.col("category").eqNullSafe(F.col("of")))
    found, plain = joined.agg(loss(F.col("return_probability")), loss(F.col("rate"))).first()
    assert found < plain


def test_return_risk_without_returns_or_rows(spark):
    rows = [{"order_id": "O1", "order_date": dt.date(2024, 1, 1), "returned": "No", "quantity": -5}, {"category": "Toys"}]
    for table, n in ((sales(spark, *rows), 2), (sales(spark), 0)):
        got = return_risk(table).collect()
        assert len(got) == n and all(0 < r.return_probability < 1 for r in got)
    one = [{"order_date": dt.date(2024, 1, 1), "returned": r, "price": Decimal("2.00")} for r in ("Yes", "No", None)]
    assert {0 < r.return_probability < 1 for r in return_risk(sales(spark, *one, {})).collect()} == {True}


def test_touching_alerts_are_one_episode(spark):
    def at(second):
        return dt.datetime(2025, 6, 1, 8, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)

    # Two sales 50 seconds apart: the last window of one ends where the next one's first begins.
    feed = spark.createDataFrame(
        [(i, at(s), at(s), f"O{i},C1, P1 ,Toys,5,0,{q}") for i, (s, q) in enumerate([(25, 60), (75, 70), (200, 51), (201, -1), (209, 1)])],
        "seq long, received_at timestamp, stored_at timestamp, line string",
    )
    alerts = W.spikes(W.top_per_window(W.sliding_product_quantity(feed)))
    start = at(0).timestamp()
    rows = W.spike_episodes(feed, alerts).select(
        "product_id", F.unix_seconds("episode_start") - int(start), F.unix_seconds("episode_end") - int(start), "alert_count", "peak_quantity", "total_quantity"
    )
    assert sorted(map(tuple, rows.collect())) == [("P1", 0, 100, 6, 70, 130), ("P1", 180, 230, 3, 51, 51)]


def test_orders_on_landed_lines_count_once(spark):
    lines = spark.createDataFrame([("O1,C1,P1,Toys,5,0,3",), ("O2,C1,P1,Toys,5,0,x",), (",C1,P2,Toys,5,0,1",)], "line string")
    feed = spark.createDataFrame(
        [(" O1 ,C1,P1,Toys,5,0,3",), ("O2,C1,P1,Toys,5,0,4",), ("O2,C1,P1,Toys,5,0,4",), (",C1,P2,Toys,5,0,-1",), ("O9,C1,P3,Toys,5,0,2",)],
        "line string",
    )
    got = sorted(map(tuple, jobs.merge_product_totals(lines, feed).collect()))
    assert got == [("P1", 3, 8, 11), ("P2", 1, -1, 0), ("P3", 0, 2, 2)]
