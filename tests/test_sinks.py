"""Key/value views, CSV export and read-back, and the fixed-schema CSV load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.schema import SALES_HEADER, SALES_SCHEMA
from tillroll.sources.csv import typed_sales_from_lines


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def test_line_jobs_refuse_missing_locations(spark):
    with pytest.raises(ValueError):
        jobs.product_count_job(spark, "", "/tmp/x")
    with pytest.raises(ValueError):
        jobs.category_revenue_job(spark, "/tmp/x", None)


def test_product_count_job_over_files(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(os.path.join(root, "in", "day=1"))
    with open(os.path.join(root, "in", "day=1", "a.csv"), "w", newline="") as fh:
        fh.write(SALES_HEADER + "\r\n")
        fh.write("O1,C1, P1 ,Home,1,0,2,UPI,2024-01-01,1,North,No,1.00,1,1,30,Male\r\n")
        fh.write("O2,C1,P1,Home,1,0,x,UPI,2024-01-01,1,North,No,1.00,1,1,30,Male\r\n")
    with open(os.path.join(root, "in", "b.csv"), "w") as fh:
        fh.write("O3,C1,P2,Home,1,0,3,UPI,2024-01-01,1,North,No,1.00,1,1,30,Male\n\n")
    result = jobs.product_count_job(spark, os.path.join(root, "in"), os.path.join(root, "out"))
    assert {r.product_id: r.total_quantity for r in result.view.collect()} == {"P1": 2, "P2": 3}
    assert result.counters["malformed"] == 1
    parts = sorted(p for p in os.listdir(os.path.join(root, "out")) if p.startswith("part"))
    with open(os.path.join(root, "out", parts[0])) as fh:
        assert fh.readline() == "P1\t2\n"


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up rows with a comma, quotes, a line break and surrounding spaces.
    rows = [
        ("O1", " C1 ", "P1", 'Home, "Garden"', Decimal("1.50"), Decimal("0.05"), 2, "line\nbreak",
         dt.date(2024, 2, 29), 3, "North", "Yes", Decimal("2.85"), Decimal("2.00"), Decimal("-0.10"), 30, "Other"),
        ("O2", None, None, None, None, None, None, "x" * 5000, None, None, None, None, None, None, None, None, None),
        ("O3", "", "P3", "Toys", None, None, 1, " ", None, None, "", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sales")
    first = jobs.export_sales_csv(spark, df, out)
    second = jobs.export_sales_csv(spark, df.limit(1), out)
    assert second.view.count() == 1
    again = jobs.export_sales_csv(spark, df, out).view
    # Empty strings come back as null; everything else unchanged.
    expected = df.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert first.output == out


def test_typed_load_honours_quotes_and_nulls_bad_fields(spark):
    lines = [
        SALES_HEADER,
        'O1,C1,P1,"Home, Garden",12.345,0.05,+3,UPI,2024-02-29,3,North,Yes,10.00,2,1,30,Male',
        "O2,C2,P2,Toys,abc,1e2,3.0,COD,2023-02-30,x,South,No,1e2,-,1,150,Female,extra",
        "   ",
        'O3,C3,P3,"say ""hi""",1,0,1\r',
    ]
    got = {r.line_no: r for r in typed_sales_from_lines(lines_df(spark, lines)).collect()}
    assert sorted(got) == [2, 3, 5]
    assert got[2].category == "Home, Garden" and got[2].price == Decimal("12.35") and got[2].quantity == 3
    assert got[2].order_date == dt.date(2024, 2, 29)
    r3 = got[3]
    assert (r3.price, r3.discount, r3.quantity, r3.order_date, r3.delivery_time_days, r3.total_amount) == (None,) * 6
    assert r3.customer_age == 150 and r3.customer_gender == "Female"
    assert got[5].category == 'say "hi"' and got[5].quantity == 1 and got[5].payment_method is None
