"""Steps on raw lines and sales rows, with the expected rows written out. All rows are made up."""

from __future__ import annotations

from decimal import Decimal as D

from tillroll.operators import ingest, reports, validation
from tillroll.schema import SALES_HEADER

GOOD = "O1,C1, P1 ,Toys,5,0,3,UPI,2024-01-01,3,North,No,14.50,2,1,30,Male\r"
BAD = "O2,C1,P2,Toys,5,0,2.0,UPI,2024-01-01,3,North,No,n/a,2,1,30,Male"
NO_PRODUCT = "O4,C1,,Home,5,0,1,UPI,2024-01-01,3,North,No,7,,,,"
LINES = [SALES_HEADER, GOOD, BAD, "", "O3,C1,P3,,", NO_PRODUCT]


def numbered(spark):
    rows = [("f.csv", i, line) for i, line in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_headers_fields_and_valid_rows(spark):
    lines = numbered(spark)
    assert [tuple(r) for r in ingest.drop_headers(lines).collect()] == [("f.csv", i, LINES[i - 1]) for i in range(2, 7)]
    fields = {r["line_no"]: (r["fields"], r["field_count"]) for r in ingest.split_lines(lines).collect()}
    assert fields[2] == (GOOD.rstrip("\r").split(","), 17) and fields[1][1] == 17
    assert fields[4] == ([""], 1) and fields[5] == (["O3", "C1", "P3"], 3)
    assert fields[6] == (["O4", "C1", "", "Home", "5", "0", "1", "UPI", "2024-01-01", "3", "North", "No", "7"], 13)
    assert sorted(map(tuple, ingest.valid_rows(lines).collect())) == [
        ("f.csv", 2, "category", "Toys", D("14.5")),
        ("f.csv", 2, "product", "P1", D(3)),
        ("f.csv", 6, "category", "Home", D(7)),
    ]


def test_return_rates_and_prices(spark):
    rows = [
        ("O1", "Toys", "Yes", D("10.00"), D("0.05"), 3),
        ("O2", "Toys", "No", D("9.99"), D("0.15"), 1),
        ("O3", "Home", "No", D("1.00"), None, 2),
        ("O4", None, "Yes", D("3.33"), D("0.10"), -1),
        ("O5", "Toys", None, D("2.00"), D("0.00"), 1),
    ]
    sales = spark.createDataFrame(rows, "order_id string, category string, returned string, price decimal(12,2), discount decimal(4,2), quantity int")
    ranked = [(r[0], r[1], float(r[2])) for r in reports.ranked_return_rates(sales).orderBy("rank").collect()]
    assert ranked == [(1, None, 100.0), (2, "Toys", 33.3), (3, "Home", 0.0)]
    priced = {r["order_id"]: r["net_amount"] for r in validation.reprice_orders(sales).collect()}
    assert priced == {"O1": D("28.50"), "O2": D("8.49"), "O3": None, "O4": D("-3.00"), "O5": D("2.00")}
