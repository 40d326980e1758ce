"""Raw-line statuses, parsing and the line jobs on hand-built dirty lines."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators import ingest
from tillroll.plans import ingest as ingest_plans
from tillroll.plans import jobs
from tillroll.schema import SALES_HEADER

DIRTY = [
    SALES_HEADER,
    "O1,C1,P1,Home,10,0,2,UPI,2024-01-05,3,North,No,20.00,2,1,30,Male",
    "O2,C2, P1 , Home ,10,0, 3 ,UPI,2024-01-06,3,North,Yes, 30.00 ,2,1,30,Male",
    "O3,C3,P2,Toys,5,0,abc,UPI,2024-02-01,3,East,No,5.00,2,1,30,Male",
    "O4,C4,P2,Toys,5,0,1,UPI,2024-02-02,3,East,No,n/a,2,1,30,Male",
    "O5,C5,,,5,0,4,UPI,2024-02-03,3,East,No,20.00,2,1,30,Male",
    "O6,C6,P3,Toys,5,0,5",
    "O7,C7,P3",
    "O8,C8,P3,Toys,5,0,",
    "O9,C9,P3,Toys,5,0,2.0,UPI,2024-03-01,3,West,No,10.00,2,1,30,Male",
    "O10,C10,P2,Toys,5,0,-1,UPI,2024-03-02,3,West,Yes,-5.00,2,1,30,Male",
    "O11,C11,,Home,5,0,x,UPI,2024-03-03,3,West,No,5.00,2,1,30,Male",
    "",
    SALES_HEADER,
    'O12,C12,P4,"Home, Garden",5,0.0,1,UPI,2024-03-04,3,West,No,5.00,2,1,30,Male',
]

EXPECTED = {
    "product": {
        "header": [1, 14],
        "short": [8, 9, 13],
        "malformed": [4, 10, 12, 15],
        "empty_key": [6],
        "ok": [2, 3, 5, 7, 11],
    },
    "category": {
        "header": [1, 14],
        "short": [7, 8, 9, 13],
        "malformed": [5, 15],
        "empty_key": [6],
        "ok": [2, 3, 4, 10, 11, 12],
    },
}


def lines_df(spark, lines, file_name="incoming/a.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.fixture(scope="module")
def dirty(spark):
    return lines_df(spark, DIRTY)


def test_statuses_follow_the_rules(dirty):
    got: dict[str, dict[str, list[int]]] = {"product": {}, "category": {}}
    for r in ingest.classify_lines(dirty).collect():
        got[r.job].setdefault(r.status, []).append(r.line_no)
    for job, by_status in EXPECTED.items():
        for status, line_nos in by_status.items():
            assert sorted(got[job].get(status, [])) == line_nos, (job, status)


def test_audit_counts_every_line(dirty):
    rows = {(r.job, r.status): r.row_count for r in ingest.ingest_audit(dirty).collect()}
    assert len(rows) == 10
    for job in ("product", "category"):
        assert sum(v for (j, _), v in rows.items() if j == job) == len(DIRTY)
    assert rows[("product", "malformed")] == 4 and rows[("category", "malformed")] == 2


def test_audit_of_no_lines_reports_zeros(spark):
    empty = lines_df(spark, []).limit(0)
    rows = ingest.ingest_audit(empty).collect()
    assert len(rows) == 10 and all(r.row_count == 0 for r in rows)


def test_product_and_category_totals(dirty):
    products = {
        r.product_id: r.total_quantity
        for r in jobs.product_totals_from_lines(dirty).collect()
    }
    assert products == {"P1": 5, "P2": 0, "P3": 5}
    amounts = ingest.parse_category_amount(dirty).groupBy("category").agg(F.sum("amount").alias("s"))
    assert {r.category: r.s for r in amounts.collect()} == {
        "Home": Decimal("55.000000"),
        "Toys": Decimal("10.000000"),
    }


def test_quarantine_keeps_text_and_reason(dirty):
    bad = ingest.quarantined_lines(dirty).collect()
    assert {(r.line_no, r.job) for r in bad if r.status == "short"} == {
        (8, "product"), (9, "product"), (13, "product"),
        (7, "category"), (8, "category"), (9, "category"), (13, "category"),
    }
    assert all(r.line == DIRTY[r.line_no - 1] for r in bad)


@pytest.mark.parametrize(
    "text,expected",
    [("+3", 3), ("-7", -7), (" 4\t", 4), ("3.0", None), ("1e2", None), ("1_000", None),
     ("3000000000", None), ("2147483647", 2147483647), ("abc", None), ("", None)],
)
def test_quantity_parsing(spark, text, expected):
    line = f"O1,C1,P1,Home,1,0,{text},UPI,2024-01-01,1,North,No,1.00,1,1,30,Male"
    rows = ingest.with_job_status(lines_df(spark, [line]), ingest.PRODUCT_JOB).collect()
    assert rows[0].quantity == expected
    assert rows[0].status == ("ok" if expected is not None else "malformed")


@pytest.mark.parametrize(
    "text,expected",
    [("12.5", "12.500000"), ("1e2", "100.000000"), (".5", "0.500000"), ("+5.", "5.000000"),
     ("0.0000005", "0.000001"), ("NaN", None), ("Infinity", None), ("1.5d", None),
     ("12;50", None), ("-", None), ("1e32", None), ("1e31", "10000000000000000000000000000000.000000")],
)
def test_amount_parsing(spark, text, expected):
    line = f"O1,C1,P1,Home,1,0,1,UPI,2024-01-01,1,North,No,{text},1,1,30,Male"
    rows = ingest.with_job_status(lines_df(spark, [line]), ingest.CATEGORY_JOB).collect()
    got = rows[0].amount
    assert (str(got) if got is not None else None) == expected


def test_amounts_are_rounded_once(spark):
    line = "O1,C1,P1,Home,1,0,1,UPI,2024-01-01,1,North,No,0.004,1,1,30,Male"
    df = lines_df(spark, [line, line, line])
    parsed = ingest.parse_category_amount(df)
    total = parsed.agg(F.round(F.sum("amount"), 2).alias("r")).first().r
    assert total == Decimal("0.01")


def test_carriage_return_and_trailing_fields(spark):
    lines = [
        "O1,C1,P1,Home,1,0,2,UPI,2024-01-01,1,North,No,1.00,1,1,30,Male\r",
        "O2,C2,P1,Home,1,0,2,,,,,,,,",
        "O3,C3,P1,Home,1,0,\r\r",
        "O4,C4,P1,Home,1,0,\r",
    ]
    rows = {r.line_no: r for r in ingest.with_job_status(lines_df(spark, lines), ingest.PRODUCT_JOB).collect()}
    assert rows[1].status == "ok" and rows[2].status == "ok"
    # One carriage return is removed; a second one leaves a seventh (blank) field.
    assert rows[3].status == "malformed"
    assert rows[4].status == "short"


def test_line_queries_match_reference_sql(spark, data_dir, duck_for):
    con = duck_for(data_dir)
    assert_same_rows(ingest_plans.classify_sales_lines(spark, data_dir), con, ingest.CLASSIFY_SALES_LINES_SQL)
    assert_same_rows(ingest_plans.ingest_audit(spark, data_dir), con, ingest.INGEST_AUDIT_SQL)
    assert_same_rows(ingest_plans.parse_category_amount(spark, data_dir), con, ingest.PARSE_CATEGORY_AMOUNT_SQL)
