"""Single odd values neither fail a job nor bend its result. All input here is made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillroll.__main__ import split_arguments
from tillroll.functions.numbers import parse_amount, sum_to_cents
from tillroll.operators.approx import approx_distinct_counts
from tillroll.plans import checks, jobs
from tillroll.plans.incremental import update_product_totals
from tillroll.schema import SALES_HEADER
from tillroll.sources.csv import typed_sales_from_lines
from tillroll.streaming.leaderboard import Leaderboard, LeaderboardSpec
from tillroll.streaming.source import FeedSource, feed_table_source

LINE = "O{0},C1,{1},Home,1,0,{2},UPI,2024-01-0{0},1,North,No,{2}.00,1,1,30,Male"


def landed(name: str, *lines: str) -> str:
    folder = tempfile.mkdtemp(prefix="landed-")
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join([SALES_HEADER, *lines]) + "\n")
    return folder


@pytest.mark.parametrize("text, value", [("0e50", 0), ("-.0E99", 0), ("1e2", 100), ("1e40", None), ("e5", None)])
def test_amounts_with_an_exponent(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_amount(F.col("t"))).first()[0]
    assert got == (None if value is None else Decimal(value))


@pytest.mark.parametrize(
    "amounts, total",
    [
        (["9e31", "9e31"], "180000000000000000000000000000000.00"),
        (["5", "-0.005"], "5.00"),
        (["-5", "0.005"], "-5.00"),
        (["-0.004", "-0.001"], "-0.01"),
        (["0.125", "-0.12"], "0.01"),
        (["-7.25", "7.25"], "0.00"),
    ],
)
def test_sums_are_exact_and_rounded_once(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "t string").select(parse_amount(F.col("t")).alias("a"))
    assert rows.agg(sum_to_cents(F.col("a"))).first()[0] == Decimal(total)


def test_sketches_count_the_empty_string(spark):
    rows = spark.createDataFrame([("", "a", ""), ("b", "a", None), ("c", "a", "x")], "product_id string, customer_id string, category string")
    assert tuple(approx_distinct_counts(rows).first()) == (3, 1, 2)


def test_a_space_before_a_quote_keeps_the_field_whole(spark):
    line = 'O1,C1,P1, "Home, Garden",5,0,2,UPI,2024-01-01,1,North,No,10.00,1,1,30,Male'
    row = typed_sales_from_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")).first()
    assert (row.category, row.price, row.quantity) == ("Home, Garden", Decimal("5.00"), 2)


def test_brackets_in_a_file_name_are_not_a_pattern(spark):
    folder, state = landed("a[1].csv", LINE.format(1, "P1", 3)), os.path.join(tempfile.mkdtemp(prefix="state-"), "s")
    with open(os.path.join(folder, "a1.csv"), "w") as out:
        out.write(LINE.format(2, "P2", 4) + "\n")
    assert sorted(map(tuple, update_product_totals(spark, folder, state).collect())) == [("P1", 3), ("P2", 4)]


def test_report_from_csv_files(spark, capsys):
    folder = landed("a.csv", LINE.format(1, "P1", 3), LINE.format(2, "P2", 3), LINE.format(3, "P1", 1))
    rows = [tuple(r) for r in jobs.csv_sales_report(spark, folder).collect()]
    assert sorted(rows) == [
        ("busiest_months", 1, "2024-01", 3, Decimal("7.00")),
        ("category_revenue", 1, "Home", None, Decimal("7.00")),
        ("row_count", 1, None, 3, None),
        ("top_products", 1, "P1", 4, None),
        ("top_products", 2, "P2", 3, None),
    ]
    assert "order_date: date" in capsys.readouterr().out


def test_parameters_by_name():
    assert split_arguments(checks.generate_sales, ["/data", "n=10", "output=/new=1"]) == (["/data"], {"n": 10, "output": "/new=1"})


FEED = "seq long, received_at timestamp, stored_at timestamp, line string"


def feed(spark, start: dt.datetime, seconds: list[int]):
    rows = [(i, start + dt.timedelta(seconds=s), start + dt.timedelta(seconds=s), LINE.format(1, f"P{i % 2}", 2)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, FEED)


def test_the_feed_may_be_one_file_or_a_folder(spark):
    root, seen = tempfile.mkdtemp(prefix="feed-"), []
    rows = feed(spark, dt.datetime(2025, 6, 1), list(range(0, 60, 5)))
    rows.repartition(3).write.parquet(os.path.join(root, "folder", "txn_feed.parquet"))
    part = os.path.join(root, "file", "txn_feed.parquet")
    os.makedirs(os.path.dirname(part))
    rows.toPandas().astype({"received_at": "datetime64[us]", "stored_at": "datetime64[us]"}).to_parquet(part, index=False)
    for kind in ("folder", "file"):
        board = Leaderboard(spark, os.path.join(root, f"state-{kind}"), LeaderboardSpec())
        board.start(feed_table_source(os.path.join(root, kind)))
        board.close()
        seen.append(sorted(map(tuple, board.published().collect())))
    assert seen[0] == seen[1] and len(seen[0]) > 5


@pytest.mark.parametrize("stop_before", ["windows", "board", "progress"])
def test_a_stop_between_writes_leaves_the_published_table_whole(spark, monkeypatch, stop_before):
    root = tempfile.mkdtemp(prefix="stop-")
    landing, start = os.path.join(root, "in"), dt.datetime(2025, 6, 1)
    board = Leaderboard(spark, os.path.join(root, "state"), LeaderboardSpec())
    feed(spark, start, [0, 5, 80]).coalesce(1).write.parquet(landing)
    board.start(FeedSource(landing))
    before = sorted(map(tuple, board.published().collect()))
    assert before
    # A late row, so that the next batch publishes windows again.
    feed(spark, start, [3, 90]).coalesce(1).write.mode("append").parquet(landing)
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if f"/{stop_before}/version=" in path:
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(Exception):
        board.start(FeedSource(landing))
    assert sorted(map(tuple, board.published().collect())) == before
    monkeypatch.undo()
    board.start(FeedSource(landing))
    assert sorted(map(tuple, board.published().collect())) != before


def test_a_live_run_publishes_idle_windows(spark):
    root = tempfile.mkdtemp(prefix="live-")
    landing = os.path.join(root, "in")
    now = dt.datetime.fromtimestamp(time.time() - 33)
    feed(spark, now, [0, 1]).coalesce(1).write.parquet(landing)
    board = Leaderboard(spark, os.path.join(root, "state"), LeaderboardSpec(lateness_seconds=2))
    board.run_live(FeedSource(landing), trigger="1 second", seconds=25)
    # All three windows of the rows have ended, though no later row has come.
    assert board.published().select("window_start").distinct().count() == 3
    recorded = len(os.listdir(board.progress))
    for step in range(1000):
        board.advance(int((time.time() + 60 + step) * 1_000_000))
    assert len(os.listdir(board.progress)) <= recorded + 3
