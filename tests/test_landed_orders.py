"""The table of current orders, and landed files replayed as a feed."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset, assert_same_rows
from tillroll.plans import orders, replay
from tillroll.schema import SALES_HEADER, LINES_SCHEMA
from tillroll.streaming.jobs import parsed_feed_stream
from tillroll.streaming.source import FeedSource


def new_folder(name):
    return f"{tempfile.mkdtemp(prefix='orders-')}/{name}"


def order(order_id, quantity, amount="5.00", returned="No"):
    return f"{order_id},C1,P1,Toys,5,0,{quantity},UPI,2024-01-01,1,North,{returned},{amount},1,1,30,Male"


# Files made up for the test: O1 is corrected twice, and its last line is incomplete.
LANDED = [
    ("a.csv", 1, SALES_HEADER),
    ("a.csv", 2, order("O1", 1)),
    ("a.csv", 3, order(" O1 ", 2, returned="")),
    ("a.csv", 10, order("o1", 9)),
    ("b.csv", 1, SALES_HEADER),
    ("b.csv", 2, order("O1", "x")),
    ("b.csv", 3, order("O2", 4)),
    ("b.csv", 4, order("", 4)),
    ("c.csv", 1, order("O2", 5, amount="n/a")),
    ("c.csv", 2, order("O2", 6)),
    ("c.csv", 3, ""),
]


@pytest.mark.parametrize("runs", [["abc"], ["a", "b", "c"], ["c", "ab"], ["b", "", "ca"]])
def test_latest_complete_version_of_every_order(spark, runs):
    lines, state, landed = spark.createDataFrame(LANDED, LINES_SCHEMA), new_folder("state"), ""
    for new in runs:
        landed += new
        table = orders.update_current_orders(spark, lines.where(F.left("file_name", F.lit(1)).isin(*landed)), state)
    got = {r.order_id: (r.file_name, r.line_no, r.quantity, r.returned) for r in table.collect()}
    assert got == {"O1": ("a.csv", 3, 2, None), "o1": ("a.csv", 10, 9, "No"), "O2": ("c.csv", 2, 6, "No")}
    aside = orders.read_orders(spark, state, "incomplete").select("file_name", "line_no")
    assert sorted(map(tuple, aside.collect())) == [("b.csv", 2), ("b.csv", 4), ("c.csv", 1)]


def test_a_run_stopped_midway_counts_for_nothing(spark, monkeypatch):
    lines, state = spark.createDataFrame(LANDED, LINES_SCHEMA), new_folder("state")
    orders.update_current_orders(spark, lines.where("file_name = 'a.csv'"), state)

    def stop_before_commit(spark, state_path, seq, tables):
        for name, table in tables.items():
            table.write.parquet(f"{state_path}/{name}/version=stopped")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(orders, "commit_run", stop_before_commit)
        orders.update_current_orders(spark, lines, state)
    assert orders.read_orders(spark, state).count() == 2
    again = orders.update_current_orders(spark, lines, state)
    whole = orders.update_current_orders(spark, lines, new_folder("state"))
    assert as_multiset(again.collect()) == as_multiset(whole.collect())


def test_replayed_feed_by_hand(spark, monkeypatch):
    rows = [("b", 7, " x,1\t"), ("b", 5, "first"), ("b", 6, SALES_HEADER), ("a", 2, " \r"), ("a", 1, ""), ("a", 30, "y\r"), ("a", 9, "y")]
    monkeypatch.setattr(replay, "CHUNK_LINES", 10)
    start = dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)
    feed = replay.feed_from_lines(spark.createDataFrame(rows, LINES_SCHEMA), 0.25, start)
    late = (F.unix_micros("received_at") - int(start.timestamp()) * 1_000_000).alias("late")
    got = feed.where("received_at = stored_at").select("seq", late, "line").orderBy("seq").collect()
    assert list(map(tuple, got)) == [(0, 0, "y"), (1, 250_000, "y"), (2, 500_000, SALES_HEADER), (3, 750_000, "x,1")]
    assert replay.feed_from_lines(spark.createDataFrame([], LINES_SCHEMA)).isEmpty()


def test_replayed_feed_matches_reference_sql(spark, data_dir, duck_for):
    assert_same_rows(replay.replay_sales_feed(spark, data_dir), duck_for(data_dir), replay.REPLAY_SALES_FEED_SQL)


def test_streams_get_the_replayed_feed_in_order(spark):
    lines = spark.range(1, 42).select(F.lit("a").alias("file_name"), F.col("id").alias("line_no"), F.lit("O1,C1,P1,Toys,5,0,1").alias("line"))
    path, batches = new_folder("feed"), []
    replay.write_feed(spark, replay.feed_from_lines(lines).coalesce(1), path, drops=4)
    stream = parsed_feed_stream(spark, FeedSource(path, None, max_files_per_trigger=1))
    query = (
        stream.writeStream.trigger(availableNow=True)
        .option("checkpointLocation", new_folder("checkpoint"))
        .foreachBatch(lambda batch, _: batches.append([r.seq for r in batch.select("seq").collect()]))
        .start()
    )
    query.awaitTermination()
    assert sorted(s for b in batches for s in b) == list(range(40))
    filled = [b for b in batches if b]
    assert len(filled) >= 4 and all(max(a) < min(b) for a, b in zip(filled, filled[1:]))
