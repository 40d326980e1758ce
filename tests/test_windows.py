"""Sliding windows, leaderboards and alerts; the stream equals the batch, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tillroll.operators import windows as W
from tillroll.streaming.leaderboard import Leaderboard, LeaderboardSpec
from tillroll.streaming.source import FeedSource

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# (seconds after 2024-01-01 00:00 UTC, product, units)
EDGES = [(1, "A", 2), (4, "B", 5), (9, "A", 1), (10, "C", 3), (25, "B", -5), (31, "A", 4), (75, "D", 60)]


def feed_df(spark, events, late_store_seconds=None):
    rows = []
    for i, (sec, product, qty) in enumerate(events):
        received = BASE + dt.timedelta(seconds=sec)
        stored = received + dt.timedelta(seconds=(late_store_seconds or {}).get(i, 0.2))
        line = f"O{i},C1,{product},Toys,5,0,{qty},UPI,2024-01-01,3,North,No,5.00,2,1,30,Male"
        rows.append((i, received, stored, line))
    return spark.createDataFrame(rows, "seq long, received_at timestamp, stored_at timestamp, line string")


def board(df):
    """Window end (seconds after the base) -> [(product, units)] in rank order."""
    out: dict[int, list[tuple[str, int]]] = {}
    rows = df.select(
        (F.unix_seconds("window_end") - int(BASE.timestamp())).alias("end"), "rank", "product_id", "total_quantity"
    ).orderBy("end", "rank")
    for r in rows.collect():
        out.setdefault(r.end, []).append((r.product_id, r.total_quantity))
    return out


def test_window_edges(spark):
    totals = W.sliding_product_quantity(feed_df(spark, EDGES))
    got = board(W.top_per_window(totals))
    assert got[10] == [("B", 5), ("A", 3)]
    assert got[20] == [("B", 5), ("A", 3), ("C", 3)]
    assert got[30] == [("A", 3), ("C", 3)]
    assert got[40] == [("A", 4), ("C", 3)]
    assert got[50] == [("A", 4)] and got[60] == [("A", 4)]
    assert 70 not in got
    assert got[80] == got[90] == got[100] == [("D", 60)]
    alerts = W.spikes(W.top_per_window(totals), 50)
    assert sorted(board(alerts)) == [80, 90, 100]
    assert W.spikes(W.top_per_window(totals), 60).count() == 0


def test_rank_breaks_ties_by_product(spark):
    ranked = W.ranked(W.sliding_product_quantity(feed_df(spark, EDGES)))
    r20 = ranked.where(F.unix_seconds("window_end") == int(BASE.timestamp()) + 20)
    assert sorted((r.rank, r.product_id) for r in r20.collect()) == [(1, "B"), (2, "A"), (3, "C")]


def test_tumbling_sums_to_running_totals(spark):
    feed = feed_df(spark, EDGES)
    tumbling = W.tumbling_product_quantity(feed).groupBy("product_id").agg(F.sum("total_quantity").alias("t"))
    assert {r.product_id: r.t for r in tumbling.collect()} == {"A": 7, "B": 0, "C": 3, "D": 60}


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_leaderboard_equals_batch_across_restarts(spark):
    # Made-up feed: a late row (seq 3) reaches the store after newer rows.
    events = EDGES + [(200, "E", 7), (205, "A", 1), (260, "B", 9)]
    feed = feed_df(spark, events)
    expected = as_multiset(tuple(r) for r in W.top_per_window(W.sliding_product_quantity(feed)).collect())

    root = tempfile.mkdtemp(prefix="board-")
    landing = os.path.join(root, "landing")
    lb = Leaderboard(spark, os.path.join(root, "state"), LeaderboardSpec(lateness_seconds=30, compact_every=2))
    source = FeedSource(landing, None, max_files_per_trigger=1)
    chunks = [[0, 1, 2], [4, 5, 6], [3], [7, 8], [9]]
    for i, chunk in enumerate(chunks):
        _land(feed.where(F.col("seq").isin(chunk)), landing)
        if i % 2 == 1:
            lb.start(source)
    lb.start(source)
    lb.start(source)  # nothing new: publishes nothing again
    lb.close()
    lb.close()  # closing twice changes nothing
    got = as_multiset(tuple(r) for r in lb.published().collect())
    assert got == expected
    assert os.path.isdir(os.path.join(root, "state", "compacted"))


def test_feed_gaps_match_brute_force(spark):
    # Made-up arrivals: bursts with silences of several lengths, some across hour boundaries.
    seconds = [0, 0.2, 0.3, 7.0, 7.1, 20.0, 3599.5, 3600.2, 3612.0, 7300.0, 7300.4]
    events = [(s, "P1", 1) for s in seconds]
    rows = []
    for i, (sec, product, qty) in enumerate(events):
        t = BASE + dt.timedelta(seconds=sec)
        rows.append((i, t, t, f"O{i},C1,{product},Toys,5,0,{qty},UPI,2024-01-01,3,North,No,5.00,2,1,30,Male"))
    feed = spark.createDataFrame(rows, "seq long, received_at timestamp, stored_at timestamp, line string")
    for gap in (0.5, 5.0, 12.0, 100.0):
        got = sorted(round(r.gap_seconds, 6) for r in W.feed_gaps(feed, gap).collect())
        want = sorted(round(b - a, 6) for a, b in zip(seconds, seconds[1:]) if b - a > gap)
        assert got == want, gap


def test_replayed_batch_after_a_crash_publishes_once(spark, monkeypatch):
    feed = feed_df(spark, EDGES + [(200, "E", 7), (260, "B", 9)])
    parsed = W.parse_feed(feed).where(F.col("status") == "ok")
    first, second = parsed.where(F.col("seq") < 5), parsed.where(F.col("seq") >= 5)

    def run(base, crash_on):
        lb = Leaderboard(spark, base, LeaderboardSpec(lateness_seconds=30))
        original = Leaderboard._record
        calls = {"n": 0}

        def flaky(self, version, *args):
            calls["n"] += 1
            if calls["n"] == crash_on:
                raise RuntimeError("made-up failure before the batch was recorded")
            return original(self, version, *args)

        monkeypatch.setattr(Leaderboard, "_record", flaky)
        lb.handle_batch(first, 0)
        try:
            lb.handle_batch(second, 1)
        except RuntimeError:
            lb.handle_batch(second, 1)  # the replay of the same batch
        lb.handle_batch(second, 1)  # a further replay finds it recorded
        monkeypatch.setattr(Leaderboard, "_record", original)
        lb.close()
        return as_multiset(tuple(r) for r in lb.published().collect())

    clean = run(tempfile.mkdtemp(prefix="clean-"), crash_on=None)
    crashed = run(tempfile.mkdtemp(prefix="crash-"), crash_on=2)
    expected = as_multiset(tuple(r) for r in W.top_per_window(W.sliding_product_quantity(feed)).collect())
    assert clean == crashed == expected


def test_advance_publishes_idle_windows(spark):
    feed = feed_df(spark, EDGES)
    parsed = W.parse_feed(feed).where(F.col("status") == "ok")
    lb = Leaderboard(spark, tempfile.mkdtemp(prefix="idle-"), LeaderboardSpec(lateness_seconds=30))
    lb.handle_batch(parsed, 0)
    assert sorted(board(lb.published())) == [10, 20, 30, 40]
    base_us = int(BASE.timestamp() * 1_000_000)
    lb.advance(base_us + 70 * 1_000_000)  # the clock moved on, no new lines
    assert sorted(board(lb.published())) == [10, 20, 30, 40, 50, 60]
    lb.advance(base_us + 70 * 1_000_000)  # nothing more to do
    lb.close()
    assert sorted(board(lb.published())) == [10, 20, 30, 40, 50, 60, 80, 90, 100]


def test_streaming_window_revenue_equals_batch(spark):
    from tillroll.streaming.leaderboard import WindowRevenue

    feed = feed_df(spark, EDGES + [(200, "E", 7)])
    root = tempfile.mkdtemp(prefix="revenue-")
    landing = os.path.join(root, "landing")
    _land(feed.where(F.col("seq") < 4), landing)
    job = WindowRevenue(spark, os.path.join(root, "state"), LeaderboardSpec(lateness_seconds=30))
    source = FeedSource(landing, None, max_files_per_trigger=1)
    job.start(source)
    _land(feed.where(F.col("seq") >= 4), landing)
    job.start(source)
    job.close()
    expected = as_multiset(tuple(r) for r in W.sliding_category_revenue(feed).collect())
    assert as_multiset(tuple(r) for r in job.published().collect()) == expected
