"""Streaming jobs over the feed table ``txn_feed`` read with ``readStream``.

Each job runs as a catch-up over what has landed (``availableNow``; the
leaderboard and alert jobs with 5-second micro-batches until caught up), writes
its table and checkpoint to a new folder under the session's checkpoint root,
and returns the table it published. The same functions in :mod:`tillroll.streaming`
run continuously with ``trigger="5 seconds"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import fresh_dir
from tillroll.streaming import jobs
from tillroll.streaming.leaderboard import Leaderboard, LeaderboardSpec, WindowRevenue
from tillroll.streaming.source import FeedSource, feed_table_source


def stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row as (seq, received_at, status, product_id, quantity)."""
    paths = jobs.StreamPaths.under(fresh_dir(spark, "stream-parse"))
    jobs.start_parse(spark, feed_table_source(data_dir), paths)
    return spark.read.parquet(paths.table)


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its status, appended to an archive partitioned by arrival date."""
    paths = jobs.StreamPaths.under(fresh_dir(spark, "stream-archive"))
    jobs.start_archive(spark, feed_table_source(data_dir), paths)
    return spark.read.parquet(paths.table).select("seq", "received_at", "line", "status", "received_date")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot be parsed into product and quantity, with the reason."""
    paths = jobs.StreamPaths.under(fresh_dir(spark, "stream-quarantine"))
    jobs.start_quarantine(spark, feed_table_source(data_dir), paths)
    return spark.read.parquet(paths.table)


def stream_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed line counts per status."""
    paths = jobs.StreamPaths.under(fresh_dir(spark, "stream-audit"))
    jobs.start_ingest_audit(spark, feed_table_source(data_dir), paths)
    return jobs.read_ingest_audit(spark, paths.table)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units per product since the start of the feed."""
    paths = jobs.StreamPaths.under(fresh_dir(spark, "stream-totals"))
    jobs.start_running_totals(spark, feed_table_source(data_dir), paths)
    return jobs.read_running_totals(spark, paths.table)


def stream_top5_leaderboard(spark: SparkSession, data_dir: str, trigger: str = "5 seconds") -> DataFrame:
    """Top 5 products per 30 s window sliding by 10 s, published as the stream runs
    in 5-second micro-batches until it has caught up with the feed."""
    board = Leaderboard(spark, fresh_dir(spark, "leaderboard"), LeaderboardSpec())
    board.start(feed_table_source(data_dir), trigger=trigger)
    board.close()
    return board.published()


def live_leaderboard(spark: SparkSession, feed_folder: str, state_folder: str, seconds: float | None = None) -> DataFrame:
    """The leaderboard over files landing in ``feed_folder``, until stopped or for ``seconds``.

    ``state_folder`` holds the published table and the checkpoint; a later run goes on there.
    """
    board = Leaderboard(spark, state_folder, LeaderboardSpec())
    board.run_live(FeedSource(feed_folder), seconds=seconds)
    return board.published()


def stream_spike_alert_job(
    spark: SparkSession, data_dir: str, threshold: int = 50, trigger: str = "5 seconds"
) -> DataFrame:
    """Alerts for top-5 window products selling more than ``threshold`` units."""
    board = Leaderboard(spark, fresh_dir(spark, "spike-alerts"), LeaderboardSpec(threshold=threshold))
    board.start(feed_table_source(data_dir), trigger=trigger)
    board.close()
    return board.published()


def stream_category_revenue_job(spark: SparkSession, data_dir: str, trigger: str = "5 seconds") -> DataFrame:
    """Revenue per category per 30 s window sliding by 10 s, published as the stream runs."""
    revenue = WindowRevenue(spark, fresh_dir(spark, "window-revenue"), LeaderboardSpec())
    revenue.start(feed_table_source(data_dir), trigger=trigger)
    revenue.close()
    return revenue.published()
