"""Landed sales files replayed as a live feed, so that streaming jobs can run on past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip
from tillroll.session import fresh_dir
from tillroll.sources.tables import txn_lines

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Lines numbered together in one task; a longer file is spread over several.
CHUNK_LINES = 100_000


def feed_from_lines(lines: DataFrame, delay_seconds: float = 0.1, start: dt.datetime = START) -> DataFrame:
    """The feed that sends ``lines`` (file_name, line_no, line) at a steady rate.

    Lines go in order of file name, then line number. Each file's first line is its header
    and is left out, as are lines that are blank once trimmed. Each chunk of a file is
    numbered by itself and shifted by the number of lines before it, so that only one
    count a chunk meets in one task.
    """
    headers = lines.groupBy(F.col("file_name").alias("of")).agg(F.min("line_no").alias("header"))
    sent = (
        lines.join(headers, F.col("file_name") == F.col("of"))
        .where((F.col("line_no") > F.col("header")) & (strip(F.col("line")) != ""))
        .select("file_name", F.floor(F.col("line_no") / CHUNK_LINES).alias("chunk"), "line_no", strip(F.col("line")).alias("line"))
    )
    before = Window.orderBy("file_name", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        sent.groupBy("file_name", "chunk")
        .agg(F.count("*").alias("n"))
        .select("file_name", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    )
    place = F.row_number().over(Window.partitionBy("file_name", "chunk").orderBy("line_no")) - 1
    numbered = sent.withColumn("place", place).join(shifts, ["file_name", "chunk"])
    seq = (F.col("shift") + F.col("place")).cast("long")
    first, step = round(start.timestamp() * 1_000_000), round(delay_seconds * 1_000_000)
    sent_at = F.timestamp_micros(F.lit(first) + F.col("seq") * F.lit(step))
    return numbered.select(seq.alias("seq"), "line").select(
        "seq", sent_at.alias("received_at"), sent_at.alias("stored_at"), "line"
    )


def write_feed(spark: SparkSession, feed: DataFrame, feed_path: str, drops: int = 10) -> DataFrame:
    """Land ``feed`` at a new ``feed_path`` in ``drops`` sets of files, one after the other.

    A stream takes the oldest files first, so over several micro-batches it gets the sets in
    the order of sending. Each set is written by many tasks.
    """
    staged = fresh_dir(spark, "replay")
    feed.write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)
    each = max(-(-rows.count() // drops), 1)
    for number in range(drops):
        part = rows.where((F.col("seq") >= number * each) & (F.col("seq") < (number + 1) * each))
        part.write.mode("errorifexists" if number == 0 else "append").parquet(feed_path)
    return spark.read.parquet(feed_path)


def replay_sales_feed(spark: SparkSession, data_dir: str, delay_seconds: float = 0.1) -> DataFrame:
    """``txn_lines`` replayed as a feed: one row for each line sent, with its time of sending."""
    feed = feed_from_lines(txn_lines(spark, data_dir), delay_seconds)
    return write_feed(spark, feed, fresh_dir(spark, "replayed-feed"))


REPLAY_SALES_FEED_SQL = """
WITH sent AS (
  SELECT file_name, line_no, trim(line, chr(32) || chr(9) || chr(13) || chr(10)) AS line,
         min(line_no) OVER (PARTITION BY file_name) AS header
  FROM txn_lines
), numbered AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS seq, line
  FROM sent WHERE line_no > header AND line <> ''
)
SELECT seq, TIMESTAMP '2025-01-01' + to_microseconds(seq * 100000) AS received_at,
       TIMESTAMP '2025-01-01' + to_microseconds(seq * 100000) AS stored_at, line
FROM numbered
"""
