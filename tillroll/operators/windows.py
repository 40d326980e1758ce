"""Sliding and tumbling windows over the feed's arrival time, and what is built on them.

Windows are ``[start, start + length)`` with ``start`` a multiple of the slide
counted from 1970-01-01 00:00 UTC, so a row falls in ``length / slide`` windows.
``F.window`` expands each row into those windows (an ``Expand``, no shuffle) and
the per-(window, key) sums aggregate partially in every task before the shuffle,
so a product flooding one window (a flash sale) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import ingest
from tillroll.operators.ranking import rank_within, top_n_per_group
from tillroll.functions.numbers import sum_to_cents

WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "10 seconds"
TOP_N = 5
SPIKE_THRESHOLD = 50


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with the product-job status of their line, and for ``ok`` rows the
    trimmed product key and units: seq, received_at, status, product_id, quantity."""
    parsed = ingest.with_job_status(feed, ingest.PRODUCT_JOB)
    return parsed.select("seq", "received_at", "status", "product_id", "quantity")


def ok_feed_products(feed: DataFrame) -> DataFrame:
    """The ``ok`` product rows of the feed: received_at, product_id, quantity."""
    return parse_feed(feed).where(F.col("status") == "ok").select(
        "received_at", "product_id", "quantity"
    )


def ok_feed_categories(feed: DataFrame) -> DataFrame:
    """The ``ok`` category rows of the feed: received_at, category, amount."""
    parsed = ingest.with_job_status(feed, ingest.CATEGORY_JOB)
    return parsed.where(F.col("status") == "ok").select("received_at", "category", "amount")


def _windowed(rows: DataFrame, time_col: str, length: str, slide: str | None) -> DataFrame:
    w = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    return rows.withColumn("_w", w)


def window_totals(
    rows: DataFrame,
    key: str,
    value: Column,
    name: str,
    time_col: str = "received_at",
    length: str = WINDOW_LENGTH,
    slide: str | None = WINDOW_SLIDE,
) -> DataFrame:
    """Sum ``value`` per window and ``key``: window_start, window_end, key, name."""
    return (
        _windowed(rows, time_col, length, slide)
        .groupBy("_w", key)
        .agg(value.alias(name))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            key,
            name,
        )
    )


def sliding_product_quantity(
    feed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Units per product in every sliding window (totals may be zero or negative)."""
    return window_totals(
        ok_feed_products(feed),
        "product_id",
        F.sum("quantity").cast("long"),
        "total_quantity",
        length=length,
        slide=slide,
    )


def active(totals: DataFrame) -> DataFrame:
    """Window totals strictly above zero."""
    return totals.where(F.col("total_quantity") > 0)


def by_units() -> list[Column]:
    return [F.desc("total_quantity"), F.asc("product_id")]


def ranked(totals: DataFrame) -> DataFrame:
    """Every active product numbered 1.. within its window (ties broken by product id)."""
    return rank_within(active(totals), ["window_start"], by_units()).select(
        "window_start", "window_end", "rank", "product_id", "total_quantity"
    )


def top_per_window(totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Ranks 1..n of the active products of each window."""
    return top_n_per_group(active(totals), ["window_start"], by_units(), n).select(
        "window_start", "window_end", "rank", "product_id", "total_quantity"
    )


def spikes(top: DataFrame, threshold: int = SPIKE_THRESHOLD) -> DataFrame:
    """Leaderboard rows whose window total is strictly above ``threshold``."""
    return top.where(F.col("total_quantity") > threshold)


def tumbling_product_quantity(feed: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Units per product in non-overlapping windows of ``length``."""
    return window_totals(
        ok_feed_products(feed),
        "product_id",
        F.sum("quantity").cast("long"),
        "total_quantity",
        length=length,
        slide=None,
    )


def sliding_category_revenue(
    feed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Revenue per category in every sliding window, rounded once to cents."""
    return window_totals(
        ok_feed_categories(feed),
        "category",
        sum_to_cents(F.col("amount")),
        "revenue",
        length=length,
        slide=slide,
    )


def late_rows(feed: DataFrame, delay_seconds: float = 10.0) -> DataFrame:
    """Feed rows stored more than ``delay_seconds`` after they were received."""
    lag_micros = F.unix_micros("stored_at") - F.unix_micros("received_at")
    parsed = ingest.with_job_status(feed, ingest.PRODUCT_JOB)
    return parsed.where(lag_micros > F.lit(int(round(delay_seconds * 1_000_000)))).select(
        "seq",
        "received_at",
        "stored_at",
        (lag_micros.cast("double") / 1_000_000.0).alias("lag_seconds"),
        "status",
    )


def feed_gaps(feed: DataFrame, gap_seconds: float = 5.0) -> DataFrame:
    """Stretches longer than ``gap_seconds`` with no arrivals in the feed.

    One row per gap: gap_start (the last arrival before it), gap_end (the first
    arrival after it) and gap_seconds. Arrivals are first reduced to the earliest
    and latest time per bucket of ``gap_seconds`` (combined map-side, so a burst
    of rows costs one partial row per task); a longer gap always lies between two
    different buckets, so comparing neighbouring buckets is exact. Neighbours are
    compared within each hour and, through one row per hour, across hours.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    gap_us = int(round(gap_seconds * 1_000_000))
    us = F.unix_micros("received_at")
    buckets = (
        feed.where(F.col("received_at").isNotNull())
        .groupBy(F.floor(us / F.lit(gap_us)).alias("bucket"))
        .agg(F.min(us).alias("lo"), F.max(us).alias("hi"))
        .withColumn("hour", F.floor(F.col("lo") / F.lit(3_600_000_000)))
    )
    within = Window.partitionBy("hour").orderBy("bucket")
    inner = buckets.select(
        F.col("hi").alias("start_us"), F.lead("lo").over(within).alias("end_us")
    )
    hours = buckets.groupBy("hour").agg(F.min("lo").alias("first"), F.max("hi").alias("last"))
    across = hours.select(
        F.col("last").alias("start_us"), F.lead("first").over(Window.orderBy("hour")).alias("end_us")
    )
    pairs = inner.unionByName(across).where(
        F.col("end_us").isNotNull() & (F.col("end_us") - F.col("start_us") > F.lit(gap_us))
    )
    return pairs.select(
        F.timestamp_micros("start_us").alias("gap_start"),
        F.timestamp_micros("end_us").alias("gap_end"),
        ((F.col("end_us") - F.col("start_us")).cast("double") / 1_000_000.0).alias("gap_seconds"),
    )


def spike_episodes(feed: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row for each sales spike: alert windows of a product that overlap or touch.

    ``alerts`` are windows of :func:`spikes` over the same ``feed``. The units sold in an
    episode count every feed row once. For that the feed is summed in steps of one window
    slide, of which windows are made up, so an episode joins its steps by equal keys.
    """
    order = Window.partitionBy("product_id").orderBy("window_start")
    opens = F.coalesce(F.col("window_start") > F.lag("window_end").over(order), F.lit(True))
    episodes = (
        alerts.withColumn("opens", opens.cast("int"))
        .withColumn("episode", F.sum("opens").over(order))
        .groupBy("product_id", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("alert_count"),
            F.max("total_quantity").alias("peak_quantity"),
        )
    )
    slide = F.expr(f"INTERVAL {WINDOW_SLIDE}")
    steps = episodes.withColumn(
        "window_start", F.explode(F.sequence("episode_start", F.col("episode_end") - slide, slide))
    )
    sold = tumbling_product_quantity(feed, WINDOW_SLIDE).select("product_id", "window_start", "total_quantity")
    return (
        steps.join(sold, ["product_id", "window_start"])
        .groupBy("product_id", "episode_start", "episode_end", "alert_count", "peak_quantity")
        .agg(F.sum("total_quantity").cast("long").alias("total_quantity"))
    )


# Reference SQL (DuckDB) over ``txn_feed``; ``FEED_SQL`` applies both jobs' rules.
FEED_SQL = r"""
WITH split AS (
  SELECT seq, received_at, stored_at, line, chr(32) || chr(9) || chr(13) || chr(10) AS ws,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM txn_feed
), parts AS (
  SELECT *, len(f) AS n, trim(f[3], ws) AS pkey, trim(f[7], ws) AS qty,
         trim(f[4], ws) AS ckey, trim(f[13], ws) AS amt FROM split
)
SELECT seq, received_at, stored_at, line, pkey, ckey,
  CASE WHEN f[1] = 'order_id' THEN 'header' WHEN n < 7 THEN 'short'
       WHEN NOT coalesce(regexp_full_match(qty, '[+-]?[0-9]+')
             AND TRY_CAST(qty AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'malformed'
       WHEN pkey = '' THEN 'empty_key' ELSE 'ok' END AS status,
  CASE WHEN f[1] = 'order_id' THEN 'header' WHEN n < 13 THEN 'short'
       WHEN NOT coalesce(regexp_full_match(amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND abs(TRY_CAST(amt AS DOUBLE)) < 1e32, false) THEN 'malformed'
       WHEN ckey = '' THEN 'empty_key' ELSE 'ok' END AS category_status,
  TRY_CAST(qty AS INTEGER) AS qty, TRY_CAST(amt AS DECIMAL(38,6)) AS amount
FROM parts
"""

OK_FEED_SQL = f"""
SELECT received_at, pkey AS product_id, qty AS quantity FROM ({FEED_SQL}) WHERE status = 'ok'
"""

SLIDING_TOTALS_SQL = f"""
WITH w AS (
  SELECT to_timestamp((floor(epoch_us(received_at) / 10000000) - i) * 10) AS window_start,
         product_id, quantity
  FROM ({OK_FEED_SQL}), range(0, 3) r(i)
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, product_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM w GROUP BY 1, 2, 3
"""

SLIDING_PRODUCT_QUANTITY_SQL = SLIDING_TOTALS_SQL

ACTIVE_PRODUCTS_SQL = f"SELECT * FROM ({SLIDING_TOTALS_SQL}) WHERE total_quantity > 0"

WINDOW_RANK_SQL = f"""
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY total_quantity DESC, product_id) AS INTEGER) AS rank,
       product_id, total_quantity
FROM ({ACTIVE_PRODUCTS_SQL})
"""

SLIDING_TOP_PRODUCTS_SQL = f"SELECT * FROM ({WINDOW_RANK_SQL}) WHERE rank <= 5"

SPIKE_ALERTS_SQL = f"SELECT * FROM ({SLIDING_TOP_PRODUCTS_SQL}) WHERE total_quantity > 50"

TUMBLING_PRODUCT_QUANTITY_SQL = f"""
SELECT to_timestamp(floor(epoch_us(received_at) / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us(received_at) / 30000000) * 30 + 30) AS window_end,
       product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({OK_FEED_SQL}) GROUP BY 1, 2, 3
"""

STREAM_CATEGORY_REVENUE_SQL = f"""
WITH w AS (
  SELECT to_timestamp((floor(epoch_us(received_at) / 10000000) - i) * 10) AS window_start,
         ckey AS category, amount
  FROM ({FEED_SQL}), range(0, 3) r(i) WHERE category_status = 'ok'
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, category,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue
FROM w GROUP BY 1, 2, 3
"""

LATE_FEED_ROWS_SQL = f"""
SELECT seq, received_at, stored_at,
       (epoch_us(stored_at) - epoch_us(received_at)) / 1e6 AS lag_seconds, status
FROM ({FEED_SQL})
WHERE epoch_us(stored_at) - epoch_us(received_at) > 10000000
"""

STREAM_PARSE_SQL = f"""
SELECT seq, received_at, status,
       CASE WHEN status = 'ok' THEN pkey END AS product_id,
       CASE WHEN status = 'ok' THEN qty END AS quantity
FROM ({FEED_SQL})
"""

STREAM_ARCHIVE_SQL = f"""
SELECT seq, received_at, line, status, CAST(timezone('UTC', received_at) AS DATE) AS received_date
FROM ({FEED_SQL})
"""

STREAM_QUARANTINE_SQL = f"""
SELECT seq, received_at, status, line FROM ({FEED_SQL})
WHERE status IN ('short', 'malformed', 'empty_key')
"""

STREAM_INGEST_AUDIT_SQL = f"""
SELECT s.status, CAST(count(f.status) AS BIGINT) AS row_count
FROM (VALUES ('header'), ('short'), ('malformed'), ('empty_key'), ('ok')) s(status)
LEFT JOIN ({FEED_SQL}) f ON f.status = s.status
GROUP BY s.status
"""

STREAM_RUNNING_TOTALS_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM ({OK_FEED_SQL}) GROUP BY 1
"""

FEED_GAPS_SQL = """
SELECT received_at AS gap_start, nxt AS gap_end,
       (epoch_us(nxt) - epoch_us(received_at)) / 1e6 AS gap_seconds
FROM (SELECT received_at, lead(received_at) OVER (ORDER BY received_at) AS nxt
      FROM txn_feed WHERE received_at IS NOT NULL)
WHERE epoch_us(nxt) - epoch_us(received_at) > 5000000
"""

SPIKE_EPISODES_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN window_start <= lag(window_end) OVER (PARTITION BY product_id ORDER BY window_start)
                 THEN 0 ELSE 1 END AS opens
  FROM ({SPIKE_ALERTS_SQL})
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY product_id ORDER BY window_start) AS episode FROM marked
), episodes AS (
  SELECT product_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
         CAST(count(*) AS BIGINT) AS alert_count, max(total_quantity) AS peak_quantity
  FROM numbered GROUP BY product_id, episode
)
SELECT e.*, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM episodes e JOIN ({OK_FEED_SQL}) f
  ON f.product_id = e.product_id AND f.received_at >= e.episode_start AND f.received_at < e.episode_end
GROUP BY ALL
"""
