"""Streaming sliding-window totals: the product leaderboard (and its spike
alerts) and per-window category revenue.

Every micro-batch (``foreachBatch``, one folder per batch, replay-safe):

1. keeps the batch's ``ok`` rows, expands them into their sliding windows and
   sums the measure per (window, key) within the batch; these partial sums are
   the job's state (``partials/``);
2. advances the event-time frontier: the latest arrival time seen so far minus
   the allowed lateness. Windows that end at or before the frontier are complete;
3. publishes (``board/``) every window that became complete in this batch (for
   the leaderboard its ranked top ``n``), and republishes any complete window that this batch's
   late rows changed, so a late row is never lost; ``windows/`` records which
   windows each batch published.

When the input ends (a finite replay), :func:`close` publishes the windows still
open. The published table holds, for every window, the rows of the batch that
published it last, so a window never appears twice. The progress row is written
last: a step stopped before it does not count, and the next one replaces what it
left. Restarting from the checkpoint resumes after the last recorded batch; a
replayed batch that was recorded writes nothing again.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import sum_in_parts, to_cents, whole_and_part
from tillroll.operators import windows as W
from tillroll.sources.fs import child_names, path_exists
from tillroll.streaming.jobs import sized, write_once
from tillroll.streaming.source import FeedSource, apply_trigger, drive

# Frontier (microseconds since the epoch) that marks the input as closed, so
# every window counts as complete: 9999-12-31 00:00:00 UTC.
END_OF_INPUT_US = 253_402_214_400_000_000
HOUR_US = 3_600_000_000
# Micro-batch ``b`` is recorded as version ``b * BATCH_STRIDE``; the versions in
# between belong to :meth:`WindowedTotals.advance` calls made after that batch.
BATCH_STRIDE = 1000


@dataclass(frozen=True)
class LeaderboardSpec:
    """Window shape, board size, optional alert threshold and allowed lateness."""

    n: int = W.TOP_N
    length: str = W.WINDOW_LENGTH
    slide: str = W.WINDOW_SLIDE
    threshold: int | None = None
    lateness_seconds: int = 5
    compact_every: int = 100


class WindowedTotals:
    """State folders of one sliding-window totals job under ``base``.

    Subclasses name the key and measure columns, pick the ``ok`` rows from the
    stream (:meth:`ok_rows`) and turn complete window totals into published rows
    (:meth:`present`).

    ``partials/window_hour=<h>/version=<v>`` holds the partial sums of batch
    ``v`` for windows starting in hour ``h`` (hours since the epoch, UTC). A
    batch reads only the hours it can affect (the newly complete windows and the windows its own rows touched), so
    its cost does not grow with the length of the stream.
    """

    key: str = "key"
    measure: str = "value"
    output_schema: str = ""

    def __init__(self, spark: SparkSession, base: str, spec: LeaderboardSpec = LeaderboardSpec()):
        self.spark = spark
        self.base = base.rstrip("/")
        self.spec = spec
        self.checkpoint = f"{self.base}/checkpoint"
        self.partials = f"{self.base}/partials"
        self.progress = f"{self.base}/progress"
        self.board = f"{self.base}/board"
        self.windows = f"{self.base}/windows"
        self.compacted = f"{self.base}/compacted"
        self._intervals: dict[str, int] = {}
        self._rows: dict[int, tuple[int | None, int | None]] = {}
        # A micro-batch and an advance of the same job never publish at once.
        self._publishing = threading.RLock()

    # -- state helpers -------------------------------------------------------
    def _read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _version_path(self, root: str, version: int) -> str:
        return f"{root}/version={version:014d}"

    def _committed(self, version: int) -> bool:
        return version >= 0 and path_exists(self.spark, self._version_path(self.progress, version) + "/_SUCCESS")

    def _latest_recorded(self, below: int | None = None) -> int | None:
        """The newest recorded version (below ``below`` when given).

        For a micro-batch the previous batch and the advances right after it are
        checked first, which takes one or two look-ups; otherwise the progress
        folder is listed and scanned newest first.
        """
        if below is not None:
            if below % BATCH_STRIDE:
                if self._committed(below - 1):
                    return below - 1
            elif self._committed(below - BATCH_STRIDE):
                v = below - BATCH_STRIDE
                while (v + 1) % BATCH_STRIDE and self._committed(v + 1):
                    v += 1
                return v
        names = [n for n in child_names(self.spark, self.progress) if n.startswith("version=")]
        for v in sorted((int(n.split("=", 1)[1]) for n in names), reverse=True):
            if (below is None or v < below) and self._committed(v):
                return v
        return None

    def _before(self, version: int) -> tuple[int | None, int | None]:
        """(latest arrival, frontier) in epoch microseconds as recorded before ``version``.

        Each progress row carries the running values, so only the newest earlier
        row is read.
        """
        latest = self._latest_recorded(below=version)
        if latest is None:
            return None, None
        if latest not in self._rows:
            row = self.spark.read.parquet(self._version_path(self.progress, latest)).first()
            self._rows = {latest: (row["max_received_us"], row["frontier_us"])}
        return self._rows[latest]

    def _length_us(self) -> int:
        """Window length in microseconds (``spec.length`` read as a Spark interval)."""
        return self._micros(self.spec.length)

    def _micros(self, interval: str) -> int:
        if interval not in self._intervals:
            length = F.expr(f"INTERVAL {interval}").cast("long") * F.lit(1_000_000)
            self._intervals[interval] = int(self.spark.range(1).select(length).first()[0])
        return self._intervals[interval]

    def _hours_between(self, lo_us: int | None, hi_us: int | None) -> list[int]:
        """Stored window hours whose windows may start in [lo_us, hi_us]."""
        hours = [
            int(n.split("=", 1)[1]) for n in child_names(self.spark, self.partials) if n.startswith("window_hour=")
        ]
        lo = None if lo_us is None else lo_us // HOUR_US
        hi = None if hi_us is None else hi_us // HOUR_US
        return [h for h in hours if (lo is None or h >= lo) and (hi is None or h <= hi)]

    def _read_hours(self, hours: list[int], version: int) -> DataFrame | None:
        if not hours:
            return None
        paths = [f"{self.partials}/window_hour={h}" for h in sorted(set(hours))]
        return (
            self.spark.read.option("basePath", self.partials)
            .parquet(*paths)
            .where(F.col("version") <= version)
        )

    # -- one publication step ----------------------------------------------------
    def _publish(
        self,
        version: int,
        prev_frontier: int | None,
        new_frontier: int,
        touched: DataFrame | None,
        touched_hours: list[int],
    ) -> None:
        length = self._length_us()
        lo = None if prev_frontier is None else prev_frontier - length
        due_hours = self._hours_between(lo, new_frontier - length + 1)
        late_hours = touched_hours if prev_frontier is not None else []
        partials = self._read_hours(due_hours + late_hours, version)
        if partials is None:
            return
        end_us = F.unix_micros("window_end")
        due = partials.where(end_us <= F.lit(new_frontier))
        if prev_frontier is not None:
            due = due.where(end_us > F.lit(prev_frontier))
        windows = due.select("window_start")
        if touched is not None and prev_frontier is not None:
            late = touched.where(end_us <= F.lit(prev_frontier))
            windows = windows.unionByName(late.select("window_start"))
        windows = windows.distinct()
        tag = F.lit(version).cast("long").alias("published_version")
        windows_path = self._version_path(self.windows, version)
        # A version without a progress row does not count yet, so whatever a stopped attempt
        # left of it is replaced: that attempt may have published fewer windows.
        # One row per window published in this step: a single small file.
        windows.select("window_start", tag).coalesce(1).write.mode("overwrite").parquet(windows_path)
        chosen = self.spark.read.parquet(windows_path).select("window_start")
        totals = (
            partials.join(chosen, "window_start", "left_semi")
            .groupBy("window_start", "window_end", self.key)
            .agg(self.combine(F.col("total")).alias("total"))
        )
        # At most ``rows_per_window`` rows per published window.
        expected_rows = chosen.count() * self.rows_per_window()
        rows = self.present(totals).select(*self.output_columns(), tag)
        sized(rows, expected_rows).write.mode("overwrite").parquet(self._version_path(self.board, version))

    def _record(self, version: int, max_received_us: int | None, frontier_us: int | None) -> None:
        row = self.spark.createDataFrame(
            [(max_received_us, frontier_us)], "max_received_us long, frontier_us long"
        )
        write_once(row.coalesce(1), self._version_path(self.progress, version))

    # -- the per-batch handler -------------------------------------------------------
    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._publishing:
            self._handle_batch(batch, batch_id)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id * BATCH_STRIDE
        if path_exists(self.spark, self._version_path(self.progress, version) + "/_SUCCESS"):
            return
        ok = batch.select("received_at", self.key, self.measure)
        w = F.window("received_at", self.spec.length, self.spec.slide)
        partial = (
            ok.withColumn("_w", w)
            .groupBy("_w", self.key)
            .agg(
                self.combine(F.col(self.measure)).alias("total"),
                F.max(F.unix_micros("received_at")).alias("last_received_us"),
            )
            .select(
                F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"),
                self.key,
                "total",
                "last_received_us",
                F.floor(F.unix_micros(F.col("_w.start")) / F.lit(HOUR_US)).cast("long").alias("window_hour"),
                F.lit(version).cast("long").alias("version"),
            )
        ).persist()
        try:
            stats = partial.agg(
                F.max("last_received_us").alias("batch_max"),
                F.collect_set("window_hour").alias("hours"),
                F.count("*").alias("rows"),
            ).first()
            # Rewrites only this batch's (hour, version) folders, so a replay is safe.
            (
                sized(partial, stats["rows"])
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_hour", "version")
                .parquet(self.partials)
            )
            batch_max = stats["batch_max"]
            prev_max, prev_frontier = self._before(version)
            latest = max([t for t in (prev_max, batch_max) if t is not None], default=None)
            if prev_frontier is not None and prev_frontier >= END_OF_INPUT_US:
                frontier = prev_frontier
            elif latest is not None:
                frontier = max(latest - int(self.spec.lateness_seconds) * 1_000_000, prev_frontier or 0)
            else:
                frontier = prev_frontier
            if frontier is not None:
                touched = partial.select("window_start", "window_end")
                self._publish(version, prev_frontier, frontier, touched, list(stats["hours"] or []))
            self._record(version, latest, frontier)
        finally:
            partial.unpersist()
        if self.spec.compact_every and batch_id > 0 and batch_id % self.spec.compact_every == 0:
            self.compact(version)

    # -- driving the stream -------------------------------------------------------------
    def start(self, source: FeedSource, trigger: str = "available", wait: bool = True) -> StreamingQuery:
        parsed = self.ok_rows(source.read(self.spark))
        writer = parsed.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(
            self.handle_batch
        )
        return drive(apply_trigger(writer, trigger).start(), trigger, wait)

    def advance(self, until_us: int) -> None:
        """Publish every window ending at or before ``until_us`` (epoch microseconds).

        A live stream with no new lines runs no micro-batches, so its frontier
        stands still; calling this with the current time minus the allowed lateness
        publishes the windows that have become complete meanwhile. It is recorded
        like a batch (the version after the last one), so it is never repeated. A call
        that finds no window to publish records nothing, so there is no limit to them.
        """
        with self._publishing:
            self._advance(until_us)

    def _advance(self, until_us: int) -> None:
        last = self._latest_recorded()
        if last is None:
            return
        prev_max, prev_frontier = self._before(last + 1)
        if prev_frontier is not None and prev_frontier >= until_us:
            return
        if until_us < END_OF_INPUT_US and not self._ends_between(prev_frontier, until_us, prev_max):
            return
        version = last + 1
        self._publish(version, prev_frontier, until_us, None, [])
        self._record(version, prev_max, until_us)

    def _ends_between(self, after_us: int | None, until_us: int, latest_us: int | None) -> bool:
        """Whether a window that can hold rows ends after ``after_us``, up to ``until_us``.

        Rows reach up to ``latest_us``, and no window that holds them ends more than a
        window's length later.
        """
        if latest_us is None:
            return False
        last = min(until_us, latest_us + self._length_us())
        slide = self._micros(self.spec.slide)
        return after_us is None or (last - self._length_us()) // slide > (after_us - self._length_us()) // slide

    def run_live(self, source: FeedSource, trigger: str = "5 seconds", seconds: float | None = None) -> None:
        """Run until stopped (or for ``seconds``), publishing windows as the clock passes them.

        Between micro-batches the clock moves the frontier, so that a window is published
        within seconds of its end even if no more lines arrive.
        """
        query = self.start(source, trigger, wait=False)
        until = None if seconds is None else time.monotonic() + seconds
        try:
            while not query.awaitTermination(1) and (until is None or time.monotonic() < until):
                self.advance(int((time.time() - self.spec.lateness_seconds) * 1_000_000))
        finally:
            query.stop()

    def close(self) -> None:
        """The input has ended: publish every window not yet complete."""
        self.advance(END_OF_INPUT_US)

    def _versions(self, root: str, after: int) -> list[int]:
        """Committed ``version=<v>`` folders of ``root`` with ``v > after``."""
        out = []
        for name in child_names(self.spark, root):
            if name.startswith("version="):
                v = int(name.split("=", 1)[1])
                if v > after and path_exists(self.spark, f"{root}/{name}/_SUCCESS"):
                    out.append(v)
        return sorted(out)

    def _latest_compaction(self, upto: int | None = None) -> int | None:
        ids = []
        for name in child_names(self.spark, self.compacted):
            if name.startswith("upto="):
                v = int(name.split("=", 1)[1])
                done = path_exists(self.spark, f"{self.compacted}/{name}/windows/_SUCCESS")
                if done and (upto is None or v <= upto):
                    ids.append(v)
        return max(ids) if ids else None

    def _published_parts(self, upto: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
        """(board rows, published windows) as of version ``upto`` (all when None)."""
        base = self._latest_compaction(upto)
        boards, windows = [], []
        if base is not None:
            boards.append(self.spark.read.parquet(f"{self.compacted}/upto={base:014d}/board"))
            windows.append(self.spark.read.parquet(f"{self.compacted}/upto={base:014d}/windows"))
        after = -1 if base is None else base
        # ``progress`` is written last: a step that was stopped before it does not count yet.
        recorded = set(self._versions(self.progress, after))
        keep = [v for v in self._versions(self.windows, after) if v in recorded and (upto is None or v <= upto)]
        board_versions = set(self._versions(self.board, after))
        if keep:
            windows.append(self.spark.read.parquet(*[self._version_path(self.windows, v) for v in keep]))
            with_rows = [v for v in keep if v in board_versions]
            if with_rows:
                boards.append(self.spark.read.parquet(*[self._version_path(self.board, v) for v in with_rows]))
        if not windows:
            return None, None

        def union(parts: list[DataFrame]) -> DataFrame:
            out = parts[0]
            for extra in parts[1:]:
                out = out.unionByName(extra)
            return out

        cols = self.output_columns() + ["published_version"]
        board = union([b.select(*cols) for b in boards]) if boards else None
        return board, union([w.select("window_start", "published_version") for w in windows])

    def _latest_rows(self, board: DataFrame, windows: DataFrame) -> DataFrame:
        latest = windows.groupBy("window_start").agg(F.max("published_version").alias("published_version"))
        return board.join(latest, ["window_start", "published_version"], "left_semi")

    def compact(self, upto: int) -> None:
        """Write the published table as of version ``upto`` as one compacted copy, so
        later reads skip the per-batch folders before it."""
        target = f"{self.compacted}/upto={upto:014d}"
        if path_exists(self.spark, f"{target}/windows/_SUCCESS"):
            return
        board, windows = self._published_parts(upto)
        if windows is None:
            return
        latest = windows.groupBy("window_start").agg(F.max("published_version").alias("published_version"))
        if board is not None:
            write_once(self._latest_rows(board, windows), f"{target}/board")
        else:
            write_once(
                self.spark.createDataFrame([], f"{self.output_schema}, published_version long"),
                f"{target}/board",
            )
        write_once(latest, f"{target}/windows")

    def published(self) -> DataFrame:
        """The published table: each window's rows from the batch that published it last."""
        board, windows = self._published_parts()
        if board is None or windows is None:
            return self.spark.createDataFrame([], self.output_schema)
        return self._latest_rows(board, windows).select(*self.output_columns())

    # -- what a subclass decides ------------------------------------------------------
    def output_columns(self) -> list[str]:
        return [f.split(" ")[0] for f in self.output_schema.split(", ")]

    def rows_per_window(self) -> int:
        """Upper estimate of published rows per window, for sizing output files."""
        return 1_000

    def combine(self, values: Column) -> Column:
        """The sum of measures, or of such sums."""
        return F.sum(values).cast("long")

    def ok_rows(self, feed: DataFrame) -> DataFrame:
        """(received_at, key, measure) of the feed rows that count."""
        raise NotImplementedError

    def present(self, totals: DataFrame) -> DataFrame:
        """Published rows from (window_start, window_end, key, total) of complete windows."""
        raise NotImplementedError


class Leaderboard(WindowedTotals):
    """Top ``n`` products by units per sliding window; with ``spec.threshold`` set,
    only the top-``n`` rows whose units exceed it (spike alerts)."""

    key = "product_id"
    measure = "quantity"
    output_schema = (
        "window_start timestamp, window_end timestamp, rank int, product_id string, total_quantity bigint"
    )

    def rows_per_window(self) -> int:
        return max(1, self.spec.n)

    def ok_rows(self, feed: DataFrame) -> DataFrame:
        parsed = W.parse_feed(feed).where(F.col("status") == "ok")
        return parsed.select("received_at", "product_id", "quantity")

    def present(self, totals: DataFrame) -> DataFrame:
        top = W.top_per_window(totals.withColumnRenamed("total", "total_quantity"), self.spec.n)
        if self.spec.threshold is not None:
            top = W.spikes(top, self.spec.threshold)
        return top


class WindowRevenue(WindowedTotals):
    """Revenue per category per sliding window, from the category job's ``ok`` rows,
    summed exactly and rounded once to cents."""

    key = "category"
    measure = "amount"
    output_schema = "window_start timestamp, window_end timestamp, category string, revenue decimal(38,2)"

    def ok_rows(self, feed: DataFrame) -> DataFrame:
        return W.ok_feed_categories(feed).withColumn("amount", whole_and_part(F.col("amount")))

    def combine(self, values: Column) -> Column:
        return sum_in_parts(values)

    def present(self, totals: DataFrame) -> DataFrame:
        return totals.select("window_start", "window_end", "category", to_cents(F.col("total")).alias("revenue"))
