"""Streaming jobs whose output is a table: parse, archive, quarantine, audit, totals.

Each job reads the feed with ``readStream``, keeps its progress in a checkpoint
folder and writes to a table folder. Append-only outputs use Spark's file sink,
which commits every micro-batch once (a replayed batch adds nothing). Outputs
that change over time (counts, running totals) use ``foreachBatch`` writing one
folder per batch id; a replayed batch finds its folder committed and skips it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import ingest
from tillroll.operators.windows import parse_feed
from tillroll.sources.fs import child_names, is_committed
from tillroll.streaming.source import FeedSource, apply_trigger, drive


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint folder of one streaming job."""

    table: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "StreamPaths":
        return cls(f"{base}/table", f"{base}/checkpoint")


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it.

    Makes ``foreachBatch`` output idempotent: a batch replayed after a restart
    finds its folder committed and leaves it alone; a folder left half-written by
    an interrupted attempt of the same batch is replaced.
    """
    if is_committed(df.sparkSession, path):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Rows per file written by a micro-batch. Adaptive execution does not coalesce
# partitions inside a micro-batch, so batch outputs are sized by their row count.
ROWS_PER_FILE = 1_000_000


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` narrowed (without a shuffle) to about one partition per ``ROWS_PER_FILE`` rows."""
    return df.coalesce(max(1, -(-rows // ROWS_PER_FILE)))


def _run(query: StreamingQuery, wait: bool, trigger: str = "available") -> StreamingQuery:
    return drive(query, trigger, wait)


def parsed_feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """The feed stream with each line's product-job status and, for ok rows, key and units."""
    return parse_feed(source.read(spark))


def start_parse(
    spark: SparkSession, source: FeedSource, paths: StreamPaths, trigger: str = "available", wait: bool = True
) -> StreamingQuery:
    """Append (seq, received_at, status, product_id, quantity) for every feed row."""
    out = parsed_feed_stream(spark, source)
    writer = (
        out.writeStream.format("parquet")
        .option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _run(apply_trigger(writer, trigger).start(), wait, trigger)


def start_archive(
    spark: SparkSession, source: FeedSource, paths: StreamPaths, trigger: str = "available", wait: bool = True
) -> StreamingQuery:
    """Append every feed row with its status and UTC arrival date, partitioned by that date."""
    feed = source.read(spark)
    out = ingest.with_job_status(feed, ingest.PRODUCT_JOB).select(
        "seq",
        "received_at",
        "line",
        "status",
        # The UTC calendar date, whatever the session's time zone.
        F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("received_date"),
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint)
        .partitionBy("received_date")
        .outputMode("append")
    )
    return _run(apply_trigger(writer, trigger).start(), wait, trigger)


def start_quarantine(
    spark: SparkSession, source: FeedSource, paths: StreamPaths, trigger: str = "available", wait: bool = True
) -> StreamingQuery:
    """Append the feed rows whose line is short, malformed or has an empty key."""
    feed = source.read(spark)
    out = (
        ingest.with_job_status(feed, ingest.PRODUCT_JOB)
        .where(F.col("status").isin(ingest.BAD_STATUSES))
        .select("seq", "received_at", "status", "line")
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _run(apply_trigger(writer, trigger).start(), wait, trigger)


def start_ingest_audit(
    spark: SparkSession, source: FeedSource, paths: StreamPaths, trigger: str = "available", wait: bool = True
) -> StreamingQuery:
    """Keep per-status line counts current: one snapshot folder per micro-batch.

    A global aggregate of five conditional counts: its state is a single row, and
    complete mode hands the current counts to every batch.
    """
    parsed = parsed_feed_stream(spark, source)
    counts = parsed.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ingest.STATUSES]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1),
            f"{paths.table}/batch={batch_id:012d}",
        )

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
    )
    return _run(apply_trigger(writer, trigger).start(), wait, trigger)


def read_ingest_audit(spark: SparkSession, table: str) -> DataFrame:
    """The latest counts as (status, row_count), every status present."""
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("row_count"))
                for s in ingest.STATUSES
            ]
        )
    )
    newest = _newest_committed(spark, table, "batch=")
    if newest is None:
        zeros = spark.range(1).select(*[F.lit(0).alias(s) for s in ingest.STATUSES])
        return zeros.select(stacked)
    return spark.read.parquet(f"{table}/batch={newest:012d}").select(stacked)


def _committed_ids(
    spark: SparkSession, folder: str, prefix: str, after: int = -1, upto: int | None = None
) -> list[int]:
    """Ids in (after, upto] of the committed ``<prefix><id>`` sub-folders of ``folder``,
    ascending; only those ids are checked for their commit marker."""
    ids = [int(n[len(prefix):]) for n in child_names(spark, folder) if n.startswith(prefix)]
    wanted = [i for i in sorted(ids) if i > after and (upto is None or i <= upto)]
    return [i for i in wanted if is_committed(spark, f"{folder}/{prefix}{i:012d}")]


def _newest_committed(spark: SparkSession, folder: str, prefix: str) -> int | None:
    ids = [int(n[len(prefix):]) for n in child_names(spark, folder) if n.startswith(prefix)]
    for i in sorted(ids, reverse=True):
        if is_committed(spark, f"{folder}/{prefix}{i:012d}"):
            return i
    return None


def start_running_totals(
    spark: SparkSession,
    source: FeedSource,
    paths: StreamPaths,
    trigger: str = "available",
    wait: bool = True,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Running units per product since the start of the feed.

    Spark keeps the per-product sums in its checkpointed state store; update mode
    hands each batch only the products that changed, which are written to
    ``updates/batch=<id>``. Every ``snapshot_every`` batches the current table is
    written to ``snapshots/upto=<id>``, so reading the current totals takes one
    snapshot plus the updates after it.
    """
    parsed = parsed_feed_stream(spark, source).where(F.col("status") == "ok")
    totals = parsed.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            write_once(sized(changed, changed.count()), f"{paths.table}/updates/batch={batch_id:012d}")
        finally:
            changed.unpersist()
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            snapshot = f"{paths.table}/snapshots/upto={batch_id:012d}"
            if not is_committed(spark, snapshot):
                write_once(read_running_totals(spark, paths.table, upto=batch_id), snapshot)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
    )
    return _run(apply_trigger(writer, trigger).start(), wait, trigger)


def read_running_totals(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """Each product's latest running total (as of batch ``upto`` when given)."""
    empty = spark.createDataFrame([], "product_id string, total_quantity bigint")
    snaps = _committed_ids(spark, f"{table}/snapshots", "upto=", upto=upto)
    base_id = snaps[-1] if snaps else -1
    updates = _committed_ids(spark, f"{table}/updates", "batch=", after=base_id, upto=upto)
    parts = []
    if snaps:
        parts.append(
            spark.read.parquet(f"{table}/snapshots/upto={base_id:012d}").withColumn(
                "batch_id", F.lit(base_id).cast("long")
            )
        )
    if updates:
        parts.append(
            spark.read.parquet(*[f"{table}/updates/batch={i:012d}" for i in updates]).select(
                "product_id", "total_quantity", "batch_id"
            )
        )
    if not parts:
        return empty
    combined = parts[0]
    for extra in parts[1:]:
        combined = combined.unionByName(extra)
    return combined.groupBy("product_id").agg(
        F.max_by("total_quantity", "batch_id").alias("total_quantity")
    )
