"""The feed as a stream: landed parquet files of (seq, received_at, stored_at, line)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.schema import FEED_SCHEMA


@dataclass(frozen=True)
class FeedSource:
    """Where feed files land.

    ``folder`` is watched for new files; ``glob`` narrows which file names count
    (for a folder that also holds other tables); ``max_files_per_trigger`` bounds
    a micro-batch; ``max_file_age`` (such as ``"7d"``) lets the source forget
    files older than that relative to the newest one. ``file_format`` is ``"parquet"`` for files of feed rows
    (seq, received_at, stored_at, line) or ``"text"`` for files of bare CSV lines:
    those carry no times, so each line is stamped with its micro-batch's time
    (kept in the checkpoint, so a replayed batch gets the same stamp) and has no seq.
    """

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None
    file_format: str = "parquet"
    max_file_age: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.max_file_age:
            reader = reader.option("maxFileAge", self.max_file_age)
        if self.file_format == "parquet":
            return reader.schema(FEED_SCHEMA).parquet(self.folder)
        if self.file_format == "text":
            lines = reader.option("lineSep", "\n").text(self.folder)
            arrived = F.current_timestamp()
            return lines.select(
                F.lit(None).cast("long").alias("seq"),
                arrived.alias("received_at"),
                arrived.alias("stored_at"),
                F.col("value").alias("line"),
            )
        raise ValueError(f"unknown feed file format: {self.file_format}")


def feed_table_source(data_dir: str, max_files_per_trigger: int | None = None) -> FeedSource:
    """The ``txn_feed`` table of a data folder read as a stream.

    The table may be one file or a folder of part files, hence the pattern.
    """
    return FeedSource(f"{data_dir.rstrip('/')}/txn_feed.parquet*", None, max_files_per_trigger)


# How a stream is driven: "available" processes what has landed and stops
# (catch-up and replay); a duration such as "5 seconds" runs continuously with
# micro-batches of that period.
def apply_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drive(query, trigger: str, wait: bool):
    """Wait for a started query as its trigger allows.

    With ``wait``, an ``"available"`` query runs until it stops by itself; a
    processing-time query runs its micro-batches until everything landed so far
    is processed and is then stopped. Without ``wait`` the running query is
    returned as is.
    """
    if not wait:
        return query
    if trigger == "available":
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    return query
