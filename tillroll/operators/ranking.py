"""Ordering helpers: top-n lists, per-group top-n, and numbering every row in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit(n)`` plans as a distributed top-k (each task keeps its best
    ``n``, one task merges at most ``tasks × n`` rows); only those rows are numbered.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group (``row_number``, so ties get distinct ranks).

    A ``row_number() <= n`` filter lets Spark insert a partial group limit before
    the shuffle, so a large group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)


def rank_within(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, 3 … within its group, with no gaps and no shared ranks."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def number_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N in ``order`` without funnelling them through one task.

    The rows are range-partitioned and sorted; each partition is numbered locally
    and shifted by the row count of the partitions before it. Only the per-partition
    counts (one row per partition) are combined centrally. The sorted, tagged rows
    are checkpointed to the session's checkpoint folder first, so the counts and
    the numbering read the very same partitions even if a stage is re-run or
    adaptive execution splits the work differently. ``order`` must be a total
    order (unique keys) for the numbering to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_first", "_offset")
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_part", "_pos", "_first", "_offset")
