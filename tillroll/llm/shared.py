"""Helpers shared by the text operators: saved results, bounded samples, gapless positions."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

# A word is a run of characters other than space, tab, line feed and the other
# ASCII space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Size of a bitmap of keys: 16 MB.
BITS = 1 << 27
# Parts in which the rows of a group are put in order.
CHUNKS = 1024


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and written to the shared checkpoint folder.

    Later reads take the files, so a lost executor costs no recomputation of what
    came before. Spark removes the files when the result is no longer referenced
    and ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    sc = rows.sparkSession.sparkContext
    root = checkpoint_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def with_package(rows: DataFrame) -> DataFrame:
    """``rows``, after sending this package to the executors, once for each application.

    Functions that run in Python workers import it there, whether it is installed or not.
    """
    sc, package = rows.sparkSession.sparkContext, Path(__file__).parents[1]
    if package.is_dir() and not any(Path(f).name == f"{package.name}.zip" for f in sc.listFiles):
        archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(package.rglob("*.py")):
                out.write(file, file.relative_to(package.parent))
        sc.addPyFile(str(archive))
    return rows


def words(text: Column) -> Column:
    """All words of ``text`` in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, fixed by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every label, picked by a hash of ``key``.

    A first pass counts the labels (reading no other column), so that the second pass
    only carries about as many rows as are kept: no label is sorted as a whole. The
    same rows always give the same sample. Rows without a label are left out.
    """
    usable = rows.where(F.col(label).isNotNull())
    sizes = usable.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_size"))
    share = F.xxhash64(F.col(key), F.lit(17)).bitwiseAND(F.lit((1 << 40) - 1)) / F.lit(float(1 << 40))
    # Half as many again as needed, plus a margin, so that every label fills up.
    few = usable.join(F.broadcast(sizes), F.col(label) == F.col("_label")).where(
        share < F.lit(1.5 * per_label + 50) / F.col("_size")
    )
    order = Window.partitionBy(label).orderBy(share, key)
    return few.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop(
        "_rank", "_label", "_size"
    )


def running_start(rows: DataFrame, group: list[str], key: str, size: Column, start: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over all earlier rows of the same group.

    With a size of 1 this is a gapless position from 0. Every group is cut into chunks
    by a hash of ``key``; rows are summed within their chunk and shifted by the totals
    of the chunks before it, so that no task holds a whole group. ``rows`` is read
    twice, the first time only for the columns that ``size``, ``group`` and ``key`` need.
    Rows with equal keys are in one chunk. The order is the same whatever Spark's settings.
    """
    with_chunk = rows.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(CHUNKS)).cast("int"))
    totals = with_chunk.groupBy(*group, "_chunk").agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        *[F.col(g).alias(f"_{g}") for g in group],
        F.col("_chunk").alias("_of"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"),
    )
    within = Window.partitionBy(*group, "_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    matches = F.col("_chunk") == F.col("_of")
    for g in group:
        matches = matches & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (
        with_chunk.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(shifts, matches)
        .withColumn(start, (F.col("_within") + F.col("_shift")).cast("long"))
        .drop("_chunk", "_of", "_shift", "_within", *[f"_{g}" for g in group])
    )


def bitmap(keys: DataFrame, column: str, bits: int = BITS) -> Callable[[np.ndarray], np.ndarray]:
    """A test for 64-bit numbers that all ``keys`` pass, and few others; it takes ``bits`` bits at most."""
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    found = keys.groupBy(F.shiftright(place, 6).cast("int").alias("block")).agg(F.bit_or(bit).alias("set")).toArrow()
    blocks = np.zeros(bits // 64, np.uint64)
    blocks[found["block"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    shared = keys.sparkSession.sparkContext.broadcast(blocks)

    def has(numbers: np.ndarray) -> np.ndarray:
        at = numbers & np.uint64(bits - 1)
        return (shared.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0

    return has


def passed(batch: pa.RecordBatch, column: str, test: Callable[[np.ndarray], np.ndarray], inside: bool = True) -> pa.RecordBatch:
    """The rows of a batch that ``passing`` keeps, for functions that go on with them in the same worker."""
    numbers = batch[column].to_numpy(zero_copy_only=False).view(np.uint64)
    return batch.filter(pa.array(test(numbers) == inside))


def passing(rows: DataFrame, column: str, test: Callable[[np.ndarray], np.ndarray], inside: bool = True) -> DataFrame:
    """The ``rows`` whose 64-bit number in ``column`` passes the test of a bitmap, or all others.

    Put before a join, it keeps rows without a partner out of the shuffle.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield passed(batch, column, test, inside)

    return with_package(rows).mapInArrow(select, rows.schema)
