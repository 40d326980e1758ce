"""Running units-per-product totals kept up to date as sales files land.

State lives in one folder and is versioned; nothing is ever rewritten in place:

* ``totals/version=<v>``  the full units-per-product table after run ``v``;
* ``files/version=<v>``   every file counted up to and including run ``v``;
* ``commits/version=<v>`` one row, written last, that makes run ``v`` visible.

A run reads the latest committed version, lists the landed files, keeps those
not yet counted, aggregates only them and merges the result into the totals.
A run that stops before its commit row leaves nothing visible, so rerunning it
counts no file twice. A run with no new files commits nothing. One writer at a
time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.jobs import product_totals_from_lines
from tillroll.sources.fs import child_names, path_exists
from tillroll.sources.lines import escape_path, list_landed_files, read_landed_lines

TOTALS_SCHEMA = "product_id string, total_quantity bigint"


def latest_commit(spark: SparkSession, state_path: str):
    """The newest commit row; commit folders sort by version, so the newest
    committed folder is read alone."""
    commits = f"{state_path}/commits"
    names = sorted((n for n in child_names(spark, commits) if n.startswith("version=")), reverse=True)
    for name in names:
        if path_exists(spark, f"{commits}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{commits}/{name}").first()
    return None


def commit_run(spark: SparkSession, state_path: str, seq: int, tables: dict[str, DataFrame]) -> str:
    """Write the tables of run ``seq`` and then its commit row; returns the run's version."""
    version = f"{seq:015d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{state_path}/{name}/version={version}")
    spark.createDataFrame([(seq, version)], "seq long, version string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{state_path}/commits/version={version}")
    return version


def current_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """The totals table of the latest committed run (empty before the first)."""
    latest = latest_commit(spark, state_path)
    if latest is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.parquet(f"{state_path}/totals/version={latest.version}")


def update_product_totals(spark: SparkSession, landed_path: str, state_path: str) -> DataFrame:
    """Count the files under ``landed_path`` not counted before; return the totals."""
    latest = latest_commit(spark, state_path)
    if latest is None:
        counted = spark.createDataFrame([], "file_name string")
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
        seq = 0
    else:
        counted = spark.read.parquet(f"{state_path}/files/version={latest.version}")
        totals = spark.read.parquet(f"{state_path}/totals/version={latest.version}")
        seq = latest.seq
    landed = list_landed_files(spark, landed_path)
    new_files = landed.join(counted, "file_name", "left_anti")
    # File paths only (like Spark's own file listing); the rows stay on executors.
    new_paths = [r.file_name for r in new_files.collect()]
    if not new_paths:
        return totals
    added = product_totals_from_lines(read_landed_lines(spark, [escape_path(p) for p in new_paths]))
    merged = (
        totals.unionByName(added)
        .groupBy("product_id")
        .agg(F.sum("total_quantity").cast("long").alias("total_quantity"))
    )
    version = commit_run(
        spark, state_path, seq + 1, {"totals": merged, "files": counted.unionByName(new_files)}
    )
    return spark.read.parquet(f"{state_path}/totals/version={version}")
