"""Batch jobs that read landed files or tables and write their results.

Each job validates its locations before doing any work, writes its output, and
returns a :class:`JobResult` whose ``view`` reads the written output back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, ingest
from tillroll.operators.ranking import top_n
from tillroll.operators.summary import local_sales_summary, sales_sql_report
from tillroll.operators.windows import FEED_SQL
from tillroll.functions.numbers import sum_to_cents
from tillroll.functions.text import strip
from tillroll.plans.streams import stream_archive
from tillroll.session import fresh_dir
from tillroll.sources.csv import read_sales_csv, typed_sales_from_lines, write_sales_csv
from tillroll.sources.lines import read_landed_lines
from tillroll.sources.sinks import (
    ViewExistsError,
    read_key_value_view,
    read_numbered_lines,
    write_key_value_view,
)
from tillroll.sources.fs import path_exists
from tillroll.sources.tables import transactions, txn_lines

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    """What a job wrote and the counters it kept."""

    view: DataFrame
    output: str
    counters: dict[str, int] = field(default_factory=dict)


def _require_locations(input_path: str | None, output_path: str | None) -> None:
    if not input_path or not output_path:
        raise ValueError("usage: <input location> <output location> (both are required)")


def _refuse_existing(spark: SparkSession, output_path: str) -> None:
    if path_exists(spark, output_path):
        raise ViewExistsError(f"output folder already exists: {output_path}")


def _line_job(
    spark: SparkSession,
    lines: DataFrame,
    job: ingest.LineJob,
    output_path: str,
    value_name: str,
    aggregate,
    value_type: str,
) -> JobResult:
    """Classify, aggregate and write a key/value view, counting lines per status.

    One aggregate keyed by (status, key) gives both the per-key totals of the
    ``ok`` lines and one count per bad status; the counters are therefore exact
    even when a stage is re-run after an executor is lost (unlike accumulators).
    The aggregate is small (one row per key) and kept for the two uses.
    """
    _refuse_existing(spark, output_path)
    parsed = ingest.with_job_status(lines, job)
    grouped = (
        parsed.groupBy("status", job.key_name)
        .agg(aggregate.alias(value_name), F.count("*").alias("lines"))
        .persist()
    )
    try:
        totals = grouped.where(F.col("status") == "ok").select(job.key_name, value_name)
        write_key_value_view(spark, totals, job.key_name, F.col(value_name), output_path)
        per_status = {r.status: int(r.n) for r in grouped.groupBy("status").agg(F.sum("lines").alias("n")).collect()}
    finally:
        grouped.unpersist()
    counters = {"lines": sum(per_status.values())}
    counters.update({status: per_status.get(status, 0) for status in ingest.STATUSES})
    log.info("%s job: %s", job.name, counters)
    view = read_key_value_view(spark, output_path, job.key_name, value_name, value_type)
    return JobResult(view=view, output=output_path, counters=counters)


def product_count_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Units sold per product from the raw files under ``input_path``.

    Writes ``product_id<TAB>total_quantity`` lines in ascending key order to
    ``output_path`` (which must not exist) and counts malformed lines.
    """
    _require_locations(input_path, output_path)
    _refuse_existing(spark, output_path)
    lines = read_landed_lines(spark, input_path)
    return _line_job(
        spark,
        lines,
        ingest.PRODUCT_JOB,
        output_path,
        "total_quantity",
        F.sum("quantity").cast("long"),
        "bigint",
    )


def category_revenue_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Revenue per category from the raw files under ``input_path``.

    Writes ``category<TAB>revenue`` lines in ascending key order to
    ``output_path`` (which must not exist) and counts malformed lines.
    """
    _require_locations(input_path, output_path)
    _refuse_existing(spark, output_path)
    lines = read_landed_lines(spark, input_path)
    return _line_job(
        spark,
        lines,
        ingest.CATEGORY_JOB,
        output_path,
        "revenue",
        sum_to_cents(F.col("amount")),
        "decimal(38,2)",
    )


def product_totals_from_lines(lines: DataFrame) -> DataFrame:
    """64-bit units per trimmed product key over the product job's ``ok`` lines."""
    parsed = ingest.with_job_status(lines, ingest.PRODUCT_JOB).where(F.col("status") == "ok")
    return parsed.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))


def csv_sales_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """The Spark SQL sales report straight from the CSV files under ``csv_path``.

    The lines are parsed once into a typed table, which the sections of the report then
    read column by column.
    """
    return sales_sql_report(spark, _typed_files(spark, csv_path))


def csv_sales_summary(spark: SparkSession, csv_path: str) -> DataFrame:
    """The exploratory sales summary straight from the CSV files under ``csv_path``."""
    return local_sales_summary(_typed_files(spark, csv_path))


def _typed_files(spark: SparkSession, csv_path: str) -> DataFrame:
    lines = read_landed_lines(spark, csv_path).withColumn("line_no", F.lit(None).cast("long"))
    table = fresh_dir(spark, "typed-sales")
    typed_sales_from_lines(lines).drop("file_name", "line_no").write.parquet(table)
    return spark.read.parquet(table)


def export_key_value_view(spark: SparkSession, lines: DataFrame, output_path: str) -> JobResult:
    """Write the units-per-product view of ``lines`` and read it back with positions."""
    _refuse_existing(spark, output_path)
    totals = product_totals_from_lines(lines)
    write_key_value_view(spark, totals, "product_id", F.col("total_quantity"), output_path)
    return JobResult(view=read_numbered_lines(spark, output_path), output=output_path)


def line_top_products_job(spark: SparkSession, lines: DataFrame, n: int = 10) -> JobResult:
    """Top ``n`` products by units over the ``ok`` product lines, and the number of
    distinct products among those lines.

    The lines are parsed and aggregated once; the per-product totals (one row per
    product) are kept for both the top-n and the distinct count, and only the
    ``n`` best rows reach the driver.
    """
    totals = product_totals_from_lines(lines).persist()
    try:
        top = top_n(totals, [F.desc("total_quantity"), F.asc("product_id")], n).select(
            "rank", "product_id", "total_quantity"
        )
        rows = top.collect()
        counters = {"distinct_products": int(totals.count())}
    finally:
        totals.unpersist()
    log.info("distinct products among valid lines: %s", counters["distinct_products"])
    view = spark.createDataFrame(rows, "rank int, product_id string, total_quantity bigint")
    return JobResult(view=view, output="", counters=counters)


def load_typed_sales(spark: SparkSession, lines: DataFrame, output_path: str) -> JobResult:
    """Parse raw lines with the fixed schema and write the typed table as parquet."""
    _refuse_existing(spark, output_path)
    typed_sales_from_lines(lines).write.mode("errorifexists").parquet(output_path)
    return JobResult(view=spark.read.parquet(output_path), output=output_path)


def export_sales_csv(spark: SparkSession, sales: DataFrame, output_path: str) -> JobResult:
    """Write the typed sales table as CSV (replacing the target) and read it back."""
    write_sales_csv(sales, output_path)
    return JobResult(view=read_sales_csv(spark, output_path), output=output_path)


# -- (spark, data_dir) entry points over the named tables ---------------------------


def export_key_value_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units-per-product view of ``txn_lines``, written to a new folder and read back."""
    out = fresh_dir(spark, "product-view")
    return export_key_value_view(spark, txn_lines(spark, data_dir), out).view


def line_top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products over the valid product lines of ``txn_lines``."""
    return line_top_products_job(spark, txn_lines(spark, data_dir)).view


def load_typed_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``txn_lines`` parsed with the fixed schema, written as a typed table and read back."""
    out = fresh_dir(spark, "typed-sales")
    return load_typed_sales(spark, txn_lines(spark, data_dir), out).view


def export_sales_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transactions`` written as CSV and read back with its schema."""
    out = fresh_dir(spark, "sales-csv")
    return export_sales_csv(spark, transactions(spark, data_dir), out).view


def quarantine_bad_lines(spark: SparkSession, lines: DataFrame, output_path: str) -> JobResult:
    """Write every line a job cannot use, with the reason, to its own table.

    Valid lines are left where they are for the aggregation jobs, which skip the
    bad ones by the same rules.
    """
    _refuse_existing(spark, output_path)
    bad = ingest.quarantined_lines(lines)
    bad.write.mode("errorifexists").partitionBy("job").parquet(output_path)
    view = spark.read.parquet(output_path).select("file_name", "line_no", "job", "status", "line")
    return JobResult(view=view, output=output_path)


def quarantine_bad_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad lines of ``txn_lines``, written to a quarantine table and read back."""
    out = fresh_dir(spark, "quarantine")
    return quarantine_bad_lines(spark, txn_lines(spark, data_dir), out).view


def clean_sales_table(spark: SparkSession, sales: DataFrame, output_path: str) -> JobResult:
    """Write the cleaned sales table to a new location and read it back."""
    _refuse_existing(spark, output_path)
    cleaning.clean_sales(sales).write.mode("errorifexists").parquet(output_path)
    return JobResult(view=spark.read.parquet(output_path), output=output_path)


def clean_sales_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``transactions`` with labels spelled one way and without repeated rows."""
    return clean_sales_table(spark, transactions(spark, data_dir), fresh_dir(spark, "clean-sales")).view


def merge_product_totals(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Units sold per product so far, from landed lines and the live feed together.

    Orders of the feed that are also on a usable landed line were counted by the batch
    already, and only count there. An empty order id is no order and matches nothing.
    """

    def usable(rows: DataFrame) -> DataFrame:
        parsed = ingest.with_job_status(rows.select("line"), ingest.PRODUCT_JOB).where(F.col("status") == "ok")
        return parsed.select(strip(F.substring_index("line", ",", 1)).alias("order_id"), "product_id", "quantity")

    landed, live = usable(lines), usable(feed)
    orders = landed.select("order_id").distinct()
    named = live.where(F.col("order_id") != "").join(orders, "order_id", "left_anti")
    fresh = named.unionByName(live.where(F.col("order_id") == ""))
    none = F.lit(0).cast("long")
    # Each side is summed by itself first, so a best-selling product is one row a task.
    both = (
        landed.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("batch_quantity"), none.alias("live_quantity"))
    ).unionByName(
        fresh.groupBy("product_id").agg(none.alias("batch_quantity"), F.sum("quantity").cast("long").alias("live_quantity"))
    )
    totals = both.groupBy("product_id").agg(
        F.sum("batch_quantity").cast("long").alias("batch_quantity"), F.sum("live_quantity").cast("long").alias("live_quantity")
    )
    return totals.withColumn("total_quantity", F.col("batch_quantity") + F.col("live_quantity"))


def merged_product_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and live units per product; the feed comes through the archive's stream."""
    return merge_product_totals(txn_lines(spark, data_dir), stream_archive(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, built on the line-status SQL.
def _with_parsed(select: str, parsed_sql: str) -> str:
    return f"WITH parsed AS ({parsed_sql}) {select}"


PRODUCT_COUNT_JOB_SQL = _with_parsed(
    "SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM parsed GROUP BY 1",
    ingest.PARSE_PRODUCT_QUANTITY_SQL,
)

CATEGORY_REVENUE_JOB_SQL = _with_parsed(
    "SELECT category, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue FROM parsed GROUP BY 1",
    ingest.PARSE_CATEGORY_AMOUNT_SQL,
)

EXPORT_KEY_VALUE_VIEW_SQL = _with_parsed(
    "SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS position, "
    "product_id || chr(9) || CAST(total_quantity AS VARCHAR) AS line "
    "FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM parsed GROUP BY 1)",
    ingest.PARSE_PRODUCT_QUANTITY_SQL,
)

LINE_TOP_PRODUCTS_JOB_SQL = _with_parsed(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INTEGER) AS rank, "
    "product_id, total_quantity "
    "FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM parsed GROUP BY 1)) "
    "WHERE rank <= 10",
    ingest.PARSE_PRODUCT_QUANTITY_SQL,
)

EXPORT_SALES_CSV_SQL = "SELECT * FROM transactions"

MERGED_PRODUCT_TOTALS_SQL = f"""
WITH landed AS (
  SELECT trim(string_split(line, ',')[1], chr(32) || chr(9) || chr(13) || chr(10)) AS order_id,
         pkey AS product_id, CAST(qty AS BIGINT) AS quantity
  FROM ({ingest.CLASSIFIED_LINES_SQL}) WHERE product_status = 'ok'
), live AS (
  SELECT trim(string_split(line, ',')[1], chr(32) || chr(9) || chr(13) || chr(10)) AS order_id,
         pkey AS product_id, CAST(qty AS BIGINT) AS quantity
  FROM ({FEED_SQL}) WHERE status = 'ok'
), counted AS (
  SELECT product_id, quantity AS b, 0 AS l FROM landed
  UNION ALL
  SELECT product_id, 0, quantity FROM live
  WHERE order_id = '' OR order_id NOT IN (SELECT order_id FROM landed)
)
SELECT product_id, CAST(sum(b) AS BIGINT) AS batch_quantity, CAST(sum(l) AS BIGINT) AS live_quantity,
       CAST(sum(b) + sum(l) AS BIGINT) AS total_quantity
FROM counted GROUP BY product_id
"""
