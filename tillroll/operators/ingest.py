"""Tolerant ingest of raw sales lines.

Every raw line gets a status for each of the two line jobs, tested in this
order, first match wins:

* ``header``    – field 1 is exactly ``order_id``;
* ``short``     – fewer than 7 fields (product job) or 13 (category job);
* ``malformed`` – the job's number field does not parse (product: field 7, a
  32-bit integer; category: field 13, a finite decimal below 10^32);
* ``empty_key`` – the job's key field (product: 3, category: 4) is empty once trimmed;
* ``ok``        – the line counts.

Fields come from :func:`tillroll.functions.text.split_fields`. All of it is
column expressions in one projection, so the scan, split and checks run in one
whole-stage-codegen span with no Python in the loop.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import parse_amount, parse_int32
from tillroll.functions.text import field, split_fields, strip

STATUSES = ["header", "short", "malformed", "empty_key", "ok"]
BAD_STATUSES = ["short", "malformed", "empty_key"]


@dataclass(frozen=True)
class LineJob:
    """How one line job reads a line: field count, key field and number field."""

    name: str
    min_fields: int
    key_field: int
    number_field: int
    parse_number: Callable[[Column], Column]
    key_name: str
    number_name: str


PRODUCT_JOB = LineJob("product", 7, 3, 7, parse_int32, "product_id", "quantity")
CATEGORY_JOB = LineJob("category", 13, 4, 13, parse_amount, "category", "amount")
JOBS = [PRODUCT_JOB, CATEGORY_JOB]


def _split_once(lines: DataFrame, line_col: str) -> DataFrame:
    """Add the split fields as a column of their own.

    Every check reads this one column, so the split runs once per line instead of
    once per check (Spark does not re-inline a costly expression that is used
    several times).
    """
    return lines.withColumn("_fields", split_fields(F.col(line_col)))


def _parts(job: LineJob) -> dict[str, Column]:
    fields = F.col("_fields")
    return {
        f"_{job.name}_key": strip(field(fields, job.key_field)),
        f"_{job.name}_number": job.parse_number(strip(field(fields, job.number_field))),
    }


def _status(job: LineJob) -> Column:
    fields = F.col("_fields")
    return (
        F.when(field(fields, 1) == F.lit("order_id"), F.lit("header"))
        .when(F.size(fields) < job.min_fields, F.lit("short"))
        .when(F.col(f"_{job.name}_number").isNull(), F.lit("malformed"))
        .when(F.col(f"_{job.name}_key") == F.lit(""), F.lit("empty_key"))
        .otherwise(F.lit("ok"))
    )


def with_job_status(lines: DataFrame, job: LineJob, line_col: str = "line") -> DataFrame:
    """Add ``status`` and, for ``ok`` lines, the job's key and number columns.

    The three columns come out of a one-element ``inline``: a later filter on
    ``status`` then stays above the parse instead of being pushed below it with
    the whole parse copied into the filter condition.
    """
    staged = _split_once(lines, line_col).withColumns(_parts(job))
    status = _status(job)
    ok = status == F.lit("ok")
    parsed = F.struct(
        status.alias("status"),
        F.when(ok, F.col(f"_{job.name}_key")).alias(job.key_name),
        F.when(ok, F.col(f"_{job.name}_number")).alias(job.number_name),
    )
    keep = [c for c in lines.columns]
    return staged.select(*keep, F.inline(F.array(parsed)))


def with_both_statuses(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``product_status`` and ``category_status`` from one split of each line."""
    staged = _split_once(lines, line_col)
    for job in JOBS:
        staged = staged.withColumns(_parts(job))
    out = staged.withColumns({f"{job.name}_status": _status(job) for job in JOBS})
    return out.drop("_fields", *[c for job in JOBS for c in _parts(job)])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Two rows per line, one per job: (file_name, line_no, job, status)."""
    both = with_both_statuses(lines)
    pairs = F.array(
        *[
            F.struct(F.lit(job.name).alias("job"), F.col(f"{job.name}_status").alias("status"))
            for job in JOBS
        ]
    )
    return both.select("file_name", "line_no", F.inline(pairs))


def parse_product_quantity(lines: DataFrame) -> DataFrame:
    """Product key and units of every line that is ``ok`` for the product job."""
    parsed = with_job_status(lines, PRODUCT_JOB)
    return parsed.where(F.col("status") == "ok").select(
        "file_name", "line_no", "product_id", "quantity"
    )


def parse_category_amount(lines: DataFrame) -> DataFrame:
    """Category key and net amount (6 decimals) of every line ``ok`` for the category job."""
    parsed = with_job_status(lines, CATEGORY_JOB)
    return parsed.where(F.col("status") == "ok").select(
        "file_name", "line_no", "category", "amount"
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Line count per job and status; all ten (job, status) rows, zero when absent.

    One global aggregate of ten conditional counts (partial per task, merged once),
    unpivoted afterwards, so even an empty input reports every status.
    """
    both = with_both_statuses(lines)
    counts = both.agg(
        *[
            F.count_if(F.col(f"{job.name}_status") == F.lit(status)).alias(f"{job.name}__{status}")
            for job in JOBS
            for status in STATUSES
        ]
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(job.name).alias("job"),
                    F.lit(status).alias("status"),
                    F.col(f"{job.name}__{status}").cast("long").alias("row_count"),
                )
                for job in JOBS
                for status in STATUSES
            ]
        )
    )
    return counts.select(stacked)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines a job cannot use, once per job, with the reason and the untouched text."""
    both = with_both_statuses(lines)
    pairs = F.array(
        *[
            F.struct(F.lit(job.name).alias("job"), F.col(f"{job.name}_status").alias("status"))
            for job in JOBS
        ]
    )
    per_job = both.select("file_name", "line_no", "line", F.inline(pairs))
    return per_job.where(F.col("status").isin(BAD_STATUSES)).select(
        "file_name", "line_no", "job", "status", "line"
    )


# Reference SQL (DuckDB) for the line statuses, over a table ``txn_lines``.
# ``classified`` has one row per line with both statuses; the queries below use it.
CLASSIFIED_LINES_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, line, chr(32) || chr(9) || chr(13) || chr(10) AS ws,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM txn_lines
), parts AS (
  SELECT *, len(f) AS n,
         trim(f[3], ws) AS pkey, trim(f[7], ws) AS qty,
         trim(f[4], ws) AS ckey, trim(f[13], ws) AS amt
  FROM split
), checks AS (
  SELECT *,
    coalesce(regexp_full_match(qty, '[+-]?[0-9]+')
             AND TRY_CAST(qty AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AS qty_ok,
    coalesce(regexp_full_match(amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND abs(TRY_CAST(amt AS DOUBLE)) < 1e32, false) AS amt_ok
  FROM parts
)
SELECT file_name, line_no, line, pkey, qty, ckey, amt,
  CASE WHEN f[1] = 'order_id' THEN 'header' WHEN n < 7 THEN 'short'
       WHEN NOT qty_ok THEN 'malformed' WHEN pkey = '' THEN 'empty_key' ELSE 'ok' END AS product_status,
  CASE WHEN f[1] = 'order_id' THEN 'header' WHEN n < 13 THEN 'short'
       WHEN NOT amt_ok THEN 'malformed' WHEN ckey = '' THEN 'empty_key' ELSE 'ok' END AS category_status
FROM checks
"""

CLASSIFY_SALES_LINES_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL})
SELECT file_name, line_no, 'product' AS job, product_status AS status FROM classified
UNION ALL
SELECT file_name, line_no, 'category' AS job, category_status AS status FROM classified
"""

PARSE_PRODUCT_QUANTITY_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL})
SELECT file_name, line_no, pkey AS product_id, CAST(qty AS INTEGER) AS quantity
FROM classified WHERE product_status = 'ok'
"""

PARSE_CATEGORY_AMOUNT_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL})
SELECT file_name, line_no, ckey AS category, CAST(amt AS DECIMAL(38,6)) AS amount
FROM classified WHERE category_status = 'ok'
"""

INGEST_AUDIT_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL}),
per_job AS (
  SELECT 'product' AS job, product_status AS status FROM classified
  UNION ALL SELECT 'category', category_status FROM classified
),
grid AS (
  SELECT j.job, s.status FROM (VALUES ('product'), ('category')) j(job),
       (VALUES ('header'), ('short'), ('malformed'), ('empty_key'), ('ok')) s(status)
)
SELECT g.job, g.status, CAST(count(p.status) AS BIGINT) AS row_count
FROM grid g LEFT JOIN per_job p ON g.job = p.job AND g.status = p.status
GROUP BY g.job, g.status
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL}),
per_job AS (
  SELECT file_name, line_no, 'product' AS job, product_status AS status, line FROM classified
  UNION ALL SELECT file_name, line_no, 'category', category_status, line FROM classified
)
SELECT * FROM per_job WHERE status IN ('short', 'malformed', 'empty_key')
"""


def split_lines(lines: DataFrame) -> DataFrame:
    """Each raw line's fields by the line jobs' split: (file_name, line_no, fields, field_count)."""
    fields = split_fields(F.col("line"))
    return lines.select("file_name", "line_no", fields.alias("fields")).withColumn(
        "field_count", F.size("fields")
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """The lines whose first field is not exactly ``order_id`` (stray headers included)."""
    first = field(split_fields(F.col("line")), 1)
    return lines.where(first != F.lit("order_id")).select("file_name", "line_no", "line")


def valid_rows(lines: DataFrame) -> DataFrame:
    """The lines each job can use, with the job's key and number:
    (file_name, line_no, job, key, number), number as DECIMAL(38,6)."""
    staged = _split_once(lines, "line")
    for job in JOBS:
        staged = staged.withColumns(_parts(job))
    pairs = F.array(
        *[
            F.struct(
                F.lit(job.name).alias("job"),
                _status(job).alias("status"),
                F.col(f"_{job.name}_key").alias("key"),
                F.col(f"_{job.name}_number").cast("decimal(38,6)").alias("number"),
            )
            for job in JOBS
        ]
    )
    return staged.select("file_name", "line_no", F.inline(pairs)).where(F.col("status") == "ok").drop("status")


SPLIT_FIELDS_SQL = r"""
SELECT file_name, line_no, f AS fields, CAST(len(f) AS INTEGER) AS field_count
FROM (SELECT file_name, line_no,
             string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
      FROM txn_lines)
"""

DROP_HEADER_SQL = r"""
SELECT file_name, line_no, line FROM txn_lines
WHERE string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',')[1] <> 'order_id'
"""

VALID_ROWS_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL})
SELECT file_name, line_no, 'product' AS job, pkey AS key, CAST(CAST(qty AS INTEGER) AS DECIMAL(38,6)) AS number
FROM classified WHERE product_status = 'ok'
UNION ALL
SELECT file_name, line_no, 'category', ckey, CAST(amt AS DECIMAL(38,6))
FROM classified WHERE category_status = 'ok'
"""
