"""CSV views of sales data: the fixed-schema load, schema inference, export and read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numbers import parse_date, parse_decimal, parse_int32
from tillroll.functions.text import strip
from tillroll.schema import SALES_COLUMNS, SALES_FIELDS, SALES_SCHEMA

# Quote handling of the landed files: fields may be double-quoted, and a doubled
# quote inside a quoted field stands for one quote.
CSV_QUOTING = {"quote": '"', "escape": '"'}

# Upper bound on rows per written CSV file, so every file stays a modest task.
MAX_ROWS_PER_FILE = 2_000_000


def _raw_record_schema() -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in SALES_COLUMNS])


def _typed(text, dtype: T.DataType):
    if isinstance(dtype, T.IntegerType):
        return parse_int32(text)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(text, dtype.precision, dtype.scale)
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    return F.when(text != F.lit(""), text)


def typed_sales_from_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines as CSV records into the fixed 17-column sales schema.

    Commas inside double quotes do not split; surrounding quotes are removed and
    a doubled quote stands for one. Header lines (first field exactly
    ``order_id``) and lines that are blank once trimmed give no row; every other
    line gives one row, keyed by (file_name, line_no). Each field is trimmed; an
    empty, missing or unparsable field becomes null (32-bit integers, plain
    decimals rounded half away from zero to the column's scale, existing
    ``yyyy-MM-dd`` dates). Fields after the 17th are ignored.
    """
    options = {
        **CSV_QUOTING,
        # Fields are trimmed anyway, and a quote counts only if no space comes before it.
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "mode": "PERMISSIVE",
    }
    record = F.from_csv(
        F.regexp_replace(F.col("line"), r"\r\z", ""), _raw_record_schema().simpleString(), options
    )
    # The parsed record comes out of a one-element ``inline`` so the header filter
    # below stays above the parse instead of being pushed under it with the parse
    # copied into its condition.
    parsed = lines.where(strip(F.col("line")) != F.lit("")).select(
        "file_name", "line_no", F.inline(F.array(F.struct(record.alias("r"))))
    )
    kept = parsed.where(~F.coalesce(F.col("r.order_id") == F.lit("order_id"), F.lit(False)))
    return kept.select(
        "file_name",
        "line_no",
        *[_typed(strip(F.col(f"r.{name}")), dtype).cast(dtype).alias(name) for name, dtype in SALES_FIELDS],
    )


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV files with a header, infer column types, and report the schema.

    Returns one row per column: ordinal, column_name, data_type, nullable. Inference
    is a scan of its own; ``sampling_ratio`` below 1 bounds its cost on large data.
    """
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("recursiveFileLookup", "true")
        .options(**CSV_QUOTING)
        .csv(path)
    )
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean"
    )


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Write sales rows as UTF-8 CSV with a header, replacing whatever is at ``path``.

    Values holding a comma, quote or line break are quoted with inner quotes
    doubled; surrounding spaces are kept; nulls and empty strings are empty
    fields (so an empty string reads back as null).
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .options(**CSV_QUOTING)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("maxRecordsPerFile", str(MAX_ROWS_PER_FILE))
        .csv(path)
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read sales CSV written by :func:`write_sales_csv` with the fixed schema."""
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", "true")
        .options(**CSV_QUOTING)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
