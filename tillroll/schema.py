"""Schemas of the sales record, the raw line tables and the live feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a sales record, in file order, with their types.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DecimalType(12, 2)),
    ("discount", T.DecimalType(4, 2)),
    ("quantity", T.IntegerType()),
    ("payment_method", T.StringType()),
    ("order_date", T.DateType()),
    ("delivery_time_days", T.IntegerType()),
    ("region", T.StringType()),
    ("returned", T.StringType()),
    ("total_amount", T.DecimalType(18, 2)),
    ("shipping_cost", T.DecimalType(12, 2)),
    ("profit_margin", T.DecimalType(18, 2)),
    ("customer_age", T.IntegerType()),
    ("customer_gender", T.StringType()),
]

SALES_COLUMNS: list[str] = [name for name, _ in SALES_FIELDS]

SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

# The header line that starts every landed sales file.
SALES_HEADER = ",".join(SALES_COLUMNS)

# Raw lines of landed files: one row per physical line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# The live feed: one CSV sales line per row, with receive and store times.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("stored_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Category price bands.
PRICE_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("min_price", T.DecimalType(12, 2), False),
        T.StructField("max_price", T.DecimalType(12, 2), False),
    ]
)

# Money totals are reported at this type.
MONEY = T.DecimalType(38, 2)
# Parsed raw amounts keep 6 decimals.
RAW_AMOUNT = T.DecimalType(38, 6)
