"""Column expressions shared by the batch and streaming jobs (all JVM built-ins)."""

from tillroll.functions.numbers import (
    parse_amount,
    parse_date,
    parse_decimal,
    parse_int32,
    percent_half_even,
)
from tillroll.functions.text import order_month, split_fields, strip

__all__ = [
    "order_month",
    "parse_amount",
    "parse_date",
    "parse_decimal",
    "parse_int32",
    "percent_half_even",
    "split_fields",
    "strip",
]
