"""String helpers: trimming, the plain comma split of raw lines, calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around keys and numbers: space, tab, carriage return, line feed.
FIELD_WHITESPACE = " \t\r\n"


def strip(col: Column) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds at both ends.

    ``F.trim`` only removes spaces, so the set is given explicitly.
    """
    return F.btrim(col, F.lit(FIELD_WHITESPACE))


def split_fields(line: Column) -> Column:
    """Split a raw sales line into its fields the way the line jobs read it.

    One trailing carriage return is removed, the line is split on every comma
    (quotes have no meaning), and trailing empty fields are dropped. A blank line
    yields a single empty field.
    """
    no_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    no_trailing_empty = F.rtrim(no_cr, F.lit(","))
    return F.split(no_trailing_empty, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, or null when the line is shorter."""
    return F.get(fields, position - 1)


def order_month(date_col: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` (null for a null date)."""
    return F.date_format(date_col, "yyyy-MM")
