"""Strict number and date parsing, and exact half-to-even percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import RAW_AMOUNT

# An optional sign and ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits with at most one decimal point, an optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An amount without a digit other than 0, up to the exponent.
ZERO_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"
# An optional sign, digits, and optionally a point followed by digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_int32(text: Column) -> Column:
    """Integer value of an already trimmed text, or null.

    Accepts an optional ``+`` or ``-`` followed by ASCII digits whose value fits a
    signed 32-bit integer; ``3.0``, ``1e2``, ``1_000`` or ``3000000000`` give null.
    """
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Exact value of a trimmed decimal text with optional exponent, or null.

    The value is rounded half away from zero to 6 decimals; magnitudes of 10^32
    and above, ``NaN``, ``Infinity`` and texts such as ``1.5d`` give null.
    """
    # Zero is zero whatever its exponent, which may be too large for the cast.
    return F.when(text.rlike(ZERO_PATTERN), F.lit(0).cast(RAW_AMOUNT)).when(
        text.rlike(AMOUNT_PATTERN), text.try_cast(RAW_AMOUNT.simpleString())
    )


def whole_and_part(amount: Column) -> Column:
    """An amount as its whole units and the rest, so that a sum can pass 10^32."""
    whole = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount))
    return F.struct(whole.cast("decimal(38,0)").alias("whole"), (amount - whole).cast("decimal(7,6)").alias("part"))


def sum_in_parts(amounts: Column) -> Column:
    """The sum of amounts that are split by :func:`whole_and_part`, or of such sums."""
    return F.struct(
        F.sum(amounts["whole"]).cast("decimal(38,0)").alias("whole"),
        F.sum(amounts["part"]).cast("decimal(38,6)").alias("part"),
    )


def to_cents(total: Column) -> Column:
    """A sum in parts as DECIMAL(38,2), rounded once, half away from zero."""
    carry = F.floor(total["part"])
    whole, rest = total["whole"] + carry, (total["part"] - carry).cast("decimal(7,6)")
    # Below zero the rest counts up from the next lower unit, so it is rounded from above.
    cents = F.when(whole >= 0, F.round(rest, 2)).otherwise(1 - F.round(1 - rest, 2))
    return (whole.cast("decimal(38,2)") + cents.cast("decimal(3,2)")).cast("decimal(38,2)")


def sum_to_cents(amount: Column) -> Column:
    """The exact sum of amounts below 10^32, rounded once to cents (an aggregate)."""
    return to_cents(sum_in_parts(whole_and_part(amount)))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Plain decimal text (no exponent) rounded half away from zero to ``scale``.

    Null when the text is not a plain decimal or the value does not fit.
    """
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )


def parse_date(text: Column) -> Column:
    """Date of an existing ``yyyy-MM-dd`` text, or null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def percent_half_even(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole rounded half to even to one decimal, computed exactly.

    Works on integer counts: the tenths are ``1000 × part ÷ whole`` and the
    remainder decides the rounding, so no floating-point tie is misjudged.
    Null when ``whole`` is 0 or null.
    """
    num = part.cast("long") * F.lit(1000)
    den = whole.cast("long")
    r = F.pmod(num, den)
    # num - r is an exact multiple of den, so the quotient is exact below 2^53.
    q = ((num - r) / den).cast("long")
    tenths = (
        F.when(r * 2 > den, q + 1)
        .when((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(den > 0, tenths.cast("double") / 10.0)
