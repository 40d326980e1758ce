"""Cleaning the typed sales table: one spelling for each label, and no repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip
from tillroll.schema import SALES_COLUMNS

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
IDS = ["order_id", "customer_id", "product_id"]
# The labels that have one right spelling, by column; anything else stays as it is.
LABELS = {
    "category": ["Electronics", "Fashion", "Home", "Beauty", "Grocery", "Sports", "Toys"],
    "payment_method": ["Credit Card", "Debit Card", "PayPal", "UPI", "COD"],
    "region": ["North", "South", "East", "West"],
    "customer_gender": ["Male", "Female", "Other"],
    "returned": ["Yes", "No"],
}
SHORT_FORMS = {"returned": {"y": "Yes", "n": "No"}}


def spelled(column: str) -> Column:
    """The label in its right spelling, if it is a known one apart from the case of A-Z."""
    text = strip(F.col(column))
    spellings = {label.lower(): label for label in LABELS[column]} | SHORT_FORMS.get(column, {})
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    return F.coalesce(known[F.translate(text, CAPITALS, CAPITALS.lower())], text)


def clean_sales(sales: DataFrame) -> DataFrame:
    """One row for each distinct cleaned row, all 17 columns compared, null equal to null.

    Text loses white space at both ends and is null if nothing is left; ids are in
    capitals. Numbers and dates stay as they are, and so do differing versions of an
    order. Cleaning the result again changes nothing.
    """
    cleaned = {c: F.translate(strip(F.col(c)), CAPITALS.lower(), CAPITALS) for c in IDS} | {c: spelled(c) for c in LABELS}
    return sales.withColumns({c: F.nullif(text, F.lit("")) for c, text in cleaned.items()}).select(*SALES_COLUMNS).distinct()
