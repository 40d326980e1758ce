"""Validation, approximate-count, anomaly and generator jobs over the named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import anomaly, approx, generate, validation
from tillroll.session import fresh_dir
from tillroll.sources.csv import read_sales_csv, write_sales_csv
from tillroll.sources.tables import price_bands, transactions, txn_feed


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored net amount disagrees with price, quantity and discount."""
    return validation.amount_mismatches(transactions(spark, data_dir))


def reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's net amount recomputed from price, quantity and discount."""
    return validation.reprice_orders(transactions(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one row and their number of distinct versions."""
    return validation.duplicate_order_ids(transactions(spark, data_dir))


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced outside their category's band, or with no band."""
    return validation.price_band_violations(transactions(spark, data_dir), price_bands(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct products, customers and categories."""
    return approx.approx_distinct_counts(transactions(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Products holding at least ``phi`` of all units sold."""
    return approx.heavy_hitters(transactions(spark, data_dir), phi, epsilon)


def approx_window_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct products per sliding window of the feed."""
    return approx.approx_window_distinct_products(txn_feed(spark, data_dir))


def adaptive_spike_alerts(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Windows where a product sells above its own mean + k standard deviations."""
    return anomaly.adaptive_spike_alerts(txn_feed(spark, data_dir), k)


def learned_spike_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window total scored against the product's robust learned baseline."""
    return anomaly.learned_spike_scores(txn_feed(spark, data_dir))


def generate_sales(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = 42, output: str | None = None) -> DataFrame:
    """``n`` seeded synthetic sales rows priced by ``price_bands``, written as CSV and read back.

    They go to ``output``, replacing what is there, or else to a new folder.
    """
    out = output or fresh_dir(spark, "generated-sales")
    write_sales_csv(generate.generate_sales(spark, price_bands(spark, data_dir), n, seed), out)
    return read_sales_csv(spark, out)
