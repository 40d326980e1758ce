"""Report jobs over the typed sales table ``transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import forecast, reports, returns, summary
from tillroll.sources.tables import transactions


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's calendar month of the order date."""
    return reports.order_months(transactions(spark, data_dir))


def product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units sold per product."""
    return reports.product_quantity(transactions(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by units (default 10)."""
    return reports.top_products(transactions(spark, data_dir), n)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, returned orders included."""
    return reports.category_revenue(transactions(spark, data_dir))


def ranked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """All categories ranked by revenue, highest first."""
    return reports.ranked_categories(transactions(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percentage of total revenue."""
    return reports.category_revenue_share(transactions(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per calendar month."""
    return reports.monthly_activity(transactions(spark, data_dir))


def busiest_months(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The ``n`` months with the most orders (default 12)."""
    return reports.busiest_months(transactions(spark, data_dir), n)


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of rows returned per category."""
    return reports.return_rate(transactions(spark, data_dir))


def ranked_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by return rate, highest first."""
    return reports.ranked_return_rates(transactions(spark, data_dir))


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of transactions."""
    return reports.transaction_count(transactions(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct products and categories."""
    return reports.distinct_counts(transactions(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, share and return rate per category."""
    return reports.category_scorecard(transactions(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per month and category."""
    return reports.monthly_category_revenue(transactions(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best sellers within each category (default 5)."""
    return reports.top_products_per_category(transactions(spark, data_dir), n)


def top_products_per_month(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best sellers within each month (default 5)."""
    return reports.top_products_per_month(transactions(spark, data_dir), n)


def monthly_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate per calendar month."""
    return reports.monthly_return_rate(transactions(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units and revenue per product."""
    return reports.product_revenue(transactions(spark, data_dir))


def sales_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, top 10 products, category revenue and 12 busiest months, in Spark SQL."""
    return summary.sales_sql_report(spark, transactions(spark, data_dir))


def local_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, top 15 products, category revenue, busiest months and return rates."""
    return summary.local_sales_summary(transactions(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold under more than one category, with the rows per category."""
    return reports.product_category_conflicts(transactions(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per payment method and region, with their shares."""
    return reports.payment_mix(transactions(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue and active months per customer."""
    return reports.customer_activity(transactions(spark, data_dir))


def delivery_time_report(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Delivery days and late-delivery rate per region and category."""
    return reports.delivery_time_report(transactions(spark, data_dir), late_after_days)


def product_demand_forecast(spark: SparkSession, data_dir: str, first_month: str = "2025-10", months: int = 3) -> DataFrame:
    """Units that every product is likely to sell in the coming months, to plan stock."""
    return forecast.demand_forecast(transactions(spark, data_dir), first_month, months)


def return_risk_scores(spark: SparkSession, data_dir: str, split_date: str = "2025-07-01") -> DataFrame:
    """Every order with its probability of return, learned from the orders before ``split_date``."""
    return returns.return_risk(transactions(spark, data_dir), split_date)
