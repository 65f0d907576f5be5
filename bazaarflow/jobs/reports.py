"""The seven business reports, each computed from the raw folder through gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import reports


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten product categories with the highest revenue."""
    return reports.top_categories(Pipeline(spark, raw_dir).gold("gold_revenue_by_category_city"))


def top_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten customer cities with the highest revenue."""
    return reports.top_cities(Pipeline(spark, raw_dir).gold("gold_revenue_by_category_city"))


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten high-value customers with the largest spend."""
    return reports.top_customers(Pipeline(spark, raw_dir).gold("gold_customer_performance"))


def payment_failure_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure rate per payment mode, highest first."""
    return reports.payment_failure_rates(Pipeline(spark, raw_dir).gold("gold_payment_analytics"))


def critical_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products at or below reorder level, fewest days of stock first."""
    return reports.critical_stock(Pipeline(spark, raw_dir).gold("gold_stock_risk"))


def discount_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Discount rate per category, highest first."""
    return reports.discount_by_category(Pipeline(spark, raw_dir).gold("gold_revenue_by_category_city"))


def revenue_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, total and mean spend per state, highest revenue first."""
    return reports.revenue_by_state(Pipeline(spark, raw_dir).gold("gold_customer_performance"))
