"""The seven business reports over the gold tables.

Top-k reports break ties at the cut by the report's key, ascending, nulls last, so the
same ten rows come back on every run.

``within`` names columns of the gold table, such as a day, for each value of which the
report is made apart; they come first in its rows.  Such reports are made to be stored, so
their rows are in no order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import percent_of
from bazaarflow.operators.relational import reaggregate, top_k

TOP_K = 10


def _in_order(report: DataFrame, within: Sequence[str], *order: Column) -> DataFrame:
    return report if within else report.orderBy(*order)


def _revenue_summary(g1: DataFrame, key: str, within: Sequence[str]) -> DataFrame:
    """Per ``key``: summed revenue and orders, and the unweighted mean of the rows' mean
    order values (a mean of group means, not revenue over orders)."""
    return reaggregate(
        g1,
        [*within, key],
        sums={"total_revenue": "total_revenue"},
        counts={"total_orders": "total_orders"},
        means={"avg_order_value": "avg_order_value"},
    )


def top_categories(g1: DataFrame, k: int = TOP_K, within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` categories with the highest revenue; the mean order value is the
    unweighted mean of the category's per-city means."""
    return top_k(_revenue_summary(g1, "Category", within), "total_revenue", k, ["Category"], within)


def top_cities(g1: DataFrame, k: int = TOP_K, within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` customer cities with the highest revenue."""
    return top_k(_revenue_summary(g1, "City", within), "total_revenue", k, ["City"], within)


def top_customers(g2: DataFrame, k: int = TOP_K, segment: str = "HIGH VALUE", within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` customers of ``segment`` with the largest total spend."""
    rows = g2.filter(F.col("customer_segment") == segment).select(
        *within, "Customer_ID", "Name", "City", "Membership_label", "total_spend", "total_orders", "total_returns", "customer_segment"
    )
    return top_k(rows, "total_spend", k, ["Customer_ID"], within)


def payment_failure_rates(g3: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Payment outcome counts per mode, highest failure rate first."""
    rates = g3.select(
        *within, "Payment_Mode", "total_transactions", "successful_payments", "failed_payments", "failure_rate_pct", "total_refunds"
    )
    return _in_order(rates, within, F.col("failure_rate_pct").desc_nulls_last(), F.col("Payment_Mode").asc_nulls_last())


def critical_stock(g4: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Products at or below their reorder level, fewest days of stock first (never-sold
    products, with no days figure, first of all)."""
    critical = g4.filter(F.col("stock_status") == "CRITICAL").select(
        *within, "Product_ID", "Product_Name", "Category", "Brand", "Stock_Quantity", "Reorder_Level",
        "days_of_stock_remaining", "stock_status",
    )
    return _in_order(critical, within, F.col("days_of_stock_remaining").asc_nulls_first(), F.col("Product_ID").asc_nulls_last())


def discount_by_category(g1: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Revenue, discount and discount rate per category, highest rate first."""
    summary = g1.groupBy(*within, "Category").agg(
        F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double").alias("total_revenue"),
        F.sum(F.col("total_discount_given").cast("decimal(38,2)")).cast("double").alias("total_discount"),
    )
    rates = summary.withColumn("discount_rate_pct", percent_of("total_discount", "total_revenue"))
    return _in_order(rates, within, F.col("discount_rate_pct").desc_nulls_last(), F.col("Category").asc_nulls_last())


def revenue_by_state(g2: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Customers with orders, their total and mean spend per state, highest revenue first.

    The customer summary holds one row per customer, so counting its rows per state is
    the exact distinct customer count without a second shuffle."""
    summary = g2.groupBy(*within, "State").agg(
        F.count("Customer_ID").alias("total_customers"),
        F.round(F.sum(F.col("total_spend").cast("decimal(38,2)")), 2).cast("double").alias("total_revenue"),
        F.round(F.avg(F.col("total_spend").cast("decimal(38,2)")), 2).cast("double").alias("avg_customer_spend"),
    )
    return _in_order(summary, within, F.col("total_revenue").desc_nulls_last(), F.col("State").asc_nulls_last())
