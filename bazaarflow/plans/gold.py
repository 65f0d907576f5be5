"""Gold: the four business summaries built from silver.

Money totals are exact decimal sums rounded half away from zero to cents (see
``functions.metrics``).  Returned and cancelled orders count in revenue and spend, and
orders whose product or customer is unknown form null groups, as the reports expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import (
    MONEY_DECIMAL,
    days_of_cover,
    exact_mean,
    exact_ratio,
    exact_sum,
    percent_of,
    spend_segment,
    stock_status,
)
from bazaarflow.operators.columns import stamp_layer
from bazaarflow.operators.relational import join_aggregate, lookup_join, total_by_attributes

# Days the orders are assumed to span when turning units sold into a daily rate.
SALES_PERIOD_DAYS = 365


def gold_revenue_by_category_city(
    orders: DataFrame, products: DataFrame, customers: DataFrame, at: Column | None = None
) -> DataFrame:
    """Revenue, order count, mean order, discount and tax per (Category, City).

    Orders are totalled per (customer, product), then per (product, city), and only then
    per (category, city): neither the bulk buyer's orders nor the best seller's reach a
    join one by one.  Sums are exact decimals, so totalling in steps changes no cent."""
    summary = total_by_attributes(
        orders,
        [(customers, "Customer_ID", "City"), (products, "Product_ID", "Category")],
        {
            "_revenue": F.col("Total_Amount").cast(MONEY_DECIMAL),
            "_amounts": F.col("Total_Amount").isNotNull().cast("bigint"),
            "total_orders": F.col("Order_ID").isNotNull().cast("bigint"),
            "_discount": F.col("Discount_Amount").cast(MONEY_DECIMAL),
            "_tax": F.col("Tax_Amount").cast(MONEY_DECIMAL),
        },
    )
    result = summary.select(
        "Category",
        "City",
        F.round("_revenue", 2).cast("double").alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
        exact_ratio("_revenue", "_amounts").alias("avg_order_value"),
        F.round("_discount", 2).cast("double").alias("total_discount_given"),
        F.round("_tax", 2).cast("double").alias("total_tax_collected"),
    )
    return stamp_layer(result, "gold", at)


CUSTOMER_ATTRIBUTES = ["Name", "City", "State", "Membership_label", "Loyalty_Points"]


def gold_customer_performance(orders: DataFrame, customers: DataFrame, at: Column | None = None) -> DataFrame:
    """Spend, orders, returns, cancellations and spend segment per customer with orders.

    Orders are totalled per customer before the customer attributes are joined (the
    customers table is unique per id, so the result is the same), which keeps the bulk
    buyer's orders out of the join: the partial aggregate collapses them map-side."""
    per_customer = orders.groupBy("Customer_ID").agg(
        exact_sum("Total_Amount").alias("total_spend"),
        F.count("Order_ID").alias("total_orders"),
        exact_mean("Total_Amount").alias("avg_order_value"),
        F.count_if(F.col("Order_Status") == "Returned").alias("total_returns"),
        F.count_if(F.col("Order_Status") == "Cancelled").alias("total_cancellations"),
    )
    joined = lookup_join(per_customer, customers, "Customer_ID", CUSTOMER_ATTRIBUTES)
    result = joined.select(
        "Customer_ID",
        *CUSTOMER_ATTRIBUTES,
        "total_spend",
        "total_orders",
        "avg_order_value",
        "total_returns",
        "total_cancellations",
        spend_segment("total_spend").alias("customer_segment"),
    )
    return stamp_layer(result, "gold", at)


def gold_payment_analytics(payments: DataFrame, at: Column | None = None) -> DataFrame:
    """Transactions, outcomes, refunds, fees and failure rate per payment mode.

    Every silver payment counts under its own mode; the order table contributes no
    column, so it is not joined."""
    summary = payments.groupBy("Payment_Mode").agg(
        F.count("Payment_ID").alias("total_transactions"),
        F.count_if(F.col("Payment_Status") == "Success").alias("successful_payments"),
        F.count_if(F.col("Payment_Status") == "Failed").alias("failed_payments"),
        exact_sum("Refund_Amount").alias("total_refunds"),
        exact_sum("Transaction_Fee").alias("total_transaction_fees"),
    )
    result = summary.withColumn("failure_rate_pct", percent_of("failed_payments", "total_transactions"))
    return stamp_layer(result, "gold", at)


def gold_stock_risk(products: DataFrame, orders: DataFrame, at: Column | None = None) -> DataFrame:
    """Units sold, days of stock left at the yearly sales rate, and stock status for every
    product (unsold products get null units and days)."""
    with_sales = join_aggregate(
        products, orders, "Product_ID", [F.sum("Quantity").cast("bigint").alias("total_units_sold")]
    )
    result = with_sales.select(
        "Product_ID",
        "Product_Name",
        "Category",
        "Brand",
        "Stock_Quantity",
        "Reorder_Level",
        "total_units_sold",
        days_of_cover("Stock_Quantity", "total_units_sold", SALES_PERIOD_DAYS).cast("double").alias("days_of_stock_remaining"),
        stock_status("Stock_Quantity", "Reorder_Level").alias("stock_status"),
        "Profit_Margin",
    )
    return stamp_layer(result, "gold", at)
