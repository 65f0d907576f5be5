"""Data-integrity checks: references between tables, amounts that do not add up,
duplicate keys, and the rows and rule counts of validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import exact_sum
from bazaarflow.operators.quality import failed_rules, quality_report
from bazaarflow.plans.silver import TABLES

# Raw export per table short name, with its key column.
RAW_KEYS = {
    "customers": ("raw_customers", "Customer_ID"),
    "products": ("raw_products", "Product_ID"),
    "orders": ("raw_orders", "Order_ID"),
    "payments": ("raw_payments", "Payment_ID"),
}

# Tolerance, in rupees, before an order total counts as inconsistent.
AMOUNT_TOLERANCE = 1.00


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order is not among the clean orders."""
    return payments.join(orders.select("Order_ID"), "Order_ID", "left_anti").select(
        "Payment_ID", "Order_ID", "Payment_Status", "Payment_Date"
    )


def orders_unknown_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids on clean orders that clean customers lack, with their order volume.
    Orders are totalled per customer before the anti-join, so it compares one row per
    buyer."""
    per_customer = orders.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("order_count"), exact_sum("Total_Amount", scale=None).alias("total_revenue")
    )
    return per_customer.join(customers.select("Customer_ID"), "Customer_ID", "left_anti")


def orders_unknown_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids on clean orders that are null or missing from clean products, totalled
    per product before the anti-join (a null id never matches, so it stays)."""
    per_product = orders.groupBy("Product_ID").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("Quantity").cast("bigint").alias("units"),
        exact_sum("Total_Amount", scale=None).alias("total_revenue"),
    )
    return per_product.join(products.select("Product_ID"), "Product_ID", "left_anti")


def unsold_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean products no clean order refers to."""
    return products.join(orders.select("Product_ID"), "Product_ID", "left_anti").select(
        "Product_ID", "Product_Name", "Category", "Stock_Quantity", "Reorder_Level"
    )


def _with_order(payments: DataFrame, orders: DataFrame, how: str, order_cols: list[str]) -> DataFrame:
    renamed = orders.select("Order_ID", *[F.col(c).alias(f"order_{c}") for c in order_cols])
    return payments.join(renamed, "Order_ID", how)


def payment_mode_mismatch(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose mode differs (exactly, case included) from their order's mode."""
    joined = _with_order(payments, orders, "inner", ["Payment_Mode"])
    return joined.filter(F.col("Payment_Mode") != F.col("order_Payment_Mode")).select(
        "Payment_ID", "Order_ID", F.col("Payment_Mode").alias("payment_mode"), F.col("order_Payment_Mode").alias("order_mode")
    )


def refund_exceeds_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments refunding more than their order's total."""
    joined = _with_order(payments, orders, "inner", ["Total_Amount"])
    return joined.filter(F.col("Refund_Amount") > F.col("order_Total_Amount")).select(
        "Payment_ID",
        "Order_ID",
        "Refund_Amount",
        F.col("order_Total_Amount").alias("Total_Amount"),
        (F.col("Refund_Amount") - F.col("order_Total_Amount")).alias("excess"),
    )


def payment_before_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments dated before their order, or refunds dated before their payment."""
    joined = _with_order(payments, orders, "left", ["Order_Date"])
    early_payment = F.col("Payment_Date") < F.col("order_Order_Date")
    early_refund = F.col("Refund_Date") < F.col("Payment_Date")
    issue = F.when(F.coalesce(early_payment, F.lit(False)), "payment_before_order").when(
        F.coalesce(early_refund, F.lit(False)), "refund_before_payment"
    )
    return joined.select(
        "Payment_ID", "Order_ID", F.col("order_Order_Date").alias("Order_Date"), "Payment_Date", "Refund_Date",
        issue.alias("issue"),
    ).filter(F.col("issue").isNotNull())


def order_amount_mismatch(orders: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Orders whose total differs from quantity x price - discount + tax + shipping by
    more than ``tolerance``."""
    parts = ["Quantity", "Unit_Price", "Discount_Amount", "Tax_Amount", "Shipping_Charge", "Total_Amount"]
    complete = orders.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in parts]))
    expected = (
        F.col("Quantity") * F.col("Unit_Price") - F.col("Discount_Amount") + F.col("Tax_Amount") + F.col("Shipping_Charge")
    )
    return (
        complete.select("Order_ID", "Total_Amount", expected.alias("expected_total"))
        .withColumn("difference", F.col("Total_Amount") - F.col("expected_total"))
        .filter(F.abs("difference") > tolerance)
    )


def conflicting_duplicates(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys occurring on several raw lines whose contents differ, per export.

    Lines are first collapsed to distinct versions per key (a map-side partial
    aggregate, so a key repeated on millions of identical lines is cut down before the
    shuffle), then versions are counted per key."""
    parts = []
    for table, (export, key) in RAW_KEYS.items():
        df = raw[export].filter(F.col(key).isNotNull())
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_lines"))
        per_key = versions.groupBy(key).agg(
            F.sum("_lines").alias("line_count"), F.count(F.lit(1)).alias("distinct_versions")
        )
        parts.append(
            per_key.filter(F.col("distinct_versions") >= 2).select(
                F.lit(table).alias("table_name"), F.col(key).alias("record_key"), "line_count", "distinct_versions"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def expectation_metrics(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Passing and failing rows per table and rule, over deduplicated, cleaned rows."""
    parts = [quality_report(cleaned[t], TABLES[t][1], t) for t in TABLES]
    return reduce(DataFrame.unionByName, parts)


def rejected_rows(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Every deduplicated, cleaned row that a drop rule removes, with the drop rules it
    fails (sorted); its key as decimal text."""
    parts = []
    for table, (key, rules) in TABLES.items():
        flagged = cleaned[table].select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("record_key"), failed_rules(rules).alias("failed_rules")
        )
        parts.append(flagged.filter(F.size("failed_rules") > 0))
    return reduce(DataFrame.unionByName, parts)
