"""Silver: one clean, validated row per key.

Each table is built in the order deduplicate, clean, validate.  Deduplication keeps one
whole raw line per key (null keys form one group); among differing lines the smallest
in the order of the non-key columns (ascending, a null first) survives, so the choice is
the same on every run.  Cleaning trims, labels and parses.  Validation then counts every rule
and removes the rows failing a drop rule; rows failing a warn rule stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import stock_risk_flag
from bazaarflow.functions.parsing import parse_currency, parse_date, parse_optional_date, serial_to_date, to_amount
from bazaarflow.functions.text import label_by_keyword, trim_text
from bazaarflow.operators.columns import AUDIT_COLUMNS, stamp_layer
from bazaarflow.operators.dedup import dedup_by_key
from bazaarflow.operators.quality import WARN, Rule, drop_invalid

# The thirteen data-quality rules: (name, passing condition, action) per table.
CUSTOMER_RULES = (
    Rule("valid_customer_id", "Customer_ID IS NOT NULL"),
    Rule("valid_city", "City IS NOT NULL"),
    Rule("valid_age", "Age BETWEEN 18 AND 100", WARN),
)
PRODUCT_RULES = (
    Rule("valid_product_id", "Product_ID IS NOT NULL"),
    Rule("valid_selling_price", "Selling_Price > 0"),
    Rule("valid_stock", "Stock_Quantity >= 0", WARN),
)
ORDER_RULES = (
    Rule("valid_order_id", "Order_ID IS NOT NULL"),
    Rule("valid_customer_id", "Customer_ID IS NOT NULL"),
    Rule("valid_total_amount", "Total_Amount > 0"),
    Rule("valid_quantity", "Quantity > 0", WARN),
)
PAYMENT_RULES = (
    Rule("valid_payment_id", "Payment_ID IS NOT NULL"),
    Rule("valid_order_id", "Order_ID IS NOT NULL"),
    Rule("valid_payment_status", "Payment_Status IN ('Success', 'Failed')", WARN),
)

# Table short name -> (key column, rules).
TABLES = {
    "customers": ("Customer_ID", CUSTOMER_RULES),
    "products": ("Product_ID", PRODUCT_RULES),
    "orders": ("Order_ID", ORDER_RULES),
    "payments": ("Payment_ID", PAYMENT_RULES),
}

ORDER_AMOUNTS = ("Total_Amount", "Unit_Price", "Discount_Amount", "Tax_Amount", "Shipping_Charge")

# Version of the silver rules and cleaning; stored silver tables carry it, and readers
# rebuild from the exports rather than trust tables written under another version.
SILVER_LAYOUT = "v1"


def _dedup(bronze: DataFrame, key: str) -> DataFrame:
    order = [c for c in bronze.columns if c != key and c not in AUDIT_COLUMNS]
    return dedup_by_key(bronze, [key], order)


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Deduplicated, cleaned customers, before the rules."""
    return _dedup(bronze, "Customer_ID").withColumns(
        {
            "City": trim_text("City"),
            "State": trim_text("State"),
            "Gender": trim_text("Gender"),
            "Membership_label": trim_text("Membership_label"),
            "Preferred_Device": label_by_keyword("Preferred_Device"),
        }
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Deduplicated, cleaned products with a launch date and stock risk flag."""
    return _dedup(bronze, "Product_ID").withColumns(
        {
            "Category": trim_text("Category"),
            "Brand": trim_text("Brand"),
            "Product_Status": trim_text("Product_Status"),
            "Launch_Date": serial_to_date("Launch_Date"),
            "stock_risk_flag": stock_risk_flag("Stock_Quantity", "Reorder_Level"),
        }
    )


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Clean order lines (no dedup): date serial to date, statuses trimmed, amounts as
    double.  Shared by the orders export and the daily update files."""
    return lines.withColumns(
        {
            "Order_Date": serial_to_date("Order_Date"),
            "Order_Status": trim_text("Order_Status"),
            "Payment_Mode": trim_text("Payment_Mode"),
            **{c: to_amount(c) for c in ORDER_AMOUNTS},
        }
    )


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Deduplicated, cleaned orders."""
    return clean_order_lines(_dedup(bronze, "Order_ID"))


def clean_payments(bronze: DataFrame) -> DataFrame:
    """Deduplicated, cleaned payments: rupee text to numbers, text dates to dates."""
    return _dedup(bronze, "Payment_ID").withColumns(
        {
            "Transaction_Fee": parse_currency("Transaction_Fee"),
            "Refund_Amount": parse_currency("Refund_Amount"),
            "Payment_Status": trim_text("Payment_Status"),
            "Payment_Mode": trim_text("Payment_Mode"),
            "Refund_Date": parse_optional_date("Refund_Date"),
            "Payment_Date": parse_date("Payment_Date"),
        }
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "payments": clean_payments,
}


def validated(cleaned: DataFrame, table: str, at: Column | None = None) -> DataFrame:
    """Apply a table's drop rules to cleaned rows and stamp them as silver."""
    return stamp_layer(drop_invalid(cleaned, TABLES[table][1]), "silver", at)


def deciding_columns(bronze: DataFrame, table: str, wanted: Sequence[str]) -> DataFrame:
    """``bronze`` without values in the columns after the last one that ``wanted`` or a drop rule
    needs.

    Of several lines with one key the smallest in column order survives, so later columns only
    choose between lines that agree in all earlier ones.  Deduplication then carries less."""
    key, rules = TABLES[table]
    needed = [c for c in bronze.columns if c in (key, *wanted) or any(c in r.predicate for r in rules if r.action != WARN)]
    later = bronze.columns[bronze.columns.index(needed[-1]) + 1 :]
    return bronze.withColumns({c: F.lit(None).cast(bronze.schema[c].dataType) for c in later})


def silver_customers(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    return validated(clean_customers(bronze), "customers", at)


def silver_products(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    return validated(clean_products(bronze), "products", at)


def silver_orders(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    return validated(clean_orders(bronze), "orders", at)


def silver_payments(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    return validated(clean_payments(bronze), "payments", at)


def order_line_passes() -> Column:
    """True for an order line passing every order drop rule."""
    cond = None
    for r in ORDER_RULES:
        if r.action != WARN:
            cond = r.passes() if cond is None else cond & r.passes()
    return cond

