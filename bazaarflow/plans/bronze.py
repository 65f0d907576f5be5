"""Bronze: the raw exports as loaded, with repaired headers and ingestion audit columns.

Nothing is trimmed, cast or dropped; repeats and nulls stay.  Header repairs accept both
the headers of the original CSV exports and those of the columnar exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from bazaarflow.operators.columns import drop_columns, rename_columns, stamp_layer

# Header repairs per export: raw header -> clean column name.
PRODUCT_RENAMES = {
    "Stock_Quantity (nos.)": "Stock_Quantity",
    "Stock_Quantity_nos": "Stock_Quantity",
    "Profit Margin": "Profit_Margin",
    "Profit_Margin_frac": "Profit_Margin",
    "Discount_%": "Discount_Pct",
    "Discount_percent": "Discount_Pct",
}
ORDER_RENAMES = {"Quantity (nos.)": "Quantity", "Quantity_nos": "Quantity"}
PAYMENT_RENAMES = {
    " Transaction_Fee ": "Transaction_Fee",
    "Transaction_Fee_Rs": "Transaction_Fee",
    " Refund_Amount ": "Refund_Amount",
    "Refund_Amount_Rs": "Refund_Amount",
}
# Columns with blank headers in the payments export (CSV readers name them _c<position>).
PAYMENT_BLANK_COLUMNS = ("_c9", "_c10", "_c11", "_c12", "blank_c9", "blank_c10", "blank_c11", "blank_c12")


def bronze_customers(raw: DataFrame, at: Column | None = None) -> DataFrame:
    """The customers export unchanged, plus ``_ingested_at`` and ``_pipeline_layer``."""
    return stamp_layer(raw, "bronze", at)


def bronze_products(raw: DataFrame, at: Column | None = None) -> DataFrame:
    """The products export with its three unit/percent headers repaired."""
    return stamp_layer(rename_columns(raw, PRODUCT_RENAMES), "bronze", at)


def bronze_orders(raw: DataFrame, at: Column | None = None) -> DataFrame:
    """The orders export with the quantity header repaired."""
    return stamp_layer(rename_columns(raw, ORDER_RENAMES), "bronze", at)


def bronze_payments(raw: DataFrame, at: Column | None = None) -> DataFrame:
    """The payments export with two money headers unpadded and blank-header columns
    dropped."""
    renamed = rename_columns(raw, PAYMENT_RENAMES)
    return stamp_layer(drop_columns(renamed, PAYMENT_BLANK_COLUMNS), "bronze", at)
