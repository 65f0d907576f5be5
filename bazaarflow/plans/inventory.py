"""Inventory: stock value and risk per category, and stock promised to pending orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDERS_PER_BLOCK = 1_000_000  # order ids a block spans at most
LAST_DAY = 2**31 - 1  # stands for a missing date

def stock_value_by_category(stock_risk: DataFrame, products: DataFrame) -> DataFrame:
    """Products, stock units, stock value at selling price and at-risk counts per
    category."""
    enriched = stock_risk.select("Product_ID", "Category", "Stock_Quantity", "stock_status").join(
        products.select("Product_ID", "Selling_Price"), "Product_ID", "left"
    )
    value = (F.col("Stock_Quantity") * F.col("Selling_Price")).cast("decimal(38,6)")
    return enriched.groupBy("Category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("Stock_Quantity").cast("bigint").alias("stock_units"),
        F.sum(value).cast("double").alias("stock_value"),
        F.count_if(F.col("stock_status") == "CRITICAL").alias("critical_products"),
        F.count_if(F.col("stock_status") == "LOW").alias("low_products"),
    )


def pending_order_allocation(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Promise each product's stock to its pending orders, oldest first and by order id within
    a day: the units each order gets and those it falls short of.  Unknown, missing or negative
    stock counts as none.

    What earlier orders take is a running total in two steps: over blocks of a product's
    orders (a day and a range of ids), then inside each block.  So a best seller's orders
    never have to be sorted in one task."""
    day = F.coalesce(F.unix_date("Order_Date"), F.lit(LAST_DAY))
    block = ["Product_ID", "_day", "_range"]
    pending = orders.filter("Order_Status = 'Pending' and Quantity > 0").select(
        "Order_ID", "Product_ID", "Order_Date", "Quantity", day.alias("_day"), F.expr(f"Order_ID div {ORDERS_PER_BLOCK}").alias("_range")
    )
    earlier = Window.partitionBy("Product_ID").orderBy("_day", "_range").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pending.filter("Product_ID is not null").groupBy(*block).agg(F.sum("Quantity").alias("_units"))
    blocks = blocks.withColumn("_taken", F.coalesce(F.sum("_units").over(earlier), F.lit(0)))
    stock = products.filter("Stock_Quantity > 0").select("Product_ID", "Stock_Quantity")
    left = blocks.join(stock, "Product_ID").select(*block, (F.col("Stock_Quantity") - F.col("_taken")).alias("_left")).filter("_left > 0")

    before = Window.partitionBy(*block).orderBy("Order_ID").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("Quantity").over(before), F.lit(0))
    served = pending.withColumn("_ahead", ahead).join(left, block, "left")
    free = F.greatest(F.coalesce("_left", F.lit(0)) - F.col("_ahead"), F.lit(0))
    return served.withColumn("allocated_quantity", F.least("Quantity", free).cast("int")).select(
        "Order_ID", "Product_ID", "Order_Date", "Quantity", "allocated_quantity", (F.col("Quantity") - F.col("allocated_quantity")).alias("short_quantity")
    )
