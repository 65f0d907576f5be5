"""Stock jobs: what to order from suppliers, and which pending orders the stock can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import Pipeline, default_database
from bazaarflow.jobs.updates import merge_updates
from bazaarflow.plans import inventory, reorder
from bazaarflow.plans.updates import merged_orders_as_silver
from bazaarflow.sources.tables import TableStore


def reorder_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units of each product to order now, so that the next thirty days rarely run out of stock.

    Stores the plan as ``reorder_plan``, and as ``reorder_plan_backtest`` what a plan made thirty
    days earlier would have cost, next to ordering the most that sold in any recent month."""
    p = Pipeline(spark, raw_dir)
    orders = p.silver("orders").select("Product_ID", "Order_Date", "Quantity")
    reference = orders.filter("Quantity > 0").agg(F.max("Order_Date")).first()[0]
    plan = p.store.write(reorder.reorder_plan(orders, p.silver("products"), reference), "reorder_plan", "Units of each product to order now", {"quality": "report"})
    p.store.write(reorder.backtest_costs(plan), "reorder_plan_backtest", "Cost of an earlier reorder plan and of a plain guess", {"quality": "report"})
    return plan.drop("sold_units", "plain_guess")


def pending_order_allocation(
    spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None
) -> DataFrame:
    """Merge the update files, then promise the stock on hand to the pending orders."""
    store = TableStore(spark, database or default_database(raw_dir), root)
    orders = merged_orders_as_silver(merge_updates(spark, raw_dir, store))
    return inventory.pending_order_allocation(orders, Pipeline(spark, raw_dir, store=store).silver("products"))
