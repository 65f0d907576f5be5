"""Expected spend of every customer over the next year, with its back-test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import lifetime_value as plans
from bazaarflow.session import settle


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each customer will spend in the year after the latest order, for segment targeting.

    Stores the result as ``customer_lifetime_value``, and as ``lifetime_value_backtest`` how far
    last year's estimates were off, next to guessing that a customer spends what they did
    the year before."""
    p = Pipeline(spark, raw_dir)
    orders = settle(p.silver("orders").select("Customer_ID", "Order_Date", "Total_Amount"))  # read by each step
    reference = orders.agg(F.coalesce(F.max("Order_Date"), F.current_date())).first()[0]
    values = p.store.write(plans.customer_lifetime_value(orders, reference), "customer_lifetime_value", "Expected spend of each customer over a year", {"quality": "report"})
    p.store.write(plans.backtest_errors(values), "lifetime_value_backtest", "Error of last year's estimates and of a plain guess", {"quality": "report"})
    return values.drop("plain_guess")
