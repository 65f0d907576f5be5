"""Reorder planning: how many units of each product the next thirty days may need.

Sales are added up in spans of thirty days.  A product's usual sales are the mean of twelve
spans.  How far a span may exceed them is learnt from all products that sell about as much:
the margin that covers 95 of 100 of their past spans, in units of the square root of the
usual sales.  So a product with a short or quiet history borrows from its like, and bulk
orders count as often as they really occur.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_DAYS = 30
USUAL_SPANS = 12  # spans whose mean is a product's usual sales
LEARNT_SPANS = 12  # past spans from which the margins are learnt
GUESS_SPANS = 6  # the plain guess is the best of these
SERVICE = 0.95
MISSED_COST, LEFT_COST = 19, 1  # of a unit sold beyond the plan, and of one left unsold
ENOUGH_SPANS = 40  # a level with fewer spans uses the margin of all products


def sales_spans(orders: DataFrame, products: DataFrame, reference: dt.date | None) -> DataFrame:
    """``Product_ID, Stock_Quantity, units``: units sold per span, the one that ends on
    ``reference`` first.  Units are totalled per product before the catalog join."""
    span = F.floor(F.datediff(F.lit(reference).cast("date"), "Order_Date") / SPAN_DAYS)
    count = 1 + USUAL_SPANS + LEARNT_SPANS
    sold = orders.filter((F.col("Quantity") > 0) & (span >= 0) & (span < count)).groupBy("Product_ID").agg(
        F.array(*(F.sum(F.when(span == k, F.col("Quantity").cast("long")).otherwise(0)) for k in range(count))).alias("units")
    )
    none = F.array_repeat(F.lit(0).cast("long"), count)
    return products.select("Product_ID", "Stock_Quantity").join(sold, "Product_ID", "left").withColumn("units", F.coalesce("units", none))


def _usual(units: Column, start: Column) -> Column:
    """Mean of the ``USUAL_SPANS`` spans from position ``start`` (the first is 1) on."""
    spans = F.slice(units, start, F.lit(USUAL_SPANS))
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, sold: total + sold) / USUAL_SPANS


def _level(usual: Column) -> Column:
    """Products of one level differ at most about fourfold in their usual sales."""
    return F.floor(F.log2(usual + 0.25) / 2)


def reorder_plan(orders: DataFrame, products: DataFrame, reference: dt.date | None) -> DataFrame:
    """Per product and ``as_of`` day, the units needed with 95% probability for the thirty days
    after it and the units to order now.

    ``as_of`` is ``reference`` and, as a back-test, the day thirty days before.  The back-test
    also has ``sold_units``, what was really sold, and ``plain_guess``, the most units sold in
    any of the six spans before; its stock isn't known, so ``order_quantity`` is null.
    Without a ``reference`` there is nothing to plan, and the result is empty."""
    spans = sales_spans(orders, products, reference)
    rows = spans.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("age"))  # in spans before the reference
    rows = rows.withColumn("usual", _usual(F.col("units"), F.col("age") + 1)).withColumn("level", _level(F.col("usual")))

    past = rows.select("age", "units", F.explode(F.sequence(F.lit(1), F.lit(LEARNT_SPANS))).alias("k"))
    past = past.select("age", F.get("units", F.col("age") + F.col("k") - 1).alias("sold"), _usual(F.col("units"), F.col("age") + F.col("k") + 1).alias("usual"))
    # Rounding bounds the number of different values, so the percentile is exact and small.
    excess = F.round((F.col("sold") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 2)
    past = past.select("age", _level(F.col("usual")).alias("level"), excess.alias("excess"))
    margin = F.percentile("excess", F.lit(SERVICE))
    by_level = past.groupBy("age", "level").agg(F.when(F.count(F.lit(1)) >= ENOUGH_SPANS, margin).alias("own_margin"))
    overall = past.groupBy("age").agg(margin.alias("margin"))

    # Both have a row per age and power of four, a few dozen at any scale.
    planned = rows.join(F.broadcast(by_level), ["age", "level"], "left").join(F.broadcast(overall), "age", "left")
    needed = F.ceil(F.col("usual") + F.coalesce("own_margin", "margin") * F.sqrt(F.col("usual") + 1))
    tested = F.col("age") == 1
    return planned.withColumn("needed_units", F.greatest(needed, F.lit(0)).cast("long")).select(
        F.date_sub(F.lit(reference).cast("date"), F.col("age") * SPAN_DAYS).alias("as_of"),
        "Product_ID",
        "needed_units",
        F.when(~tested, F.greatest(F.col("needed_units") - F.coalesce("Stock_Quantity", F.lit(0)), F.lit(0))).cast("long").alias("order_quantity"),
        F.when(tested, F.get("units", F.lit(0))).alias("sold_units"),
        F.when(tested, F.array_max(F.slice("units", 2, GUESS_SPANS))).alias("plain_guess"),
    ).filter("as_of is not null")


def backtest_costs(plan: DataFrame) -> DataFrame:
    """``products, plan_cost, plain_cost`` over the back-test's thirty days."""

    def cost(guess: str) -> Column:
        short = F.col("sold_units") - F.col(guess)
        return F.coalesce(F.sum(F.when(short > 0, short * MISSED_COST).otherwise(-short * LEFT_COST)), F.lit(0))

    tested = plan.filter("sold_units is not null")
    return tested.agg(F.count(F.lit(1)).alias("products"), cost("needed_units").alias("plan_cost"), cost("plain_guess").alias("plain_cost"))
