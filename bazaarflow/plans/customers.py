"""Customer behaviour: recency/frequency/monetary value, cohorts and repeat buying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import MONEY_DECIMAL, exact_sum, spend_segment
from bazaarflow.operators.relational import lookup_join


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Last order date, days since it (to the latest order date overall), order count and
    spend of every customer with orders."""
    per_customer = orders.groupBy("Customer_ID").agg(
        F.max("Order_Date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum("Total_Amount", scale=None).alias("monetary"),
    )
    reference_day = orders.agg(F.max("Order_Date")).scalar()
    return per_customer.select(
        "Customer_ID",
        "last_order_date",
        F.datediff(reference_day, F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers first ordering in a month, how many order in each later month.

    Orders are first reduced to distinct (customer, month) pairs -- a customer has at most
    one row per month, so the bulk buyer is no larger than anyone else -- and the cohort
    month is the minimum over a customer's own pairs."""
    active = (
        orders.filter(F.col("Order_Date").isNotNull())
        .select("Customer_ID", F.trunc("Order_Date", "month").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("Customer_ID")))
    cohort_sizes = with_cohort.filter(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    counts = with_cohort.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of buying customers with two or more orders, per membership label."""
    buyers = orders.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("_orders"))
    labelled = lookup_join(buyers, customers, "Customer_ID", ["Membership_label"])
    return labelled.groupBy("Membership_label").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def time_to_next_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How long customers of each membership label take to order again: per length of wait,
    how many waits lasted at least so long (``at_risk``), how many ended with an order then
    (``reordered``), and the share still waiting after it.

    A wait runs from one order day to the next, or is still open on the latest order day.
    Open waits count for as long as they have lasted, so customers who may yet come back
    don't pass for lost, nor are they left out."""
    days = orders.filter("Order_Date is not null").select("Customer_ID", "Order_Date").distinct()
    latest = days.agg(F.max("Order_Date")).scalar()
    following = F.lead("Order_Date").over(Window.partitionBy("Customer_ID").orderBy("Order_Date"))
    waits = days.withColumn("_next", following).select(
        "Customer_ID", F.datediff(F.coalesce("_next", latest), "Order_Date").alias("days_waited"), F.col("_next").isNotNull().alias("_ended")
    )
    # Waits are counted per customer first, which keeps a busy customer out of the join.
    per_customer = waits.groupBy("Customer_ID", "days_waited").agg(F.count(F.lit(1)).alias("_waits"), F.count_if("_ended").alias("_ended"))
    labelled = lookup_join(per_customer, customers, "Customer_ID", ["Membership_label"]).groupBy("Membership_label", "days_waited")
    lengths = labelled.agg(F.sum("_waits").alias("_waits"), F.sum("_ended").alias("reordered"))
    label = Window.partitionBy("Membership_label")
    at_risk = F.sum("_waits").over(label.orderBy(F.desc("days_waited")))
    ended = lengths.withColumn("at_risk", at_risk).filter("reordered > 0")
    share = 1 - F.col("reordered") / F.col("at_risk")
    so_far = label.orderBy("days_waited")
    # A product as a sum of logarithms; once nobody waits it stays at 0.
    product = F.when(F.min(share).over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.ln(share)).over(so_far)))
    return ended.select("Membership_label", "days_waited", "at_risk", "reordered", product.alias("share_waiting"))


def segment_migration(orders: DataFrame) -> DataFrame:
    """How many customers moved between spend segments each month, and by how much their spend
    changed.

    A customer's spend for a month covers it and the eleven months before; without an order
    in that time the segment is null.  Each month's total is added to all months that it
    counts for, so no window over a customer's history is needed."""
    month = F.trunc("Order_Date", "month").alias("month")
    monthly = orders.filter("Order_Date is not null").groupBy("Customer_ID", month).agg(F.sum(F.col("Total_Amount").cast(MONEY_DECIMAL)).alias("spend"))
    latest = orders.agg(F.trunc(F.max("Order_Date"), "month")).scalar()
    later = monthly.select("Customer_ID", "month", "spend", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("later"))
    counted = later.select(
        "Customer_ID",
        F.add_months("month", F.col("later")).alias("month"),
        F.when(F.col("later") > 0, F.col("spend")).alias("before"),
        F.when(F.col("later") < 12, F.col("spend")).alias("now"),
    ).filter(F.col("month") <= latest)
    spends = counted.groupBy("Customer_ID", "month").agg(*(F.round(F.sum(name), 2).alias(name) for name in ("before", "now")))

    def segment(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), spend_segment(name))

    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    return spends.groupBy("month", segment("before").alias("from_segment"), segment("now").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(change).cast("double").alias("spend_change")
    )
