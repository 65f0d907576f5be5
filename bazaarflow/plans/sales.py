"""Sales analyses over silver orders, enriched with product and customer attributes.

All inputs are silver tables.  Revenue is the exact (decimal) sum of ``Total_Amount``
returned as double, so figures do not drift with partitioning.  Returned and cancelled
orders count, as in the gold layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import MONEY_DECIMAL, exact_sum
from bazaarflow.operators.relational import lookup_join, rank_within, share_of_total, top_n_with_ties, total_by_attributes

# Order statuses with their own pivot column; any other value counts as other_status.
PIVOT_STATUSES = ("Delivered", "Shipped", "Pending", "Returned", "Cancelled")
# An unusual day is further from the median of the same weekday in this many weeks on either
# side than this many median distances; days with fewer others to compare are left out.
UNUSUAL_WEEKS = 8
UNUSUAL_LEAST_DAYS = 8
UNUSUAL_SPREADS = 6


def _revenue() -> F.Column:
    return exact_sum("Total_Amount", scale=None).alias("total_revenue")


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buying customers per order day (null day a group)."""
    return orders.groupBy(F.col("Order_Date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        _revenue(),
        F.count_distinct("Customer_ID").alias("distinct_customers"),
    )


def monthly_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month and product category."""
    totals = {"order_count": F.lit(1), "units": F.col("Quantity"), "total_revenue": F.col("Total_Amount").cast(MONEY_DECIMAL)}
    monthly = orders.withColumn("order_month", _month("Order_Date"))
    summary = total_by_attributes(monthly, [(products, "Product_ID", "Category")], totals, ["order_month"])
    return summary.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def revenue_by_payment_mode(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of all revenue per order payment mode."""
    summary = orders.groupBy("Payment_Mode").agg(F.count(F.lit(1)).alias("order_count"), _revenue())
    total = F.sum(F.col("Total_Amount").cast("decimal(38,6)"))
    return summary.withColumn("revenue_share_pct", share_of_total("total_revenue", orders, total))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of all orders per order status."""
    summary = orders.groupBy("Order_Status").agg(F.count(F.lit(1)).alias("order_count"), _revenue())
    return summary.withColumn("order_share_pct", share_of_total("order_count", orders, F.count(F.lit(1))))


def weekday_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per day of week (1 = Monday ... 7 = Sunday)."""
    summary = orders.groupBy((F.weekday("Order_Date") + 1).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("order_count"), _revenue()
    )
    return summary.withColumn("avg_order_value", F.col("total_revenue") / F.col("order_count"))


def cumulative_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue with a running total.  The window runs over the monthly summary --
    one row per calendar month, however many orders there are."""
    monthly = (
        orders.filter(F.col("Order_Date").isNotNull())
        .groupBy(_month("Order_Date").alias("order_month"))
        .agg(F.sum(F.col("Total_Amount").cast("decimal(38,6)")).alias("_revenue"))
    )
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month",
        F.col("_revenue").cast("double").alias("monthly_revenue"),
        F.sum("_revenue").over(running).cast("double").alias("cumulative_revenue"),
    )


def category_status_pivot(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order counts per category, one column per order status plus ``other_status``."""
    status = F.coalesce("Order_Status", F.lit(""))
    counts = {s.lower(): (status == s).cast("int") for s in PIVOT_STATUSES}
    counts["other_status"] = (~status.isin(*PIVOT_STATUSES)).cast("int")
    return total_by_attributes(orders, [(products, "Product_ID", "Category")], counts)


def _by_customer_attribute(orders: DataFrame, customers: DataFrame, attribute: str) -> DataFrame:
    """Buyers, orders and revenue per customer attribute.  Orders are totalled per
    customer first (map-side partial aggregate), so the join meets one row per buyer
    and the distinct buyer count is a plain count."""
    per_customer = orders.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(F.col("Total_Amount").cast("decimal(38,6)")).alias("_revenue")
    )
    enriched = lookup_join(per_customer, customers, "Customer_ID", [attribute])
    return enriched.groupBy(attribute).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").cast("bigint").alias("order_count"),
        F.sum("_revenue").cast("double").alias("total_revenue"),
    )


def membership_tier_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers, orders, revenue and spend per customer per membership label."""
    summary = _by_customer_attribute(orders, customers, "Membership_label")
    return summary.withColumn("spend_per_customer", F.col("total_revenue") / F.col("customers"))


def device_channel_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers, orders and revenue per preferred device label."""
    return _by_customer_attribute(orders, customers, "Preferred_Device")


def state_category_rollup(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue by (State, Category), with state subtotals (level 1) and a grand total
    (level 2); ``level`` tells a subtotal from a null group."""
    totals = {"_orders": F.lit(1), "_revenue": F.col("Total_Amount").cast(MONEY_DECIMAL)}
    summary = total_by_attributes(orders, [(customers, "Customer_ID", "State"), (products, "Product_ID", "Category")], totals)
    rolled = summary.rollup("State", "Category").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_orders").cast("bigint").alias("order_count"),
        F.sum("_revenue").cast("double").alias("total_revenue"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "State", "Category", "order_count", "total_revenue")


def discount_level_analysis(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue and discount per catalog discount percentage of the product."""
    money = {"total_revenue": "Total_Amount", "total_discount": "Discount_Amount"}
    totals = {"order_count": F.lit(1), **{name: F.col(c).cast(MONEY_DECIMAL) for name, c in money.items()}}
    summary = total_by_attributes(orders, [(products, "Product_ID", "Discount_Pct")], totals)
    summary = summary.withColumns({name: F.col(name).cast("double") for name in money})
    rate = F.when(F.col("total_revenue") != 0, F.col("total_discount") * 100 / F.col("total_revenue"))
    return summary.withColumn("discount_rate_pct", rate)


def product_return_rate(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, returned orders and return rate per product."""
    per_product = (
        orders.filter(F.col("Product_ID").isNotNull())
        .groupBy("Product_ID")
        .agg(F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("Order_Status") == "Returned").alias("returned_orders"))
    )
    enriched = lookup_join(per_product, products, "Product_ID", ["Product_Name", "Category"])
    return enriched.select(
        "Product_ID", "Product_Name", "Category", "order_count", "returned_orders",
        (F.col("returned_orders") / F.col("order_count")).alias("return_rate"),
    )


def units_per_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per catalog product (products with at least one non-null quantity)."""
    units = orders.groupBy("Product_ID").agg(F.sum("Quantity").cast("bigint").alias("units"))
    return products.select("Product_ID", "Product_Name", "Category").join(units, "Product_ID", "inner").filter(
        F.col("units").isNotNull()
    )


def top_products_per_category(orders: DataFrame, products: DataFrame, max_rank: int = 5) -> DataFrame:
    """Best-selling products by units within each category; ties share a rank."""
    ranked = rank_within(units_per_product(orders, products), ["Category"], "units", max_rank, "rank_in_category")
    return ranked.select("Category", "Product_ID", "Product_Name", "units", F.col("rank_in_category").cast("int"))


def customer_order_concentration(orders: DataFrame, max_rank: int = 20) -> DataFrame:
    """The customers with the most orders, their share of all orders and their rank."""
    per_customer = orders.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("order_count"), _revenue())
    top = top_n_with_ties(per_customer, "order_count", max_rank, "rank_by_orders")
    # The order total comes from the per-customer summary, so the subquery reuses its
    # shuffle instead of reading the orders again.
    return top.select(
        "Customer_ID",
        "order_count",
        "total_revenue",
        share_of_total("order_count", per_customer, F.sum("order_count")).alias("order_share_pct"),
        "rank_by_orders",
    )


def category_monthly_growth(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and month with the previous month's revenue and the growth
    in percent.  The window runs per category over its monthly rows, so its size is the
    number of months, not of orders."""
    monthly = monthly_category_revenue(orders.filter(F.col("Order_Date").isNotNull()), products).select("Category", "order_month", "total_revenue")
    previous = F.lag("total_revenue").over(Window.partitionBy("Category").orderBy("order_month"))
    return monthly.withColumn("previous_revenue", previous).withColumn(
        "growth_pct",
        F.when(F.col("previous_revenue") != 0, (F.col("total_revenue") - F.col("previous_revenue")) * 100 / F.col("previous_revenue")),
    )


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_sales_days(
    orders: DataFrame, products: DataFrame, weeks: int = UNUSUAL_WEEKS, least_days: int = UNUSUAL_LEAST_DAYS, factor: float = UNUSUAL_SPREADS
) -> DataFrame:
    """Days on which a category had far more or fewer orders than on the same weekday in the
    ``weeks`` before and after.

    Both what is usual and how much that varies are medians, so neither a trend nor another
    odd day nearby hides a day or makes one up.  Days without orders count as 0."""
    dated = orders.filter("Order_Date is not null")
    per_product = dated.groupBy("Product_ID", "Order_Date").agg(F.count(F.lit(1)).alias("order_count"))
    counts = lookup_join(per_product, products, "Product_ID", ["Category"]).select("Category", F.col("Order_Date").alias("order_date"), "order_count")
    first, last = dated.agg(F.min("Order_Date")).scalar(), dated.agg(F.max("Order_Date")).scalar()
    every_day = F.explode(F.sequence(first, last)).alias("order_date")
    empty = counts.select("Category").distinct().select("Category", every_day, F.lit(0).cast("bigint").alias("order_count"))
    daily = counts.unionByName(empty).groupBy("Category", "order_date").agg(F.sum("order_count").alias("order_count"))
    weekday = Window.partitionBy("Category", F.weekday("order_date")).orderBy("order_date")
    others = F.concat(*[F.collect_list("order_count").over(weekday.rowsBetween(*rows)) for rows in ((-weeks, -1), (1, weeks))])
    judged = daily.withColumn("_others", others).filter(F.size("_others") >= least_days).withColumn("expected_orders", _median(F.col("_others")))
    distances = F.transform("_others", lambda n: F.abs(n - F.col("expected_orders")))
    judged = judged.withColumn("spread", F.greatest(_median(distances), F.lit(1.0)))
    unusual = F.abs(F.col("order_count") - F.col("expected_orders")) > factor * F.col("spread")
    return judged.filter(unusual).select("Category", "order_date", "order_count", "expected_orders", "spread")
