"""The business reports as they stood at the end of each of several days.

Order update lines keep arriving, so yesterday's report can't be made again from today's
orders.  Here every version of an order carries the days on which it was the one to
report.  A version adds its amounts to a summary on the day it appears and takes them
back on the day a newer one replaces it; running totals over those changes give the gold
summaries at the end of every day wanted.  Orders are read once, however many days are
made, and a single day costs what a plain summary costs.

Between two changes a total stays as it is, so totals are kept as spans of days.  They are
joined and ranked as spans and become one row per day only at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.functions.metrics import MONEY_DECIMAL, days_of_cover, exact_ratio, spend_segment, stock_status
from bazaarflow.operators.relational import lookup_join, star_join, top_k
from bazaarflow.plans import reports
from bazaarflow.plans.gold import CUSTOMER_ATTRIBUTES, SALES_PERIOD_DAYS, gold_payment_analytics
from bazaarflow.plans.updates import utc_day

DAY = "run_date"
# What the reports need of each order and each payment.
ORDER_VALUES = ["Customer_ID", "Product_ID", "Quantity", "Discount_Amount", "Total_Amount", "Order_Status"]
PAYMENT_VALUES = ["Payment_ID", "Payment_Mode", "Payment_Status", "Transaction_Fee", "Refund_Amount"]


def orders_by_arrival(silver_orders: DataFrame, update_lines: DataFrame) -> DataFrame:
    """Every order row that was current at the end of some UTC day, with the first such day
    (``seen_from``, null for the orders export) and the day a later row replaced it
    (``seen_to``, null if none did).

    Of all lines received so far the one greatest by (batch_date, file_name, line_no) is
    current, so a line that arrives late can leave an order as it is.  Any line replaces the
    exported row, so exported orders only look up the day of their first line."""
    version = F.struct("batch_date", "file_name", "line_no")
    row = F.struct(version.alias("version"), F.struct(*ORDER_VALUES).alias("row"))
    lines = update_lines.withColumn("day", utc_day("received_at"))
    # One row per order and day, picked before the shuffle, so that windows stay short.
    best = lines.groupBy("Order_ID", "day").agg(F.max_by(row, version).alias("r"))
    days = Window.partitionBy("Order_ID").orderBy("day")
    current = best.withColumn("now", F.max_by("r", "r.version").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    kept = current.withColumn("before", F.lag("now.version").over(days)).filter(~F.col("before").eqNullSafe(F.col("now.version")))
    updated = kept.select("Order_ID", "now.row.*", F.col("day").alias("seen_from"), F.lead("day").over(days).alias("seen_to"))
    first_lines = lines.groupBy("Order_ID").agg(F.min("day").alias("seen_to"))
    exported = silver_orders.select("Order_ID", *ORDER_VALUES, F.lit(None).cast("date").alias("seen_from"))
    return lookup_join(exported, first_lines, "Order_ID").unionByName(updated)


def with_attributes(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with their product's category and their customer's city.

    Orders are joined as they are: summing them first would shuffle nearly as many rows once
    more for each join.  Spark splits the partition of a customer or product with very many."""
    return star_join(orders.drop("Order_ID"), [(products, "Product_ID", ["Category"]), (customers, "Customer_ID", ["City"])])


def changes_by_day(orders: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """What each order version adds or takes back: its columns with ``sign`` and ``place``, the
    number of the first wanted day that shows it.  What only later days show is left out."""
    wanted = F.array(*[F.lit(day) for day in days])

    def place(day: Column) -> Column:
        return F.size(F.filter(wanted, lambda d: F.coalesce(d < day, F.lit(False))))

    ends = F.array(
        F.struct(F.lit(1).alias("sign"), place(F.col("seen_from")).alias("place")),
        F.struct(F.lit(-1).alias("sign"), F.when(F.col("seen_to").isNull(), len(days)).otherwise(place(F.col("seen_to"))).alias("place")),
    )
    lasting = F.filter(ends, lambda end: end["place"] < len(days))
    return orders.withColumn("end", F.explode(lasting)).select("*", "end.*").drop("end", "seen_from", "seen_to")


def totals_by_span(changes: DataFrame, keys: list[str], sums: list[str], days: Sequence[dt.date]) -> DataFrame:
    """Running totals of ``sums`` per ``keys``, one row for each span of ``days`` without a change:
    from number ``since`` up to, but not including, number ``until``."""
    daily = changes.groupBy(*keys, "place").agg(*[F.sum(c).alias(c) for c in sums])
    order = Window.partitionBy(*keys).orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("place").over(order), F.lit(len(days)))
    return daily.select(*keys, *[F.sum(c).over(so_far).alias(c) for c in sums], F.col("place").alias("since"), until.alias("until"))


def each_day(spans: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """A row for every day of each span."""
    wanted = F.array(*[F.lit(day) for day in days])
    span = F.slice(wanted, F.col("since") + 1, F.col("until") - F.col("since"))
    return spans.withColumn(DAY, F.explode(span)).drop("since", "until")


def _measures(changes: DataFrame) -> DataFrame:
    sign = F.col("sign")

    def money(name: str) -> Column:
        return F.coalesce(F.col(name).cast(MONEY_DECIMAL), F.lit(0)) * sign

    def counted(condition: Column) -> Column:
        return F.when(condition, sign).otherwise(0)

    return changes.select(
        "place",
        "Customer_ID",
        "Product_ID",
        "Category",
        "City",
        money("Total_Amount").cast(MONEY_DECIMAL).alias("revenue"),
        sign.alias("orders"),
        money("Discount_Amount").cast(MONEY_DECIMAL).alias("discount"),
        counted(F.col("Discount_Amount").isNotNull()).alias("discounts"),
        counted(F.col("Order_Status") == "Returned").alias("returns"),
        (F.coalesce("Quantity", F.lit(0)) * sign).alias("units"),
    )


def _revenue_by_category_city(measures: DataFrame, days: Sequence[dt.date], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    spans = totals_by_span(measures, ["Category", "City"], ["revenue", "orders", "discount", "discounts"], days)
    return each_day(keep(spans.filter("orders > 0")), days).select(
        DAY,
        "Category",
        "City",
        F.round("revenue", 2).cast("double").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        exact_ratio("revenue", "orders").alias("avg_order_value"),
        F.when(F.col("discounts") > 0, F.round("discount", 2).cast("double")).alias("total_discount_given"),
    )


def _customer_performance(
    measures: DataFrame, customers: DataFrame, days: Sequence[dt.date], keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Spans of each customer's totals."""
    spans = totals_by_span(measures, ["Customer_ID"], ["revenue", "orders", "returns"], days).filter("orders > 0")
    spend = F.round("revenue", 2).cast("double")
    counts = [F.col("orders").alias("total_orders"), F.col("returns").alias("total_returns")]
    totals = keep(spans.select("since", "until", "Customer_ID", spend.alias("total_spend"), *counts))
    return lookup_join(totals, customers, "Customer_ID", CUSTOMER_ATTRIBUTES).withColumn("customer_segment", spend_segment("total_spend"))


def _best_customers(performance: DataFrame) -> DataFrame:
    """The spans that can be among the best of their segment on some day: of those with the same
    days no more than a report lists."""
    return top_k(performance, "total_spend", reports.TOP_K, ["Customer_ID"], ["customer_segment", "since", "until"])


def _stock_risk(measures: DataFrame, products: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    # Nothing sold on the first day, so that every product has totals for all days.
    unsold = products.select("Product_ID", F.lit(0).alias("place"), F.lit(0).alias("units"))
    sold = totals_by_span(measures.select("Product_ID", "place", "units").unionByName(unsold), ["Product_ID"], ["units"], days)
    listed = products.withColumn("stock_status", stock_status("Stock_Quantity", "Reorder_Level"))
    cover = days_of_cover("Stock_Quantity", "units", SALES_PERIOD_DAYS).cast("double")
    return each_day(listed.join(sold, "Product_ID").withColumn("days_of_stock_remaining", cover), days)


def report_rows(report: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """A report as ``keys, report_name, item, measure, value``: one row per report row and
    numeric column; ``item`` is the row's first column after ``keys``, as text."""
    item, *others = [f for f in report.schema.fields if f.name not in keys]
    measures = [f.name for f in others if isinstance(f.dataType, T.NumericType)]
    rows = report.select(
        *keys, F.lit(name).alias("report_name"), F.col(item.name).cast("string").alias("item"), *[F.col(m).cast("double").alias(m) for m in measures]
    )
    return rows.unpivot([*keys, "report_name", "item"], measures, "measure", "value")


def gold_by_day(
    changes: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    days: Sequence[dt.date],
    keep: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """What the reports need of the gold summaries, at the end of each of the sorted ``days``;
    ``changes`` come from :func:`changes_by_day`, over orders :func:`with_attributes`, and are
    read for every summary.  Payments don't change with the lines.

    ``keep`` gets the totals that several reports read and returns them stored, as each report
    would otherwise make them again with just the columns it needs."""
    measures = _measures(changes)
    every_day = F.explode(F.array(*[F.lit(day) for day in days]))
    performance = _customer_performance(measures, customers, days, keep)
    return {
        "revenue": _revenue_by_category_city(measures, days, keep),
        "customers": each_day(performance, days),
        "best_customers": each_day(_best_customers(performance), days),
        "payments": gold_payment_analytics(payments).withColumn(DAY, every_day),
        "stock": _stock_risk(measures, products, days),
    }


def reports_by_day(gold: dict[str, DataFrame]) -> DataFrame:
    """``run_date, report_name, item, measure, value`` of the seven reports on every day."""
    by_day = [DAY]
    made = {
        "top_categories": reports.top_categories(gold["revenue"], within=by_day),
        "top_cities": reports.top_cities(gold["revenue"], within=by_day),
        "top_customers": reports.top_customers(gold["best_customers"], within=by_day),
        "payment_failure_rates": reports.payment_failure_rates(gold["payments"], within=by_day),
        "critical_stock": reports.critical_stock(gold["stock"], within=by_day),
        "discount_by_category": reports.discount_by_category(gold["revenue"], within=by_day),
        "revenue_by_state": reports.revenue_by_state(gold["customers"], within=by_day),
    }
    return reduce(DataFrame.unionByName, [report_rows(report, name, by_day) for name, report in made.items()])
