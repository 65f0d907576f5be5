"""Payment analyses over silver payments and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import MONEY_DECIMAL, exact_sum
from bazaarflow.operators.relational import join_keep_left, total_by_attributes

# Order attributes attached to each payment.
ORDER_ATTRIBUTES = ["Customer_ID", "Product_ID", "Order_Date", "Total_Amount", "Order_Status"]
PAYMENT_COLUMNS = [
    "Payment_ID", "Order_ID", "Payment_Mode", "Payment_Status", "Payment_Date", "Transaction_Fee", "Refund_Amount",
    "Refund_Date",
]


def monthly_payment_failure_rate(payments: DataFrame) -> DataFrame:
    """Attempts, failures and failure rate per payment month and payment mode."""
    summary = payments.groupBy(F.trunc("Payment_Date", "month").alias("payment_month"), "Payment_Mode").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("Payment_Status") == "Failed").alias("failed"),
    )
    return summary.withColumn("failure_rate_pct", F.col("failed") * 100 / F.col("transactions"))


def refund_turnaround(payments: DataFrame) -> DataFrame:
    """Refund count, amount and days from payment to refund per payment mode."""
    days = F.when(
        F.col("Payment_Date").isNotNull() & F.col("Refund_Date").isNotNull(),
        F.datediff("Refund_Date", "Payment_Date"),
    )
    refunds = payments.filter(F.col("Refund_Amount") > 0).withColumn("_days", days)
    return refunds.groupBy("Payment_Mode").agg(
        F.count(F.lit(1)).alias("refunds"),
        exact_sum("Refund_Amount", scale=None).alias("refunded_amount"),
        F.count("_days").alias("dated_refunds"),
        F.avg("_days").alias("avg_days"),
        F.max("_days").cast("int").alias("max_days"),
    )


def payments_with_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each payment with its order's attributes (null when the order is unknown); the
    payment keeps its own mode."""
    joined = join_keep_left(payments.select(*PAYMENT_COLUMNS), orders.select("Order_ID", *ORDER_ATTRIBUTES), "Order_ID")
    return joined.select(*PAYMENT_COLUMNS, *ORDER_ATTRIBUTES)


def payment_attempts_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: payment attempts and how they ended.  Payments are totalled per order
    before the join, so each order meets at most one row."""
    status = F.col("Payment_Status")
    per_order = payments.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "Success").alias("successes"),
        F.count_if(status == "Failed").alias("failures"),
        F.max("Payment_Date").alias("last_payment_date"),
    )
    joined = orders.select("Order_ID").join(per_order, "Order_ID", "left")
    attempts, successes, failures = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("attempts", "successes", "failures"))
    return joined.select(
        "Order_ID",
        attempts.alias("attempts"),
        successes.alias("successes"),
        failures.alias("failures"),
        (attempts - successes - failures).alias("other_status"),
        ((successes > 0) & (failures > 0)).alias("paid_after_failure"),
        "last_payment_date",
    )


def payment_retry_success(payments: DataFrame) -> DataFrame:
    """Per payment mode of a failed first attempt: how many orders tried again and how many
    succeeded.

    Attempts follow one another by date (undated last), then by payment id.  As the first one
    failed, any success of the order came later, so one aggregate per order suffices."""
    attempt = F.struct(F.col("Payment_Date").isNull(), "Payment_Date", "Payment_ID")
    orders = payments.filter(F.col("Order_ID").isNotNull()).groupBy("Order_ID").agg(
        F.min_by(F.struct("Payment_Mode", "Payment_Status"), attempt).alias("first"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("Payment_Status") == "Success").alias("successes"),
    )
    modes = orders.filter(F.col("first.Payment_Status") == "Failed").groupBy(F.col("first.Payment_Mode").alias("Payment_Mode")).agg(
        F.count(F.lit(1)).alias("failed_first"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("successes") > 0).alias("recovered"),
    )
    return modes.withColumn("success_share", F.col("recovered") / F.col("failed_first"))


def order_settlement_exceptions(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not fit their status, one row per order and issue.

    ``unpaid``: delivered without a successful payment; ``paid_twice``: several successful
    ones; ``refund_missing``: returned or cancelled after payment, not refunded;
    ``refund_not_due``: refunded in any other status.  Payments are totalled per order before
    the join."""
    refund = F.when(F.col("Refund_Amount") > 0, F.col("Refund_Amount"))
    settled = payments.groupBy("Order_ID").agg(
        F.count_if(F.col("Payment_Status") == "Success").alias("paid"),
        F.count(refund).alias("refunds"),
        exact_sum(refund, scale=None).alias("refunded"),
    )
    joined = orders.select("Order_ID", "Order_Status", "Total_Amount").join(settled, "Order_ID", "left")
    paid, refunds = F.coalesce("paid", F.lit(0)), F.coalesce("refunds", F.lit(0))
    refund_due = F.coalesce(F.col("Order_Status").isin("Returned", "Cancelled"), F.lit(False))
    issues = F.array_compact(
        F.array(
            F.when((F.col("Order_Status") == "Delivered") & (paid == 0), "unpaid"),
            F.when(paid > 1, "paid_twice"),
            F.when(refund_due & (paid > 0) & (refunds == 0), "refund_missing"),
            F.when(~refund_due & (refunds > 0), "refund_not_due"),
        )
    )
    return joined.select(
        "Order_ID",
        F.explode(issues).alias("issue"),
        "Order_Status",
        "Total_Amount",
        paid.cast("bigint").alias("successful_payments"),
        F.coalesce("refunded", F.lit(0.0)).alias("refunded_amount"),
    )


def refund_rate_by_category(payments: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Refunded amount against revenue per product category: payments reach their
    category through their order.  Both sides are totalled per category before they
    meet, so the join is between two small summaries."""
    category = [(products, "Product_ID", "Category")]

    def total(rows: DataFrame, count: str, amount: str, column: str) -> DataFrame:
        summary = total_by_attributes(rows, category, {count: F.lit(1), amount: F.col(column).cast(MONEY_DECIMAL)})
        return summary.withColumn(amount, F.col(amount).cast("double"))

    revenue = total(orders, "order_count", "total_revenue", "Total_Amount")
    refunded = payments.filter(F.col("Refund_Amount") > 0).join(orders.select("Order_ID", "Product_ID"), "Order_ID")
    refunds = total(refunded, "refunds", "refunded_amount", "Refund_Amount")
    joined = revenue.join(refunds, revenue["Category"].eqNullSafe(refunds["Category"]), "left").select(
        revenue["Category"], "order_count", "total_revenue",
        F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce("refunded_amount", F.lit(0.0)).alias("refunded_amount"),
    )
    return joined.withColumn(
        "refund_rate_pct", F.when(F.col("total_revenue") != 0, F.col("refunded_amount") * 100 / F.col("total_revenue"))
    )


def payments_with_order_version(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """Each payment beside its order as it stood on the payment day and on the refund day;
    null before the order's first version, and where the payment has no such day.

    ``versions`` are those of ``plans.updates.order_versions``.  An order's versions are
    gathered into one row before the join, so each payment meets one row and stays one."""
    version = F.struct("version_no", "valid_from", "Order_Status", "Total_Amount")
    per_order = versions.groupBy("Order_ID").agg(F.collect_list(version).alias("_versions"))

    def on(day: str, prefix: str) -> list[Column]:
        known = F.filter("_versions", lambda v: F.col(day).isNotNull() & (v["valid_from"].isNull() | (v["valid_from"] <= F.col(day))))
        last = F.array_max(known)  # version_no comes first
        return [
            last["version_no"].alias(f"{prefix}_version"),
            last["Order_Status"].alias(f"{prefix}_status"),
            last["Total_Amount"].alias(f"{prefix}_total"),
        ]

    return payments.join(per_order, "Order_ID", "left").select(
        "Payment_ID", "Order_ID", "Payment_Date", *on("Payment_Date", "paid"), "Refund_Date", "Refund_Amount", *on("Refund_Date", "refund")
    )
