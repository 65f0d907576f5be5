"""The daily order update files: file health, late lines, and merging them into orders.

Every update line is a full new version of one order.  Lines are ordered by
(batch_date, file_name, line_no); for each order the latest line that passes the order
drop rules wins.  Because that winner is a maximum, merging is idempotent and
order-independent: applying a file twice, or files out of order, gives the same table
as applying each once in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.plans.bronze import ORDER_RENAMES
from bazaarflow.operators.columns import rename_columns, stamp_layer
from bazaarflow.plans.silver import clean_order_lines, order_line_passes
from bazaarflow.schemas import RAW_ORDERS

LINE_COLUMNS = ["file_name", "line_no", "batch_date", "received_at"]
ORDER_COLUMNS = [
    "Order_ID", "Customer_ID", "Product_ID", "Order_Date", "Quantity", "Unit_Price", "Discount_Amount", "Tax_Amount",
    "Shipping_Charge", "Total_Amount", "Order_Status", "Payment_Mode",
]
# Version of the line an order row came from; rows from the orders export have none.
VERSION_COLUMNS = ["_version_batch_date", "_version_file_name", "_version_line_no"]


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def delay_days() -> Column:
    return F.datediff(utc_day("received_at"), F.col("batch_date"))


def late_update_lines(updates: DataFrame) -> DataFrame:
    """Update lines received one or more days (UTC) after the day their file covers."""
    return updates.select(
        "file_name", "line_no", "Order_ID", "batch_date", "received_at", delay_days().alias("delay_days")
    ).filter(F.col("delay_days") >= 1)


def _line_fails() -> Column:
    """True for a raw update line failing an order drop rule."""
    total = F.col("Total_Amount").cast("double")
    passes = F.col("Order_ID").isNotNull() & F.col("Customer_ID").isNotNull() & F.coalesce(total > 0, F.lit(False))
    return ~passes


def update_file_summary(updates: DataFrame) -> DataFrame:
    """Per update file: lines, distinct orders, repeated lines, lines failing the order
    drop rules, late lines and the largest arrival delay.

    Lines are first collapsed to distinct contents per file (a map-side partial
    aggregate), then summarised per file; a line's content is its order columns."""
    content = [f.name for f in RAW_ORDERS.fields]
    lines = updates.select("file_name", "batch_date", *content, _line_fails().alias("_fails"), delay_days().alias("_delay"))
    versions = lines.groupBy("file_name", *content).agg(
        F.min("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.col("_fails").cast("int")).alias("_fails"),
        F.count_if(F.col("_delay") > 0).alias("_late"),
        F.max("_delay").alias("_max_delay"),
    )
    return versions.groupBy("file_name").agg(
        F.min("batch_date").alias("batch_date"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.count_distinct("Order_ID").alias("distinct_orders"),
        (F.sum("_lines") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        F.sum(F.col("_lines") * F.col("_fails")).cast("bigint").alias("failing_lines"),
        F.sum("_late").cast("bigint").alias("late_lines"),
        F.greatest(F.max("_max_delay"), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def clean_update_lines(updates: DataFrame) -> DataFrame:
    """Update lines cleaned exactly as silver cleans an order line, keeping where and
    when each line arrived; lines failing an order drop rule are removed."""
    cleaned = clean_order_lines(rename_columns(updates, ORDER_RENAMES))
    return cleaned.filter(order_line_passes()).select(*LINE_COLUMNS, *ORDER_COLUMNS)


def _newest(rows: DataFrame, version: list[str], columns: list[str]) -> DataFrame:
    """Per Order_ID, the row with the greatest ``version`` (compared column by column, a
    null below any value).  An aggregate with a map-side partial step, so an order with
    many lines is reduced before the shuffle."""
    row = F.struct(*[F.col(c) for c in columns if c != "Order_ID"])
    newest = rows.groupBy("Order_ID").agg(F.max_by(row, F.struct(*[F.col(c) for c in version])).alias("_r"))
    return newest.select("Order_ID", *[F.col(f"_r.{c}").alias(c) for c in columns if c != "Order_ID"]).select(*columns)


def versioned_orders(silver_orders: DataFrame) -> DataFrame:
    """Silver orders with empty version columns, ready to merge update lines into."""
    return silver_orders.select(
        *ORDER_COLUMNS,
        F.lit(None).cast("date").alias("_version_batch_date"),
        F.lit(None).cast("string").alias("_version_file_name"),
        F.lit(None).cast("bigint").alias("_version_line_no"),
    )


def versioned_lines(update_lines: DataFrame) -> DataFrame:
    """Cleaned update lines as order rows, each with its line as version."""
    return update_lines.select(
        *ORDER_COLUMNS,
        F.col("batch_date").alias("_version_batch_date"),
        F.col("file_name").alias("_version_file_name"),
        F.col("line_no").alias("_version_line_no"),
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per Order_ID the row with the greatest version; rows without one lose to any line."""
    return _newest(rows, VERSION_COLUMNS, [*ORDER_COLUMNS, *VERSION_COLUMNS])


def merge_order_updates(current: DataFrame, update_lines: DataFrame) -> DataFrame:
    """Merge cleaned, passing update lines into versioned orders.

    One aggregation on Order_ID brings an order's current row and its new lines
    together and keeps the newest.  Re-merging lines already merged changes nothing."""
    return newest_versions(current.select(*ORDER_COLUMNS, *VERSION_COLUMNS).unionByName(versioned_lines(update_lines)))


def order_versions(silver_orders: DataFrame, update_lines: DataFrame) -> DataFrame:
    """Every version of every order with the days it was valid, from the silver row through
    the cleaned, passing update lines; a line that changes nothing makes no version.

    The windows run over the lines of one order."""
    lines = update_lines.select(*ORDER_COLUMNS, F.col("batch_date").alias("valid_from"), "file_name", "line_no")
    base = silver_orders.select(*ORDER_COLUMNS)
    values = F.struct(*[c for c in ORDER_COLUMNS if c != "Order_ID"])
    order = Window.partitionBy("Order_ID").orderBy("valid_from", "file_name", "line_no")
    changed = (
        base.unionByName(lines, allowMissingColumns=True)
        .withColumn("_repeats", values.eqNullSafe(F.lag(values).over(order)))
        .filter(~F.col("_repeats"))
    )
    following = F.lead(F.struct("valid_from")).over(order)
    return changed.select(
        "Order_ID",
        F.row_number().over(order).alias("version_no"),
        "valid_from",
        following["valid_from"].alias("valid_to"),
        following.isNull().alias("is_current"),
        *[c for c in ORDER_COLUMNS if c != "Order_ID"],
    )


def merged_orders_as_silver(merged: DataFrame, at: Column | None = None) -> DataFrame:
    """Versioned orders in the silver orders layout."""
    return stamp_layer(merged.select(*ORDER_COLUMNS), "silver", at)


def order_status_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue change per (status before, status after) between silver orders
    and the merged orders; orders only the update files added have a null before."""
    old = before.select("Order_ID", F.col("Order_Status").alias("from_status"), F.col("Total_Amount").alias("_before"))
    new = after.select("Order_ID", F.col("Order_Status").alias("to_status"), F.col("Total_Amount").alias("_after"))
    change = (F.col("_after").cast("decimal(38,6)") - F.coalesce(F.col("_before"), F.lit(0.0)).cast("decimal(38,6)"))
    return (
        new.join(old, "Order_ID", "left")
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum(change).cast("double").alias("revenue_change"))
    )

