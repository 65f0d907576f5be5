"""Jobs merging the daily order update files into the orders table.

Each merge adds the newest valid line per order of the new files to the log
``order_changes``, so it writes no more than these files hold.  The merged orders are the
silver orders and the log together, the newest version (batch_date, file_name, line_no) of
each order winning; the log is folded into one part from time to time.

``order_update_files_applied`` lists the files already merged and their line counts.  A run
reads only files that are missing from it or have grown since, as lines may join a file days
later, and renews the list last.  If a run stops in between, the next one merges those files
again, which changes nothing, because the newest version of each order always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import Pipeline, default_database
from bazaarflow.jobs.layers import COMMENTS
from bazaarflow.plans import gold as gold_plans
from bazaarflow.plans import updates as update_plans
from bazaarflow.sources.parts import ChangeLog
from bazaarflow.sources.tables import TableStore

CHANGES = "order_changes"
APPLIED = "order_update_files_applied"
MERGED = "orders_with_updates"


def merge_updates(spark: SparkSession, raw_dir: str, store: TableStore, p: Pipeline | None = None) -> DataFrame:
    """Merge update files not yet applied; returns the merged, versioned orders."""
    p = p or Pipeline(spark, raw_dir, store=store)
    changes = ChangeLog(store, CHANGES, update_plans.newest_versions)
    lines = p.updates()
    files = lines.groupBy("file_name", "batch_date").agg(F.count(F.lit(1)).alias("n_lines"))
    applied = store.read(APPLIED) if store.exists(APPLIED) else None
    if applied is not None:
        files = files.join(applied, ["file_name", "n_lines"], "left_anti")
        lines = lines.join(files.select("file_name").distinct(), "file_name", "left_semi")
    if applied is None or not files.isEmpty():
        changes.add(update_plans.versioned_lines(update_plans.clean_update_lines(lines)), changes.next_batch())
        log = files.withColumn("applied_at", F.current_timestamp())
        if applied is not None:
            log = applied.join(files, "file_name", "left_anti").unionByName(log)
        store.write(log, APPLIED, "Daily order update files merged into the orders", {"quality": "silver"})
    return update_plans.newest_versions(update_plans.versioned_orders(p.silver("orders")).unionByName(changes.read()))


def incremental_order_upsert(
    spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None
) -> DataFrame:
    """Merge the daily order update files into silver orders (latest valid line per order
    wins) and return the merged orders in the silver orders layout."""
    store = TableStore(spark, database or default_database(raw_dir), root)
    return update_plans.merged_orders_as_silver(merge_updates(spark, raw_dir, store))


def order_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue change per (status before, status after) the update files."""
    p = Pipeline(spark, raw_dir)
    before = p.silver("orders")
    after = update_plans.merge_order_updates(
        update_plans.versioned_orders(before), update_plans.clean_update_lines(p.updates())
    )
    return update_plans.order_status_transitions(before, after)


def order_version_history(
    spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None
) -> DataFrame:
    """Store and return every version of every order.  The history is built from all lines
    received so far, so a rerun adds nothing and late lines take their place in it."""
    store = TableStore(spark, database or default_database(raw_dir), root)
    p = Pipeline(spark, raw_dir, store=store)
    versions = update_plans.order_versions(p.silver("orders"), update_plans.clean_update_lines(p.updates()))
    return store.write(versions, "order_version_history", "Each order's versions and the days they were valid", {"quality": "silver"})


def gold_refresh_after_updates(
    spark: SparkSession,
    raw_dir: str,
    database: str | None = None,
    root: str | None = None,
    silver_database: str | None = None,
    payment_analytics: DataFrame | None = None,
) -> DataFrame:
    """Merge the update files, then rebuild and store the four gold tables over the
    merged orders; one row per gold table with its stored row count.

    Silver tables come from ``silver_database`` (by default ``database``) if current ones are
    stored there.  The merged orders are stored too, as three gold tables read them.  Updates
    don't touch payments, so a caller that has just made ``payment_analytics`` can pass it on."""
    store = TableStore(spark, database or default_database(raw_dir), root)
    p = Pipeline(spark, raw_dir, store=TableStore(spark, silver_database, root) if silver_database else store)
    merged = update_plans.merged_orders_as_silver(merge_updates(spark, raw_dir, store, p))
    orders = store.write(merged, MERGED, "Silver orders merged with the update files", {"quality": "silver"})
    customers, products = p.silver("customers"), p.silver("products")
    if payment_analytics is None:
        payment_analytics = gold_plans.gold_payment_analytics(p.silver("payments"))
    gold = {
        "gold_revenue_by_category_city": gold_plans.gold_revenue_by_category_city(orders, products, customers),
        "gold_customer_performance": gold_plans.gold_customer_performance(orders, customers),
        "gold_payment_analytics": payment_analytics,
        "gold_stock_risk": gold_plans.gold_stock_risk(products, orders),
    }
    counts = []
    for name, df in gold.items():
        store.write(df, name, COMMENTS[name] + " (orders merged with update files)", {"quality": "gold"})
        counts.append((name, int(store.entry(name)["row_count"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
