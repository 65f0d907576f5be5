"""The seven reports of every daily run, kept under the run's date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import Pipeline, default_database
from bazaarflow.plans import report_history as history
from bazaarflow.plans.updates import clean_update_lines, utc_day
from bazaarflow.sources.parts import PartedTable
from bazaarflow.sources.tables import TableStore

HISTORY = "report_history"
SCHEMA = "run_date date, report_name string, item string, measure string, value double"


def stored_report_history(
    spark: SparkSession,
    raw_dir: str,
    run_dates: Sequence[dt.date] | None = None,
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Make and store the reports as they stood at the end of each of ``run_dates`` and
    return the stored rows of these dates.

    A scheduler passes the day that has ended.  By default every UTC day on which update
    lines arrived is run, which fills the history at once.  A run sees the lines received up
    to the end of its day; other days in the history stay as they are."""
    p = Pipeline(spark, raw_dir, store=TableStore(spark, database or default_database(raw_dir), root))
    if run_dates is None:
        run_dates = [row[0] for row in p.updates().select(utc_day("received_at")).distinct().collect()]
    days = sorted(set(run_dates))
    if not days:
        return spark.createDataFrame([], SCHEMA)
    table = PartedTable(p.store, HISTORY, history.DAY)
    kept: list[DataFrame] = []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist())
        return rows

    customers, products = p.silver("customers"), p.silver("products")
    try:
        if p.stored_silver_version("customers") is None:
            keep(customers)  # two joins need them, and cleaning takes a shuffle
        exported = p.silver_columns("orders", ["Order_ID", *history.ORDER_VALUES])
        versions = history.orders_by_arrival(exported, clean_update_lines(p.updates()))
        orders = history.with_attributes(versions, customers, products)
        changes = keep(history.changes_by_day(orders, days))
        gold = history.gold_by_day(changes, customers, products, p.silver_columns("payments", history.PAYMENT_VALUES), days, keep)
        table.replace(history.reports_by_day(gold), days)
    finally:
        for rows in kept:
            rows.unpersist()
    return table.read().filter(F.col(history.DAY).isin(days))


def report_changes(spark: SparkSession, raw_dir: str, before: dt.date, after: dt.date, database: str | None = None, root: str | None = None) -> DataFrame:
    """The stored figures of two days side by side, with the change between them."""
    rows = PartedTable(TableStore(spark, database or default_database(raw_dir), root), HISTORY, history.DAY).read()
    sides = {"before_value": before, "after_value": after}
    values = [F.max(F.when(F.col(history.DAY) == day, F.col("value"))).alias(side) for side, day in sides.items()]
    both = rows.filter(F.col(history.DAY).isin(before, after)).groupBy("report_name", "item", "measure").agg(*values)
    return both.withColumn("change", F.col("after_value") - F.col("before_value"))
