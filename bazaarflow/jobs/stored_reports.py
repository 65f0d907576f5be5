"""Reports over the gold tables that a namespace holds, without computing gold anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import default_database
from bazaarflow.jobs.pipeline import REPORTS, full_refresh
from bazaarflow.jobs.updates import gold_refresh_after_updates
from bazaarflow.plans.report_history import report_rows
from bazaarflow.sources.tables import read_table


def stored_report(spark: SparkSession, name: str, database: str, root: str | None = None) -> DataFrame:
    """One of the seven reports over ``database``; an error when its gold table is missing."""
    gold, build = REPORTS[name]
    return build(read_table(spark, gold, database, root))


def report_figures(spark: SparkSession, database: str, root: str | None = None) -> DataFrame:
    """All seven reports as ``report_name, item, measure, value``: one row per report row and
    numeric column; ``item`` is the row's first column as text."""

    return reduce(DataFrame.unionByName, [report_rows(stored_report(spark, name, database, root), name) for name in REPORTS])


def compare_namespaces(spark: SparkSession, before: str, after: str, root: str | None = None) -> DataFrame:
    """The figures of two namespaces side by side, null where a report lacks the row."""
    sides = {"before_value": before, "after_value": after}
    rows = reduce(DataFrame.unionByName, [report_figures(spark, db, root).withColumn("side", F.lit(side)) for side, db in sides.items()])
    values = [F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in sides]
    return rows.groupBy("report_name", "item", "measure").agg(*values)


def reports_by_namespace(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Store gold without and with the order updates in two namespaces and compare the reports."""
    before, after = (f"{default_database(raw_dir)}_{state}" for state in ("exported", "updated"))
    full_refresh(spark, raw_dir, before, root)
    payments = read_table(spark, "gold_payment_analytics", before, root)
    gold_refresh_after_updates(spark, raw_dir, after, root, silver_database=before, payment_analytics=payments)
    return compare_namespaces(spark, before, after, root)
