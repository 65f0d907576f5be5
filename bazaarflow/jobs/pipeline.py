"""Whole-pipeline jobs: the full refresh, the table check and the scheduled daily run.

The refresh rebuilds the twelve tables in layer order -- four bronze, four silver, four
gold -- each layer reading the stored output of the one before, so every layer is
computed once and later steps start from stored data rather than re-running the raw
lineage.  All tables of one run carry the same audit timestamp.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import ALL_TABLES, BRONZE, Pipeline, default_database
from bazaarflow.jobs.layers import COMMENTS, table_properties
from bazaarflow.operators.quality import METRICS_SCHEMA, observe_rules, observed_metrics
from bazaarflow.plans import gold as gold_plans
from bazaarflow.plans import reports as report_plans
from bazaarflow.plans import silver as silver_plans
from bazaarflow.sources.exports import read_raw
from bazaarflow.sources.tables import TableStore, count_rows, read_table

# Report name -> (gold table it reads, report function).
REPORTS = {
    "top_categories": ("gold_revenue_by_category_city", report_plans.top_categories),
    "top_cities": ("gold_revenue_by_category_city", report_plans.top_cities),
    "top_customers": ("gold_customer_performance", report_plans.top_customers),
    "payment_failure_rates": ("gold_payment_analytics", report_plans.payment_failure_rates),
    "critical_stock": ("gold_stock_risk", report_plans.critical_stock),
    "discount_by_category": ("gold_revenue_by_category_city", report_plans.discount_by_category),
    "revenue_by_state": ("gold_customer_performance", report_plans.revenue_by_state),
}


def _store(spark: SparkSession, raw_dir: str, database: str | None, root: str | None) -> TableStore:
    return TableStore(spark, database or default_database(raw_dir), root)


def _write(store: TableStore, df: DataFrame, name: str, versions: dict[str, str]) -> None:
    store.write(df, name, COMMENTS.get(name, ""), table_properties(name, versions))


def _in_parallel(tasks: dict, workers: int) -> dict:
    """Run independent jobs of one layer at the same time: each is its own Spark job, so
    the scheduler can use cores a single small job leaves idle.  Any failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_silver_layer(spark: SparkSession, store: TableStore, bronze_of, versions: dict[str, str], at=None, workers: int = 4) -> DataFrame:
    """Clean, validate and store the four silver tables from ``bronze_of(table)``,
    counting every rule in the same pass that writes each table; the counts are stored
    as ``silver_expectation_metrics`` and returned."""

    def silver(table, rules):
        def task():
            cleaned = silver_plans.CLEANERS[table](bronze_of(table))
            observed, obs = observe_rules(cleaned, rules, f"rules_{table}")
            _write(store, silver_plans.validated(observed, table, at), f"silver_{table}", versions)
            return observed_metrics(obs, rules, table)

        return task

    metrics = _in_parallel({t: silver(t, rules) for t, (_key, rules) in silver_plans.TABLES.items()}, workers)
    rows = [row for t in silver_plans.TABLES for row in metrics[t]]
    return store.write(spark.createDataFrame(rows, METRICS_SCHEMA), "silver_expectation_metrics",
                       "Rule pass and fail counts of the silver tables, counted while writing them", {"quality": "silver"})


def refresh_tables(
    spark: SparkSession, raw_dir: str, store: TableStore, fmt: str | None = None, workers: int = 4
) -> list[tuple[str, int]]:
    """Rebuild and store the twelve tables in layer order; returns (name, rows stored).
    Tables of one layer are written concurrently; a layer starts when the one before is
    stored."""
    at = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    versions = Pipeline(spark, raw_dir, fmt, store=store).export_versions()  # before any export is read

    def bronze(table, export, build):
        return lambda: _write(store, build(read_raw(spark, raw_dir, export, fmt), at), f"bronze_{table}", versions)

    _in_parallel({t: bronze(t, export, build) for t, (export, build) in BRONZE.items()}, workers)

    write_silver_layer(spark, store, lambda table: store.read(f"bronze_{table}"), versions, at, workers)

    silver_tables = {t: store.read(f"silver_{t}") for t in silver_plans.TABLES}
    gold = {
        "gold_revenue_by_category_city": lambda: gold_plans.gold_revenue_by_category_city(
            silver_tables["orders"], silver_tables["products"], silver_tables["customers"], at
        ),
        "gold_customer_performance": lambda: gold_plans.gold_customer_performance(
            silver_tables["orders"], silver_tables["customers"], at
        ),
        "gold_payment_analytics": lambda: gold_plans.gold_payment_analytics(silver_tables["payments"], at),
        "gold_stock_risk": lambda: gold_plans.gold_stock_risk(silver_tables["products"], silver_tables["orders"], at),
    }
    _in_parallel({name: (lambda n=name, b=build: _write(store, b(), n, versions)) for name, build in gold.items()}, workers)
    return [(name, int(store.entry(name)["row_count"])) for name in ALL_TABLES]


def full_refresh(
    spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None, fmt: str | None = None
) -> DataFrame:
    """Rebuild all twelve tables from the raw exports and report each stored row count."""
    counts = refresh_tables(spark, raw_dir, _store(spark, raw_dir, database, root), fmt)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def expectation_metrics(spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None) -> DataFrame:
    """Build and store the silver tables from the exports, counting each table's rules
    (passing and failing rows, after deduplication and cleaning, before any drop) in the
    same pass that writes it; one row per table and rule."""
    store = _store(spark, raw_dir, database, root)
    p = Pipeline(spark, raw_dir, use_stored=False)
    return write_silver_layer(spark, store, p.bronze, p.export_versions())


def table_row_counts(spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None) -> DataFrame:
    """Row count of each of the twelve stored tables, read by name from the pipeline's
    namespace; a table that was never stored is an error."""
    database = database or default_database(raw_dir)
    tables = {name: read_table(spark, name, database, root) for name in ALL_TABLES}
    return count_rows(spark, tables)


def daily_refresh_and_reports(
    spark: SparkSession, raw_dir: str, database: str | None = None, root: str | None = None, fmt: str | None = None
) -> DataFrame:
    """The scheduled run: a full refresh, then the seven reports over this run's gold
    tables, each stored under its report name.  Any failing step fails the run."""
    store = _store(spark, raw_dir, database, root)
    counts = refresh_tables(spark, raw_dir, store, fmt)

    def report_task(report, gold_name, build):
        # Reports read their gold table by name in the pipeline namespace.
        def task():
            gold_table = read_table(spark, gold_name, store.database, root)
            return store.write(build(gold_table), report, f"Report {report} over {gold_name}", {"quality": "report"})

        return task

    _in_parallel({r: report_task(r, g, b) for r, (g, b) in REPORTS.items()}, 4)
    counts += [(report, int(store.entry(report)["row_count"])) for report in REPORTS]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
